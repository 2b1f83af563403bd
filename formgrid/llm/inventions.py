"""Generate format-preserving surrogate values that cannot be reproduced without the key."""

from __future__ import annotations

import hashlib
import hmac
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import count

import regex

from formgrid.llm.entities import NUMERIC_KINDS, STREET_WORDS, iban_remainder, luhn_sum
from formgrid.llm.phrases import FEMALE, MALE, UNKNOWN

NAME_KINDS = ("given_name", "surname")

# Classes of interchangeable letters: the vowels and the consonants of each script.
LETTER_CLASSES = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
]
LETTER_CLASSES += ["αεηιουω", "βγδζθκλμνξπρστφχψ"]

# Syllable onsets and vowels for generated names, by script.
_SYLLABLES = {
    "LATIN": ("b br d f g h j k l m n p r s st t tr v z", "a e i o u"),
    "CYRILLIC": ("б в г д ж з к л м н п р с ст т ш", "а е и о у"),
    "GREEK": ("β γ δ ζ θ κ λ μ ν π ρ στ τ φ χ", "α ε η ι ο"),
}

# Suffixes for given names of each gender and for surnames, by script.
NAME_SUFFIXES = {
    "LATIN": {
        FEMALE: "a ella ette ia ina issa",
        MALE: "ald an ert o on us",
        UNKNOWN: "ari el ey in is",
        "surname": "ani berg ez ford ler man sen ton",
    },
    "CYRILLIC": {
        FEMALE: "ана ина ия",
        MALE: "ан ий имир",
        UNKNOWN: "ари ель",
        "surname": "енко ич ук",
    },
    "GREEK": {
        FEMALE: "ία ίνη ούλα",
        MALE: "άκης ίας ώνιος",
        UNKNOWN: "άρι έλ",
        "surname": "όγλου",
    },
}

# Surname suffixes that indicate gender. These are preserved in the surrogate.
GENDERED_SUFFIXES = "ова ева ина ская ов ев ин ский ska ski ová ου ος ης".split()

# A variable-length surrogate grows by one character or syllable after this many collisions.
_ATTEMPTS_PER_LENGTH = 3

# A group of an IPv6 address without its leading zeros.
_HEX_GROUP = regex.compile("[1-9a-fA-F][0-9a-fA-F]*")

_STREET_PART = regex.compile(r"[0-9]+|[\p{L}\p{M}]+")
_HEX_DIGITS = "0123456789abcdef"


class _KeyedRandom:
    """A deterministic pseudorandom generator seeded from a key and context values."""

    def __init__(self, key: bytes, *context: object):
        self._draws = self._noise(hmac.digest(key, repr(context).encode(), "sha256"))

    def pick(self, choices: Sequence):
        return choices[next(self._draws) % len(choices)]

    def like(self, template: str) -> str:
        """Randomize digits and letters, preserving script, class, case and all other characters."""
        replacements = (
            (char, self.pick(_get_replacement_chars(char))) for char in template
        )
        return "".join(
            new.upper() if char.isupper() else new for char, new in replacements
        )

    @staticmethod
    def _noise(seed: bytes) -> Iterator[int]:
        for block in count():
            digest = hashlib.sha512(b"%d %b" % (block, seed)).digest()
            yield from (
                int.from_bytes(digest[i : i + 4]) for i in range(0, len(digest), 4)
            )


def generate_surrogate(
    key: bytes, kind: str, entity: str, attempt: int, gender: int = UNKNOWN
) -> str:
    """Generate a surrogate for an entity. Each attempt is reseeded, and later ones may be longer."""
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        matching_suffixes = (
            s for s in GENDERED_SUFFIXES if entity[1:].endswith(s.casefold())
        )
        suffix = next(matching_suffixes, "") if kind == "surname" else ""
        # Seed with the stem so the feminine and masculine forms of a surname stay consistent.
        stem = entity.removesuffix(suffix.casefold())
        style = gender if kind == "given_name" else kind
        return _generate_name(
            _KeyedRandom(key, kind, attempt, stem), stem, suffix, style, extra_length
        )

    rng = _KeyedRandom(key, kind, attempt, entity)
    if kind == "email":
        name, dot, tld = entity.rpartition(".")
        return rng.like(("ta" * extra_length)[:extra_length] + name) + dot + tld
    if kind == "ip":
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        octet_ranges = [
            range(256) if extra_length else ranges_by_width[len(octet)]
            for octet in entity.split(".")
        ]
        return ".".join(str(rng.pick(octet_range)) for octet_range in octet_ranges)
    if kind == "ipv6":
        ranges_by_width = {n: range(16 ** (n - 1), 16**n) for n in range(1, 5)}
        return _HEX_GROUP.sub(
            lambda group: f"{rng.pick(ranges_by_width[len(group[0])]):x}", entity
        )
    if kind == "card":
        payload = entity[0] + rng.like(entity[1:-1])
        return payload + str((luhn_sum(entity) - luhn_sum(payload + "0")) % 10)
    if kind == "iban":
        country = entity[:2]
        account = rng.like(entity[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
    if kind == "mac":
        # Preserve the first byte, which holds the address type flags.
        return entity[:2] + "".join(rng.pick(_HEX_DIGITS) for _ in entity[2:])
    if kind == "street":
        return _STREET_PART.sub(
            lambda part: _generate_street_part(rng, part[0], extra_length), entity
        )
    if kind == "secret" and regex.fullmatch("[0-9a-f]+|[0-9A-F]+", entity):
        digits = "".join(rng.pick(_HEX_DIGITS) for _ in entity)
        return digits.upper() if entity.isupper() else digits
    if kind == "phone":
        return ("0" if entity[0] == "0" else rng.pick("23456789")) + rng.like(
            entity[1:]
        )
    return rng.like(entity)


def substitute_initial(key: bytes, initial: str) -> str:
    """Map an initial through a keyed cycle of its letter class, with no collisions or fixed points."""
    cycle = sorted(
        _get_replacement_chars(initial),
        key=lambda letter: hmac.digest(key, letter.encode(), "sha256"),
    )
    return cycle[cycle.index(_get_base_letter(initial)) - 1].upper()


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the separators, digit script and case of the original mention."""
    if kind in NUMERIC_KINDS:
        digits = map(int, surrogate)
        return "".join(
            chr(ord(char) - int(char) + next(digits)) if char.isdecimal() else char
            for char in mention
        )
    if kind == "secret":
        return surrogate
    if kind == "street":
        parts = iter(_STREET_PART.findall(surrogate))
        return _STREET_PART.sub(lambda part: _match_case(part[0], next(parts)), mention)
    if kind in ("iban", "mac"):
        chars = iter(surrogate)
        surrogate = "".join(next(chars) if char.isalnum() else char for char in mention)
    if kind == "ipv6":
        groups = iter(_HEX_GROUP.findall(surrogate))
        surrogate = _HEX_GROUP.sub(lambda _: next(groups), mention)
    if mention.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return _match_case(mention, surrogate.upper())
    pairs = zip(mention.ljust(len(surrogate)), surrogate)
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def _match_case(original: str, word: str) -> str:
    return word.lower() if original.islower() else word.capitalize()


def _generate_street_part(rng: _KeyedRandom, part: str, extra_length: int) -> str:
    if part.isdecimal():
        return rng.pick("123456789") + rng.like(part[1:] + "0" * extra_length)
    stem = STREET_WORDS.sub("", part)
    return (stem and _generate_name(rng, stem, "", "surname", extra_length)) + part[
        len(stem) :
    ]


def _generate_name(
    rng: _KeyedRandom, stem: str, suffix: str, style: int | str, extra_length: int
) -> str:
    """Generate a pronounceable, case-folded name of roughly the original length."""
    script = _get_script(stem[0])
    if script not in _SYLLABLES:
        return rng.like(stem[0] * extra_length + stem)
    onsets, vowels = map(str.split, _SYLLABLES[script])
    n_syllables = max((len(stem + suffix) - 2) // 2, 1) + extra_length
    body = "".join(rng.pick(onsets) + rng.pick(vowels) for _ in range(n_syllables))
    return (
        body
        + rng.pick(onsets)
        + (suffix or rng.pick(NAME_SUFFIXES[script][style].split()))
    ).casefold()


def _get_replacement_chars(char: str) -> Sequence[str]:
    """Return a character's possible replacements: digits of its script or letters of its class."""
    if char.isdecimal():
        return [chr(ord(char) - int(char) + digit) for digit in range(10)]
    if not char.isalpha():
        return char
    base = _get_base_letter(char)
    if letter_class := next(
        (letters for letters in LETTER_CLASSES if base in letters), None
    ):
        return letter_class
    properties = unicodedata.category(base), _get_script(base)
    block_chars = map(chr, range(ord(base) & ~127, (ord(base) | 127) + 1))
    return [
        other
        for other in block_chars
        if (unicodedata.category(other), _get_script(other)) == properties
    ]


def _get_base_letter(letter: str) -> str:
    return unicodedata.normalize("NFD", letter.casefold())[0]


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
