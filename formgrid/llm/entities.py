"""Pattern-based detection of personal data (PII) in text: addresses, numbers and secrets."""

from __future__ import annotations

import ipaddress
from typing import NamedTuple

import regex

NUMERIC_KINDS = ("card", "ssn", "phone")

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_ASSIGNMENT_PREFIX = r"""["']? ?[=:] ?["']?\K"""
_SECRET_VALUE = r"""[^\s"',;<>()]{5,}[\w+/=]"""
_YEAR = r"(?:19|20)\d\d"

# Street types that follow the name, precede it, or attach to it as a suffix.
_TRAILING_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|St|Street"
_LEADING_STREET_TYPES = (
    "[Aa]venida|[Aa]venue|[Bb]oulevard|[Cc]alle|[Cc]alzada|[Pp]aseo|[Rr]ue"
)
_STREET_SUFFIXES = "allee|gasse|strasse|straße|weg"
_STREET_PARTICLES = "de|del|des|du|la|las|los"

# Address parts to preserve: these words and single letters, such as a house number suffix.
STREET_WORDS = regex.compile(
    rf"(?:^(?:{_LEADING_STREET_TYPES}|{_STREET_PARTICLES}|\p{{L}})|{_STREET_SUFFIXES})$"
)

_HOUSE = r"[1-9][0-9]{0,4}[A-Za-z]?"
_PROPER = r"\p{Lu}\p{Ll}++"
_NAMED_STREET = (
    rf"(?:{_LEADING_STREET_TYPES})(?:(?: (?:{_STREET_PARTICLES})){{0,2}} {_PROPER})"
)

# After these words, treat a year-like number as a year rather than a house number.
_NOT_A_YEAR = rf"(?!{_YEAR}(?<=\b(?i:by|in|since|the|until) ....))"

# Maps each kind to a cheap prefilter and its full pattern. Earlier kinds take priority on overlap.
_PATTERNS = {
    "email": ("@", r"(?<![\w.%+-])[.%+-]*+\K\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)+"),
    "secret": (
        r"[=:_-]|AKIA|Bearer|J(?<=eyJ)",
        rf"(?i:passwor[dt]|passwd|pwd|contraseña|mot de passe){_ASSIGNMENT_PREFIX}{_SECRET_VALUE}"
        rf"|(?i:api_?key|secret|token){_ASSIGNMENT_PREFIX}(?=\p{{L}}*+[\d_+/=-])[\w+/=-]{{8,}}"
        r"|\b(?:(?:AKIA|gh[ps]_|sk-)\K[A-Za-z0-9]{16,}"
        r"|(?<!-)eyJ\K[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"
        r"|Bearer \K(?!eyJ)(?=\p{L}*+[\d_+/-])[\w+/-]{16,})"
        r"|PRIVATE KEY-----\s++\K[A-Za-z0-9+/=\s]{16,}+(?=-----END)",
    ),
    "iban": (r"\d", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "mac": (
        r"\d",
        r"(?i)(?<!\w|\b\w\w[:-])[0-9a-f]{2}([:-])(?:[0-9a-f]{2}\1){4}[0-9a-f]{2}(?!\1?\w)",
    ),
    "ip": (r"\d", rf"(?<!\w|\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)"),
    "ipv6": (
        ":",
        r"(?<![\w:])(?=[a-fA-F:]{0,38}\d)[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){1,7}(?!:?\w)",
    ),
    "card": (
        r"\d",
        r"(?<![\w+]|\d\.)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)",
    ),
    "ssn": (r"\d", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    "phone": (
        r"\d",
        r"(?<!\w)(?:\(\d{3}\)\W{0,4}|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
        r"|(?<!\w)\+(?:\d{1,3}[ .-]|1|\d\d)\K(?=(?:\D{0,2}\d){7})"
        r"(?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\w|\.\d)"
        r"|(?=[\d(])(?<!\w|\d[ .,-]|#|(?i:order|invoice|isbn|\bid)\W{1,3})"
        rf"(?:(?:\(\d{{2,4}}\) ?|\d{{2,3}}[ -])(?!{_YEAR}.{_YEAR})\d{{4}}[ -]\d{{4}}"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /]\d{6,8}|0\d{3} \d{3} \d{4}"
        r"|[2-9]\d\d[2-9]\d{6}|0[1-9]\d{8,9}|(?<=(?i:\btel|phone|tel[eé]fono?)\W{1,3})\d{7,12})"
        r"(?!\w|[.,-]\d)",
    ),
    "street": (
        r"\d",
        rf"\b(?:(?=[1-9])(?<!\d[.,]){_NOT_A_YEAR}{_HOUSE}"
        rf"(?:(?: {_PROPER})+?(?= (?:{_TRAILING_STREET_TYPES})\b(?! \p{{Lu}}\p{{Ll}}))|,? {_NAMED_STREET}++)"
        rf"|(?:{_NAMED_STREET}{{1,8}}+,?|{_PROPER}(?<=\w(?:{_STREET_SUFFIXES}))) {_HOUSE}(?![.,]?\w))",
    ),
}
_COMPILED_PATTERNS = {
    kind: tuple(map(regex.compile, patterns)) for kind, patterns in _PATTERNS.items()
}

# Leading digits of the card networks, and keywords that identify a card without a valid checksum.
_CARD_NETWORK_DIGITS = "23456"
_CARD_KEYWORD = regex.compile(r"(?i)(?:card|carte|karte|tarjeta|\bvisa|\bamex)\b\D*$")
_CARD_KEYWORD_WINDOW = 32

_MIN_IBAN_LENGTH = 15


class Mention(NamedTuple):
    """A detected span, in code points, with its kind and normalized entity value."""

    start: int
    end: int
    kind: str
    entity: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    prefilter_matches = {
        prefilter: prefilter.search(text)
        for prefilter in {prefilter for prefilter, _ in _COMPILED_PATTERNS.values()}
    }
    candidates = [
        mention
        for kind, (prefilter, pattern) in _COMPILED_PATTERNS.items()
        if prefilter_matches[prefilter]
        for match in pattern.finditer(text)
        if (
            mention := (
                _parse_iban_mention(match)
                if kind == "iban"
                else _build_mention(kind, match)
            )
        )
    ]
    covered, mentions = bytearray(len(text)), []
    for mention in candidates:
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def mask_mentions(text: str, mentions: list[Mention]) -> str:
    """Overwrite mentions with NUL characters so that later searches cannot match inside them."""
    parts, prev_end = [], 0
    for start, end, *_ in mentions:
        parts += [text[prev_end:start], "\0" * (end - start)]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    weighted = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted)


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _parse_iban_mention(match: regex.Match) -> Mention | None:
    """Extract the longest valid IBAN from a match, which may include a trailing amount."""
    raw_value = match[0]
    while len(iban := raw_value.replace(" ", "")) >= _MIN_IBAN_LENGTH:
        if iban_remainder(iban) == 1:
            return Mention(match.start(), match.start() + len(raw_value), "iban", iban)
        raw_value = raw_value.rpartition(" ")[0]
    return None


def _build_mention(kind: str, match: regex.Match) -> Mention | None:
    entity = _normalize_entity(kind, match)
    return Mention(*match.span(), kind, entity) if entity else None


def _normalize_entity(kind: str, match: regex.Match) -> str | None:
    """Return the normalized value of a match, or None if it fails validation."""
    raw_value, start = match[0], match.start()
    if kind in NUMERIC_KINDS:
        digits = "".join(str(int(char)) for char in raw_value if char.isdecimal())
        if kind != "card" or (
            digits[0] in _CARD_NETWORK_DIGITS and luhn_sum(digits) % 10 == 0
        ):
            return digits
        return (
            _CARD_KEYWORD.search(
                match.string, max(start - _CARD_KEYWORD_WINDOW, 0), start
            )
            and digits
        )
    if kind == "ip":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    if kind == "mac":
        return raw_value.lower().replace(raw_value[2], "")
    if kind == "street":
        return raw_value.lower().replace(",", "")
    return raw_value.lower() if kind == "email" else raw_value
