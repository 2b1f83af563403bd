"""Extract runs of capitalised words from a text and classify them by their context.

:mod:`formgrid.llm.names` uses the whole corpus to decide whether a run is a person's name.
"""

from __future__ import annotations

from collections.abc import Iterator, Set
from typing import NamedTuple

import regex

FEMALE, UNKNOWN, MALE = 1, 0, -1

# Context cues, ordered from least to most likely to indicate a person.
THING, DOUBTFUL, PLAIN, INTRODUCED, TITLED = range(5)

# Titles and pronouns, keyed by the gender they indicate. A title's trailing dot is optional.
_TITLES = {
    FEMALE: "Doña Dra. Frau Lady Madame Miss Mlle. Mme. Mrs. Ms. Señora Sra. Srta. Κυρία Госпожа",
    UNKNOWN: "Doctor Dr. Mx. Prof. Professor",
    MALE: "Herr Herrn Monsieur Mr. Señor Sir Sr. Κύριος Господин",
}
_PRONOUNS = {FEMALE: "ella elle her herself she она", MALE: "él he him himself his он"}

# Words that introduce a person, link the parts of a name, or precede or end a non-person entity.
_INTRODUCTION_CUES = frozenset(
    "author bonjour dear gracias hallo hello hi hola merci name named regards sincerely thanks".split()
)
_PARTICLES = frozenset(
    "al bin da de del della den der di dos du la las le los ten van von".split()
)
_NON_PERSON_PREFIXES = frozenset(
    "a an at in near the das dem der des die ein eine im el en la le les los un una une".split()
)
_NON_PERSON_SUFFIXES = frozenset(
    """airport avenue bank city company corp county foundation gmbh hotel inc institute island
    license llc ltd river road school square station street university""".split()
)

# Sentence starters that are never names. Hardcoded so they need not be learned from a small corpus.
_FUNCTION_WORDS = frozenset(
    """after also and are as ask because before but by call contact for from how however if is it
    later meanwhile meet my not now of on or our please so that their then there these they this to
    today tomorrow was we what when where while who why with yesterday you your""".split()
)

_TITLE_GENDERS = {
    variant.casefold(): gender
    for gender, titles in _TITLES.items()
    for title in titles.split()
    for variant in (title, title.removesuffix("."))
}
_PRONOUN_GENDERS = {
    word: gender for gender, words in _PRONOUNS.items() for word in words.split()
}
_NAME_STOPWORDS = _FUNCTION_WORDS.union(
    _TITLE_GENDERS,
    _PRONOUN_GENDERS,
    _INTRODUCTION_CUES,
    _PARTICLES,
    _NON_PERSON_PREFIXES,
    _NON_PERSON_SUFFIXES,
)

_CAPITALISED = regex.compile(
    r"\p{Lu}(?<!\w.)(?:(?:['’](?=\p{Lu}\p{L}\p{L}))?[\p{L}\p{M}]++(?!\w)|(?=\.))"
)
_NAME_CONNECTOR = regex.compile(
    rf"-|(?:(?<=\b\w)\. ?|[ \xA0])(?i:(?:{'|'.join(sorted(_PARTICLES))})[ -])*"
)
_NEXT_WORD = regex.compile(r"(\W{0,4})(\w*)")
_WORD = regex.compile(r"\w+")
LETTERS = regex.compile(r"[\p{L}\p{M}]+")

# Separators between the words of a name in prose, usernames, file names and URLs.
_JOINERS = frozenset(" +-._")

# Context window sizes in characters: before a phrase for its cue, and after it for its pronoun.
_CUE_REACH, _PRONOUN_REACH = 32, 80

# A new phrase starts after this many words, or when a word repeats.
_MAX_PHRASE_WORDS = 32


class Phrase(NamedTuple):
    """A sequence of capitalised words. Initials are included in ``spans`` but not in ``words``."""

    words: tuple[str, ...]  # case-folded, in spoken order
    cue: int
    gender: int
    opens: bool  # whether it starts a sentence, where any word would be capitalised
    spans: list[tuple[int, int]]


def find_phrases(text: str) -> Iterator[Phrase]:
    """Yield every phrase in the text. ``Smith, John`` also yields ``john smith``, without spans."""
    prev_phrase = None
    for spans in _find_capitalised_runs(text):
        words = tuple(
            text[start:end].casefold() for start, end in spans if end - start > 1
        )
        if not words:
            continue
        phrase = Phrase(
            words,
            *_classify_context(text, spans[0][0], spans[-1][1], len(words)),
            spans,
        )
        yield phrase
        if prev_phrase and _is_inverted_name(text, prev_phrase, phrase):
            yield Phrase(words + prev_phrase.words, DOUBTFUL, UNKNOWN, False, [])
        prev_phrase = phrase


def find_name_variants(text: str, pairs: Set[tuple[str, str]]) -> set[tuple[int, int]]:
    """Return the word spans matching a case-folded name pair, e.g. ``ann lee``, ``ann_lee``, ``AnnLee``."""
    split_offsets = {first + second: len(first) for first, second in sorted(pairs)}
    spans = set()
    prev = None
    for match in LETTERS.finditer(text) if pairs else ():
        word, (start, end) = match[0].casefold(), match.span()
        if word in split_offsets and len(word) == end - start:
            spans |= {
                (start, start + split_offsets[word]),
                (start + split_offsets[word], end),
            }
            continue
        if (
            prev
            and (prev[0].casefold(), word) in pairs
            and text[prev.end() : start] in _JOINERS
        ):
            spans |= {prev.span(), match.span()}
        prev = match
    return spans


def _find_capitalised_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    spans, seen = [], set()
    for match in _CAPITALISED.finditer(text):
        word = match[0].casefold()
        is_initial = len(match[0]) == 1
        if word in _NAME_STOPWORDS and not is_initial:
            continue
        should_split = len(spans) == _MAX_PHRASE_WORDS or (
            word in seen and not is_initial
        )
        if spans and (
            should_split
            or not _NAME_CONNECTOR.fullmatch(text, spans[-1][1], match.start())
        ):
            yield spans
            spans, seen = [], set()
        spans.append(match.span())
        seen.add(word)
    if spans:
        yield spans


def _classify_context(
    text: str, start: int, end: int, n_words: int
) -> tuple[int, int, bool]:
    preceding = ["", "", *text[max(start - _CUE_REACH, 0) : start].split()]
    sep, next_word = _NEXT_WORD.match(text, end).groups()
    prev_word = preceding[-1].casefold()
    starts_sentence = not prev_word or prev_word[-1] in ".!?" or text[start - 1] != " "
    # Capitalisation carries no signal when a neighbouring word is also all caps.
    if text[start:end].isupper() and (
        preceding[-1][1:].isupper() or next_word[1:].isupper()
    ):
        return (
            INTRODUCED if prev_word in _TITLE_GENDERS else DOUBTFUL,
            UNKNOWN,
            starts_sentence,
        )

    title = next(
        word for word in reversed(preceding) if word.lower() not in _PARTICLES
    ).lstrip('("“')
    if (
        title[:1].isupper()
        and (gender := _TITLE_GENDERS.get(title.casefold())) is not None
    ):
        return TITLED, gender or _infer_pronoun_gender(text, end), False
    if (
        preceding[-2].casefold() if prev_word == "is" else prev_word.rstrip(",:")
    ) in _INTRODUCTION_CUES:
        return INTRODUCED, UNKNOWN, False
    has_non_person_suffix = (
        sep == " "
        and next_word[:1].isupper()
        and next_word.lower() in _NON_PERSON_SUFFIXES
    )
    if prev_word in _NON_PERSON_PREFIXES or has_non_person_suffix:
        return THING, UNKNOWN, starts_sentence
    return (
        PLAIN,
        _infer_pronoun_gender(text, end) if n_words > 1 else UNKNOWN,
        starts_sentence,
    )


def _infer_pronoun_gender(text: str, end: int) -> int:
    """Return the next pronoun's gender, or ``UNKNOWN`` if another person may be named before it."""
    in_non_person = False
    for match in _WORD.finditer(text, end):
        word = match[0].casefold()
        is_capitalised = match[0][0].isupper()
        if word in _PRONOUN_GENDERS:
            return _PRONOUN_GENDERS[word]
        in_non_person = word in _NON_PERSON_PREFIXES or (
            in_non_person and is_capitalised
        )
        is_name_candidate = (
            is_capitalised and not in_non_person and word not in _NAME_STOPWORDS
        )
        if is_name_candidate or match.end() > end + _PRONOUN_REACH:
            break
    return UNKNOWN


def _is_inverted_name(text: str, surname: Phrase, given_name: Phrase) -> bool:
    if (
        len(surname.words) > 1
        or text[surname.spans[-1][1] : given_name.spans[0][0]] != ", "
    ):
        return False
    # In "Sadly, John left" the first word is a sentence opener, not a surname.
    sep, next_word = _NEXT_WORD.match(text, given_name.spans[-1][1]).groups()
    is_sentence_opener = surname.opens and sep == " " and next_word.islower()
    return (
        surname.cue != THING and len(given_name.words) == 1 and not is_sentence_opener
    )
