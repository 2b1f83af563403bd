"""Dense text features for toxicity classification."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formgrid.llm.batches import (
    to_list_array,
    lengths_to_parent_indices,
    find_run_starts,
    split_words,
    build_translation_table,
)

# Common insults in English, Spanish, French and German. The learned lexicon supplements this list.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser moron
    scum shit stupid
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
    abruti connard crétin imbécile merde salaud
    arschloch dummkopf scheiße trottel vollidiot
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    u ur you you're your yours yourself
    contigo tu tú usted ustedes vosotros
    toi vous votre
    dein deine dich dir du euch
""".split()

# Digits and symbols substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A term is a whole word or a stem: a prefix of one of these lengths, marked by a trailing space.
STEM_LENGTHS = (3, 4, 5, 7)

# Weight thresholds for counting lexicon hits, and the passage and proximity windows in words.
_WEIGHT_THRESHOLDS = (0.0, 1.0, 2.0, 3.0)
_PASSAGE_WORDS, _NEAR_WORDS = 50, 4

_TOKEN_TABLE = build_translation_table(string.whitespace.encode(), lower=False)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|(\pL[.\-_]){3}\pL"


class Lexicon(NamedTuple):
    """Terms and their toxicity weights."""

    terms: pa.Array
    weights: np.ndarray


class Tokens:
    """Tokens for a batch of texts, dictionary-encoded as indices into ``spellings``."""

    def __init__(self, texts: list[bytes]):
        words = split_words(
            [text.decode(errors="replace").encode() for text in texts], _TOKEN_TABLE
        )
        encoded = words.array().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.n_words = np.diff(words.firsts)
        self.owners = lengths_to_parent_indices(self.n_words)
        self.spellings = encoded.dictionary.cast(pa.string())

        normalized = pc.utf8_lower(
            pc.utf8_trim(self.spellings, _EDGE_PUNCTUATION + " ")
        )
        self.disguised = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = normalized.filter(self.disguised)
        for symbol, letter in {**LEETSPEAK_MAP, **dict.fromkeys(".-_", "")}.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        self.words = pc.replace_with_mask(normalized, self.disguised, deobfuscated)

    def terms(self) -> list[pa.Array]:
        """Return the normalized vocabulary, followed by one array of stems per stem length."""
        stems = (
            pc.utf8_slice_codeunits(self.words, 0, length) for length in STEM_LENGTHS
        )
        return [
            self.words,
            *(pc.binary_join_element_wise(stem, "", " ") for stem in stems),
        ]

    def places(self, mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of the tokens selected by a boolean mask over ``spellings``."""
        return np.flatnonzero(np.asarray(mask).take(self.numbers))

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given positions per text, or sum their ``weights`` if provided."""
        return np.bincount(self.owners[positions], weights, len(self.n_words))

    def density(self, positions: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens that are at the given positions."""
        return self.count(positions) / np.maximum(self.n_words, 1)

    def peak(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum value at the given positions, with a floor of 0."""
        max_values = np.zeros(len(self.n_words))
        np.maximum.at(max_values, self.owners[positions], values.astype(float))
        return max_values

    def spaced(self, positions: np.ndarray) -> np.ndarray:
        """Add a large per-text offset to the positions so that windows never span two texts."""
        return positions + (self.owners[positions] << 40)


def distinct_terms(texts: list[bytes]) -> pa.Array:
    """Return the distinct terms of each text."""
    tokens = Tokens(texts)
    terms = tokens.terms()
    encoded = pa.concat_arrays(terms).dictionary_encode()
    term_ids = encoded.indices.to_numpy().reshape(len(terms), -1)
    token_keys = _sorted_unique(tokens.owners << 32 | tokens.numbers)
    term_keys = _sorted_unique(
        token_keys >> 32 << 32 | term_ids[:, token_keys.astype(np.uint32)]
    )
    return to_list_array(
        encoded.dictionary.take(term_keys.astype(np.uint32)),
        term_keys >> 32,
        len(texts),
    )


def measure(texts: list[bytes], lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute per-text feature values, keyed by feature name. Texts without words get zeros."""
    tokens = Tokens(texts)
    padded_weights = np.append(lexicon.weights, 0.0)
    term_indices = (
        pc.index_in(pa.concat_arrays(tokens.terms()), lexicon.terms)
        .fill_null(-1)
        .to_numpy()
    )
    term_weights = padded_weights[term_indices].reshape(1 + len(STEM_LENGTHS), -1)
    weights = term_weights.max(axis=0)
    is_insult = np.asarray(pc.is_in(tokens.words, pa.array(INSULTS)))

    features = {"words": tokens.n_words}
    lexicon_masks = {
        "insult": is_insult,
        "whole_word": term_weights[0] > _WEIGHT_THRESHOLDS[1],
    }
    lexicon_masks |= {
        f"grade_{i}": weights > threshold
        for i, threshold in enumerate(_WEIGHT_THRESHOLDS)
    }
    for name, mask in lexicon_masks.items():
        hits = tokens.places(mask)
        features[f"{name}_hits"], features[f"{name}_density"] = tokens.count(
            hits
        ), tokens.density(hits)

    hits = tokens.places(weights > 0)
    hit_weights = weights[tokens.numbers[hits]]
    offsets = tokens.spaced(hits)
    prefix_sums = np.append(0, np.cumsum(hit_weights))
    window_sums = (
        prefix_sums[np.searchsorted(offsets, offsets + _PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )
    features["strongest_term"] = tokens.peak(hits, hit_weights)
    features["strongest_passage"] = tokens.peak(hits, window_sums)
    features["weight_density"] = tokens.count(hits, hit_weights) / np.maximum(
        tokens.n_words, 1
    )

    abuse_hits = tokens.places(is_insult | (weights > _WEIGHT_THRESHOLDS[1]))
    pronoun_hits = tokens.places(
        pc.is_in(tokens.words, pa.array(SECOND_PERSON_PRONOUNS))
    )
    pronoun_offsets = np.concatenate([[-np.inf], tokens.spaced(pronoun_hits), [np.inf]])
    offsets = tokens.spaced(abuse_hits)
    next_idx = np.searchsorted(pronoun_offsets, offsets)
    distances = np.minimum(
        pronoun_offsets[next_idx] - offsets, offsets - pronoun_offsets[next_idx - 1]
    )
    features["second_person_density"] = tokens.density(pronoun_hits)
    features["second_person_hits"] = tokens.count(abuse_hits[distances <= _NEAR_WORDS])
    features["second_person_closeness"] = tokens.peak(
        abuse_hits, (distances < _PASSAGE_WORDS) / (1 + distances)
    )

    style_masks = {
        "capitals": pc.match_substring_regex(tokens.spellings, r"\p{Lu}{2}"),
        "exclamation": pc.match_substring_regex(tokens.spellings, r"[!?]"),
        "punctuation_run": pc.match_substring_regex(
            tokens.spellings, r"[[:punct:]]{2}"
        ),
        "obfuscation": tokens.disguised,
        "obfuscated_abuse": np.asarray(tokens.disguised)
        & (is_insult | (weights > _WEIGHT_THRESHOLDS[1])),
    }
    rates = {
        f"{name}_rate": tokens.density(tokens.places(style_mask))
        for name, style_mask in style_masks.items()
    }
    return features | rates


def feature_lists(lexicon: Lexicon, texts: list[bytes]) -> pa.Array:
    """Return the features from :func:`measure` as one list per text."""
    matrix = np.column_stack(list(measure(texts, lexicon).values())).astype(float)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=None)
    return sorted_values[find_run_starts(sorted_values)]
