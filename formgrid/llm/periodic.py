"""Detect repetition loops in text: all periodic runs of words, with any period length.

Short periods are found by comparing the text with itself at each lag. Longer periods are searched
at doubling scales. At scale ``k``, every word ``k``-gram is hashed, and the smallest hashes in each
window of size ``k`` are its *minimizers*. In a run whose period is between ``k / 2`` and ``k``, a
window covers every phase, so adjacent minimizers are equal and exactly one period apart. Each such
pair is a seed, from which the run is extended in both directions word by word.

A text of ``n`` words requires ``log n`` scales. No shuffle is needed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import (
    SPACE,
    to_list_array,
    mix64,
    lengths_to_offsets,
    map_text_batches,
    find_run_starts,
    split_words,
    to_struct_array,
    build_translation_table,
)
from formgrid.llm.rows import derive_columns

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"

# Periods up to this power of two are too short to benefit from minimizers.
_MAX_LAG = 8

# With fewer repeats, a run is not guaranteed to contain two of its minimizers.
_MIN_REPEATS = 4

_TRANSLATION_TABLE = build_translation_table(string.whitespace.encode(), lower=False)


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each run in ``text`` to its first period and add ``runs``, sorted by start and period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of
    ``length`` words from ``start`` that cannot be extended in either direction with its smallest
    ``period``. It has at least ``min_words`` words and ``min_repeats`` periods; ``min_repeats`` must
    be 4 or more. Runs may overlap and nest. A word is removed, along with its leading whitespace, if
    it falls after the first period of any run that contains it. All other text is unchanged.

    Null and empty texts have no runs and are returned unchanged. Only the text is used, so ids may
    be null or duplicated. See :mod:`formgrid.llm` for the handling of long texts, column name
    collisions and empty tables.
    """
    if min_repeats < _MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {_MIN_REPEATS}")

    def build_outputs(result: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(result["text"].cast("string"), "text"),
            "runs": result["runs"],
        }

    collapse = partial(_collapse_batch, min_repeats, min_words)
    return derive_columns(
        docs,
        map_text_batches(collapse, f"runs {RUNS_SCHEMA}, text binary"),
        build_outputs,
    )


def _collapse_batch(min_repeats: int, min_words: int, texts: list[bytes]) -> pa.Array:
    """Return each text's runs and its collapsed text, which is null if there are no runs."""
    words = split_words(texts, _TRANSLATION_TABLE)
    encoded = words.array().dictionary_encode()
    # Unique sentinels on both sides of every text stop runs from crossing text boundaries.
    sentinels = len(encoded.dictionary) + np.arange(len(words.firsts))
    symbols = np.insert(encoded.indices.to_numpy(), words.firsts, sentinels)
    n_words = np.diff(words.firsts)
    max_periods = np.append(np.repeat(n_words, n_words + 1), 0) // min_repeats
    starts, lengths, periods = _find_runs(symbols, max_periods, min_repeats, min_words)

    text_offsets = lengths_to_offsets(n_words + 1) + 1
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    flat_runs = to_struct_array(
        start=starts - text_offsets[text_indices], length=lengths, period=periods
    )
    runs = to_list_array(flat_runs, text_indices, len(texts))
    collapsed = [None] * len(texts)
    for i in np.unique(text_indices).tolist():
        collapsed[i] = _keep_first_periods(
            texts[i], *map(np.asarray, runs[i].values.flatten())
        )
    return to_struct_array(runs=runs, text=pa.array(collapsed, pa.binary()))


def _find_runs(
    symbols: np.ndarray, max_periods: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return the runs as three rows: starts, lengths and periods.

    ``max_periods`` holds the longest possible period at each position.
    """
    candidates = [_find_runs_at_lag(symbols, lag) for lag in range(1, _MAX_LAG + 1)]
    candidates += [
        _extend_seeds(symbols, *seeds)
        for seeds in _find_seeds_by_scale(symbols, max_periods)
    ]
    runs = np.hstack(candidates)
    runs = runs[:, runs[1] >= np.maximum(min_repeats * runs[2], min_words)]
    # Deduplicate: a run is also detected at multiples of its period, with the same boundaries.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, find_run_starts(runs[0], runs[1])]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _find_runs_at_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    """Return the maximal spans in which symbols ``lag`` positions apart are equal."""
    matches = np.flatnonzero(symbols[lag:] == symbols[:-lag])
    run_starts = find_run_starts(matches - np.arange(len(matches)))
    lengths = np.diff(run_starts, append=len(matches)) + lag
    return np.stack([matches[run_starts], lengths, np.full(len(run_starts), lag)])


def _find_seeds_by_scale(
    symbols: np.ndarray, max_periods: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per scale, the start and spacing of each chain of equal, evenly spaced minimizers."""
    positions = np.arange(len(symbols))
    hashes = mix64(symbols.astype(np.uint64) + 1)
    scale = 1
    while (eligible := max_periods[positions] > scale).any():
        positions = positions[eligible]
        hashes = hashes[eligible]
        hashes = mix64(hashes) + np.roll(hashes, -scale)
        scale = 2 * scale
        if scale > _MAX_LAG:
            minimizers = _find_minimizers(hashes, scale)
            gaps = np.diff(positions[minimizers])
            same_hash = np.diff(hashes[minimizers]) == 0
            pairs = np.flatnonzero(same_hash & (2 * gaps > scale) & (gaps <= scale))
            chain_starts = pairs[
                find_run_starts(pairs - np.arange(len(pairs)), gaps[pairs])
            ]
            yield positions[minimizers[chain_starts]], gaps[chain_starts]


def _find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the positions of all sliding-window minima, including ties."""

    def rolling_reduce(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        for power in range(window_size.bit_length() - 1):
            values = reducer(values[: -(1 << power)], values[1 << power :])
        return values

    minima = np.pad(rolling_reduce(np.minimum, hashes), window_size - 1)
    return np.flatnonzero(hashes == rolling_reduce(np.maximum, minima))


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend each seed in both directions to the maximal span with its period."""

    def count_matches(origins: np.ndarray, direction: int) -> np.ndarray:
        lengths = np.zeros_like(origins)
        active = np.arange(len(origins))
        stride = 2 * _MAX_LAG
        while len(active):
            indices = origins[active, None] + direction * (
                lengths[active, None] + np.arange(stride)
            )
            shifted_indices = indices + periods[active, None]
            matches = symbols.take(indices, mode="clip") == symbols.take(
                shifted_indices, mode="clip"
            )
            all_match = matches.all(axis=1)
            lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
            active, stride = active[all_match], 2 * stride
        return lengths

    n_before = count_matches(positions - 1, -1)
    n_after = count_matches(positions, 1)
    return np.stack([positions - n_before, n_before + n_after + periods, periods])


def _keep_first_periods(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> bytes:
    in_word = (
        np.frombuffer(text.translate(_TRANSLATION_TABLE) + b" ", np.uint8) != SPACE
    )
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    cut_starts, cut_ends = (
        np.sort(word_ends[starts + n - 1]).tolist() for n in (periods, lengths)
    )
    return b"".join(
        text[start:end] for start, end in zip([0, *cut_ends], [*cut_starts, None])
    )
