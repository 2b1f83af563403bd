"""Executor-side helpers for Arrow text batches: slicing, tokenization and run indexing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from formgrid.llm.rows import text_bytes

SLICE_BYTES = 1 << 20
SPACE = ord(" ")

# Per-row overhead added to each text's size, which bounds the number of texts in a slice.
_ROW_BYTES = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)


class TokenizedTexts(NamedTuple):
    """Words from multiple texts in one contiguous buffer, each followed by a single space."""

    data: bytes
    offsets: np.ndarray  # byte offset of each word in data, followed by the end offset
    firsts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count

    def array(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, including their trailing spaces."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        lengths = np.diff(self.offsets)
        n_chunks = (lengths + 7) // 8
        word_idx = lengths_to_parent_indices(n_chunks)
        chunk_offsets = 8 * concat_ranges(np.zeros_like(lengths), n_chunks)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        excess_bits = (
            (8 * (chunk_offsets + 8 - lengths[word_idx])).clip(min=0).view(np.uint64)
        )
        chunk_hashes = mix64(
            uint64_view[self.offsets[word_idx] + chunk_offsets]
            << excess_bits
            >> excess_bits
        )
        chunk_hashes = mix64(mix64(chunk_hashes + chunk_offsets.view(np.uint64)))
        return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])


def build_translation_table(separators: Iterable[int], lower: bool = True) -> bytes:
    """Build a byte translation table for :func:`split_words`. Lowercasing applies to A-Z only."""
    table = bytearray(range(256))
    if lower:
        table[ord("A") : ord("Z") + 1] = string.ascii_lowercase.encode()
    separator_set = set(separators)
    return bytes(SPACE if byte in separator_set else byte for byte in table)


def split_words(texts: Sequence[bytes], table: bytes) -> TokenizedTexts:
    """Tokenize texts, splitting on the bytes that the translation table maps to spaces."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
    is_word_byte = data != SPACE
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    word_bytes = data[1:][is_word_byte[1:] | is_word_byte[:-1]]
    first_word_indices = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        word_bytes.tobytes(), lengths_to_offsets(ends - starts + 1), first_word_indices
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(start_offsets // target_bytes), len(texts)]
        )
    ]


def map_text_batches(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per document, passing whole texts in batches of about ``target_bytes``."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[rows].to_pylist())
                for rows in slice_by_bytes(texts, target_bytes)
            ]
        )

    return F.arrow_udf(apply_to_slices, return_type)(text_bytes())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the parent segment index for each element of the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> _HALF_BITS
    values *= _HASH_MULTIPLIER
    return values


def hash_to_buckets(values: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Hash each value to a bucket in ``[0, n_buckets)``."""
    return (mix64(values.astype(np.uint64)) >> _HALF_BITS).astype(np.int64) % n_buckets


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into one list per parent. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
