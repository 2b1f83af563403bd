"""Build each document's word shingle set, ordered rarest first, and choose its prefix length.

Documents are grouped into blocks. Each block sends its shingles to be counted across the corpus and
receives counts only for those that occur at least twice. A document with too many unique shingles
cannot be similar to any other, which prunes most of a corpus. The remaining documents keep their
shared shingles as *tokens*: 64-bit hashes ordered globally by count, then by hash.

Two sets with an overlap of ``o`` still share ``m`` tokens after the last ``o - m`` of each are dropped
(Wang, Li and Feng, 2012). A larger ``m`` means more posting lists to scan, but fewer pairs to verify.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formgrid.llm.batches import (
    SLICE_BYTES,
    hash_to_buckets,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    slice_by_bytes,
    split_words,
    build_translation_table,
)
from formgrid.llm.exchange import FAN_OUT, Exchange
from formgrid.llm.rows import KEY, key_columns, text_bytes

_TRANSLATION_TABLE = build_translation_table(string.whitespace.encode())
_COUNT_DTYPES = {"tags": "<u4", "counts": "<u4"}
_MARKS = 1 << 22

# Verifying this many tokens of a pair costs about as much as scanning one posting list entry.
_TOKENS_PER_ENTRY = 8

_SETS_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "size": pa.int64(),
        "identity": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
        "need": pa.int32(),
        "cost": pa.int64(),
    }
)


@dataclass(frozen=True)
class ShinglingConfig:
    """Similarity and performance settings. Only the first two fields affect the results."""

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 32
    """Upper bound on the number of prefix tokens a candidate can be required to share."""
    block_bytes: int = 8 << 20
    """Approximate amount of text a task holds in memory at once."""
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if min(self.shingle_words, self.max_matches) < 1 or not 0 < self.share <= 1:
            raise ValueError(
                "shingles and matches need a length, and the threshold lies in (0, 1]"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def build_shingle_sets(docs: DataFrame, config: ShinglingConfig) -> DataFrame:
    """Return each row's ``rank`` and the ``size`` of its shingle set.

    Rows that may be similar to another also get ``identity``, a hash of the set. For each such set,
    at least the first row has the ``tokens``, the ``counts`` of its prefix tokens, the required
    number of matches (``need``), and the posting list entries for its shortest prefix (``cost``).
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total_bytes // config.block_bytes + 1
    exchange = Exchange(n_blocks, _COUNT_DTYPES, config.fan_out)

    def count_shingles(block: pa.Table) -> pa.Table:
        cells = np.sort(_cells(np.concatenate(_hash_shingles(block, config)), n_blocks))
        run_starts = find_run_starts(cells)
        counts = np.diff(run_starts, append=len(cells))
        cells = cells[run_starts]
        return exchange.pack(
            block["block"][0].as_py(), cells >> 32, tags=cells, counts=counts
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        block_ids, tags, counts = exchange.unpack(bucket)
        cell_indices = pa.array(tags).dictionary_encode().indices.to_numpy()
        totals = np.bincount(cell_indices, counts).clip(max=2**32 - 1)[cell_indices]
        is_shared = totals > 1
        bucket_id = bucket["to"][0].as_py()
        return exchange.pack(
            bucket_id,
            block_ids[is_shared],
            tags=tags[is_shared],
            counts=totals[is_shared],
        )

    def build_block_sets(block: pa.Table, count_messages: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        sets, (buckets, tags, totals) = _hash_shingles(block, config), exchange.unpack(
            count_messages
        )
        counts = _lookup_totals(
            _cells(np.concatenate(sets), n_blocks), buckets << 32 | tags, totals
        )
        counts = np.split(counts, lengths_to_offsets(list(map(len, sets)))[1:-1])
        return _sort_sets_by_rank(block["rank"].to_pylist(), sets, counts, config)

    # Both passes over the blocks reuse the same shuffle output.
    blocks = (
        docs.select(*key_columns(), text_bytes().alias("text"))
        .select(
            F.pmod(F.xxhash64(*KEY), F.lit(n_blocks)).alias("block"), "rank", "text"
        )
        .repartition("block")
        .groupBy("block")
    )
    global_counts = exchange.deliver(
        blocks.applyInArrow(count_shingles, exchange.schema)
    ).applyInArrow(merge_counts, exchange.schema)
    return blocks.cogroup(exchange.deliver(global_counts)).applyInArrow(
        build_block_sets, from_arrow_schema(_SETS_SCHEMA)
    )


def choose_min_matches(counts: np.ndarray, size: int, config: ShinglingConfig) -> int:
    """Return the required match count with the lowest estimated cost, given ordered token ``counts``.

    Most candidates are about the same size as the set, so the cost model uses the overlap required
    for equal sizes. Each extra match adds one posting list to the prefix scan. A candidate accounts
    for one entry per match, which gives an estimate of how many candidates remain to be verified.
    """
    threshold = config.share
    matches = np.arange(1, min(config.max_matches, math.ceil(threshold * size)) + 1)
    prefix_lengths = (
        len(counts) - math.ceil(2 * threshold / (1 + threshold) * size) + matches
    )
    entries = lengths_to_offsets(counts - 1)[prefix_lengths.clip(min=0)]
    return int((entries + entries / matches * size / _TOKENS_PER_ENTRY).argmin()) + 1


def _sort_sets_by_rank(
    ranks: list[int],
    sets: list[np.ndarray],
    counts: list[np.ndarray],
    config: ShinglingConfig,
) -> pa.Table:
    rows, seen, threshold = [], set(), config.share
    for rank, hashes, shingle_counts in zip(ranks, sets, counts):
        row = {"rank": rank, "size": len(hashes)}
        rows.append(row)
        shared_indices = np.flatnonzero(shingle_counts > 1)
        min_overlap = math.ceil(threshold * len(hashes))
        if len(shared_indices) < max(min_overlap, 1):
            continue
        row["identity"] = xxhash.xxh3_128_digest(hashes)
        if row["identity"] not in seen:
            seen.add(row["identity"])
            order = shared_indices[
                np.argsort(shingle_counts[shared_indices], kind="stable")
            ]
            min_matches = choose_min_matches(shingle_counts[order], len(hashes), config)
            min_prefix_length = len(order) - min_overlap + 1
            prefix_counts = shingle_counts[order[: min_prefix_length + min_matches - 1]]
            tokens = hashes[order].view(np.int64)
            row.update(
                tokens=tokens,
                counts=prefix_counts,
                need=min_matches,
                cost=prefix_counts[:min_prefix_length].sum(),
            )
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def _cells(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingle hashes to counter cells (bucket and tag). Collisions can only inflate a count."""
    return hash_to_buckets(hashes, n_buckets) << 32 | hashes.astype(np.uint32)


def _lookup_totals(
    cells: np.ndarray, shared_cells: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Look up each cell's total, defaulting to 1 if not shared. A bitmap filters out most misses."""
    bitmap = np.zeros(_MARKS, bool)
    counts = np.ones(len(cells), np.int64)
    bitmap[shared_cells & _MARKS - 1] = True
    candidates = np.flatnonzero(bitmap[cells & _MARKS - 1])
    match_indices = (
        pc.index_in(cells[candidates], pa.array(shared_cells)).fill_null(-1).to_numpy()
    )
    counts[candidates] = np.append(totals, 1)[match_indices]
    return counts


def _hash_shingles(block: pa.Table, config: ShinglingConfig) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sets, width = [], config.shingle_words
    for batch_slice in slice_by_bytes(block["text"], SLICE_BYTES):
        words = split_words(block["text"][batch_slice].to_pylist(), _TRANSLATION_TABLE)
        # Zero-pad every text so that one shorter than the shingle width still yields a shingle.
        padded = np.insert(words.hashes(), np.repeat(words.firsts[1:], width), 0)
        hashes = padded[:-width]
        for offset in range(1, width):
            hashes = mix64(hashes) + padded[offset : offset - width]
        for text_index, (start, end) in enumerate(pairwise(words.firsts.tolist())):
            n_shingles = max(end - start - width + 1, end > start)
            text_hashes = np.sort(hashes[start + text_index * width :][:n_shingles])
            sets.append(text_hashes[find_run_starts(text_hashes)])
    return sets
