"""Detect benchmark contamination in training documents using per-shard suffix arrays.

Each task builds a word-level index of its documents, one shard at a time, and searches it for every
suffix of every benchmark item. The corpus is read once and not shuffled. A benchmark larger than
``block_bytes`` is sent to the executors in blocks of that size, with one corpus scan per block.

A *bucket* is the range of a suffix array whose suffixes share a word prefix. The search for a
window starts from its bucket, and windows without a bucket are skipped. The cost per shard is
therefore roughly independent of the benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm import spans
from formgrid.llm.batches import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    map_text_batches,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_bytes,
    split_words,
    to_struct_array,
    build_translation_table,
)
from formgrid.llm.rows import (
    KEY,
    MAX_RANK,
    join_results,
    derive_columns,
    rank_to_doc_id,
    key_columns,
    temp_column_name,
    text_bytes,
)
from formgrid.llm.suffixes import SuffixArraySearch, sort_by_doubling
from formgrid.operators.bounded import union_all
from formgrid.storage.scratch import stage

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

# Number of prefix words in a bucket key. Shorter windows use all of their words.
_PREFIX_WORDS = 5

_TRANSLATION_TABLE = build_translation_table(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_HITS_SCHEMA = f"n_words long, spans {spans.SPANS_TYPE}, items array<string>"
_MATCHES_SCHEMA = (
    "item_id string, item_start long, n_words long, rank long, doc_start long"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that match a window of ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``hits`` (maximal word spans), ``n_hit``, ``item_ids`` (distinct, sorted strings)
    and ``contaminated``, which is true when at least one word matches and the matched fraction is
    at least ``1 / threshold_denominator``.

    Null and empty texts have no words, in both documents and items. An item with a null id marks
    words but is omitted from ``item_ids``, and duplicate items count once. See :mod:`formgrid.llm`
    for the handling of null ids, duplicate rows, long texts, column name conflicts and empty tables.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def build_hits_column(block: DataFrame) -> Column:
        return map_text_batches(
            partial(_find_hits, _WindowIndex(block, window)), _HITS_SCHEMA, shard_bytes
        )

    def build_output_columns(hits: Column) -> dict[str, Column]:
        n_hit = spans.total_span_length(hits["spans"])
        return {
            "n_words": hits["n_words"],
            "hits": hits["spans"],
            "n_hit": n_hit,
            "item_ids": F.sort_array(F.array_distinct(F.array_compact(hits["items"]))),
            "contaminated": (n_hit > 0)
            & (threshold_denominator * n_hit >= hits["n_words"]),
        }

    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    if not other_blocks:
        return derive_columns(
            docs, build_hits_column(first_block), build_output_columns
        )

    def stage_block_hits(block: DataFrame) -> DataFrame:
        hits_df = docs.select(
            *key_columns(), build_hits_column(block).alias("found")
        ).select(*KEY, "found.*")
        return stage(hits_df.filter(F.size("spans") > 0), "hits")

    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "items")
    ]
    first_hits_col = temp_column_name()
    other_hits_col = temp_column_name()
    joined_df = join_results(
        docs,
        union_all(map(stage_block_hits, other_blocks)).groupBy(*KEY).agg(*agg_exprs),
        other_hits_col,
    )

    def concat_hits_field(name: str) -> Column:
        return F.concat(
            F.col(first_hits_col)[name],
            F.coalesce(F.col(other_hits_col)[name], F.array()),
        )

    hits = F.col(first_hits_col).withField(
        "spans", spans.merge_spans(concat_hits_field("spans"))
    )
    hits = hits.withField("items", concat_hits_field("items"))
    return derive_columns(
        joined_df.withColumn(first_hits_col, build_hits_column(first_block)),
        hits,
        build_output_columns,
    ).drop(first_hits_col, other_hits_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the documents flagged by :func:`mark_contamination`, preserving the input columns."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    marked_df = mark_contamination(packed_df, benchmark, **options)
    return marked_df.filter(~F.col("contaminated")).select("row.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact corpus match for each item suffix, starting at word ``item_start``.

    Returns the match length (``n_words``) and its first occurrence (``doc_id`` and ``doc_start``).
    Word offsets are zero-based. Suffixes whose first word is not in the corpus are omitted.
    """
    texts = docs.select(key_columns()[0], text_bytes().alias("text"))

    def stage_partition_matches(block: DataFrame) -> DataFrame:
        search = partial(
            _find_longest_in_partition, _BenchmarkBlock(block), shard_bytes
        )
        return stage(texts.mapInArrow(search, _MATCHES_SCHEMA), "matches")

    matches_df = union_all(
        map(stage_partition_matches, _split_benchmark(benchmark, block_bytes))
    )
    best_match = F.min(
        F.struct(-F.col("n_words"), "rank", "doc_start", "n_words")
    ).alias("best")
    location_cols = rank_to_doc_id("best.rank").alias("doc_id"), "best.doc_start"
    suffix_key = ["item_id", "item_start"]
    return (
        matches_df.groupBy(*suffix_key)
        .agg(best_match)
        .select(*suffix_key, "best.n_words", *location_cols)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    n_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


class _BenchmarkBlock:
    """A benchmark block stored as a flat array of dictionary-encoded words."""

    def __init__(self, block: DataFrame):
        table = block.toArrow()
        words = split_words(table["text"].to_pylist(), _TRANSLATION_TABLE)
        self.ids = table["item_id"].combine_chunks()
        self.firsts = words.firsts
        self.words = words.array().dictionary_encode()

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start offset and length of every suffix."""
        item_indices = lengths_to_parent_indices(np.diff(self.firsts))
        starts = np.arange(len(self.words))
        return item_indices, starts, self.firsts[item_indices + 1] - starts


class _WindowIndex(_BenchmarkBlock):
    """A benchmark block with its windows indexed by word prefix."""

    def __init__(self, block: DataFrame, window: int):
        super().__init__(block)
        self.window, self.widths = window, np.minimum(np.diff(self.firsts), window)

    @cached_property
    def by_leading_words(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Map each prefix length to its sorted prefix hashes and their window start offsets."""
        prefix_lengths = np.minimum(self.widths, _PREFIX_WORDS)
        tables = {}
        n_windows = np.diff(self.firsts) - self.widths + 1
        for n in np.unique(prefix_lengths[prefix_lengths > 0]).tolist():
            starts = concat_ranges(
                self.firsts[:-1][prefix_lengths == n], n_windows[prefix_lengths == n]
            )
            hashes = _hash_prefixes(self.words.indices.to_numpy(), starts, n)
            order = np.argsort(hashes)
            tables[n] = hashes[order], starts[order]
        return tables


def _hash_prefixes(
    word_ids: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        hashes = mix64(hashes + word_ids[starts + offset].astype(np.uint64))
    return hashes


class _SuffixArrayShard:
    """A word-level suffix array over one shard. Each document ends with a unique sentinel."""

    def __init__(self, texts: list[bytes], items: _BenchmarkBlock):
        words = split_words(texts, _TRANSLATION_TABLE)
        encoded = words.array().dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        word_ids = np.insert(encoded.indices.to_numpy(), words.firsts[1:], sentinels)
        benchmark_to_shard = pc.index_in(
            items.words.dictionary, encoded.dictionary
        ).fill_null(-1)
        self.search = SuffixArraySearch(
            word_ids,
            sort_by_doubling(word_ids),
            benchmark_to_shard.take(items.words.indices).to_numpy(),
        )
        self.n_words = np.diff(words.firsts)
        self._offsets = lengths_to_offsets(self.n_words + 1)
        # Re-encode with benchmark word ids, or -1 for other words. The extra slot absorbs index -1.
        shard_to_benchmark = np.full(sentinels[-1] + 2, -1, np.int32)
        shard_to_benchmark[benchmark_to_shard.to_numpy()] = np.arange(
            len(benchmark_to_shard)
        )
        self._as_benchmark = shard_to_benchmark[word_ids]

    def buckets(self, window_index: _WindowIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and 2 x N bucket bounds of the windows whose prefix is in the shard."""
        oov_cumsum = lengths_to_offsets(self._as_benchmark < 0)
        matches = [np.zeros((3, 0), np.int64)]
        for n, (window_hashes, starts) in window_index.by_leading_words.items():
            in_vocab = np.append(oov_cumsum[n:] == oov_cumsum[:-n], np.zeros(n, bool))
            suffix_ranks = np.flatnonzero(in_vocab[self.search.suffixes])
            hashes = _hash_prefixes(
                self._as_benchmark, self.search.suffixes[suffix_ranks], n
            )
            run_starts = find_run_starts(hashes)
            run_ends = run_starts + np.diff(run_starts, append=len(hashes)) - 1
            order = np.argsort(hashes[run_starts])
            low, high = (
                window_hashes.searchsorted(hashes[run_starts[order]], side)
                for side in ("left", "right")
            )
            run_indices = np.repeat(order, high - low)
            window_starts = starts[concat_ranges(low, high - low)]
            matches.append(
                np.stack(
                    [
                        window_starts,
                        suffix_ranks[run_starts[run_indices]],
                        suffix_ranks[run_ends[run_indices]] + 1,
                    ]
                )
            )
        matches = np.hstack(matches)
        return matches[0], matches[1:]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions to document indices and word offsets within those documents."""
        doc_indices = np.searchsorted(self._offsets, positions, "right") - 1
        return doc_indices, positions - self._offsets[doc_indices]


def _find_hits(items: _WindowIndex, texts: list[bytes]) -> pa.Array:
    shard = _SuffixArrayShard(texts, items)
    n_docs = len(texts)
    window = items.window
    starts, buckets = shard.buckets(items)
    item_indices = np.searchsorted(items.firsts, starts, "right") - 1
    match_lengths = shard.search.longest(
        starts, items.firsts[item_indices + 1] - starts, buckets
    )
    is_hit = match_lengths >= items.widths[item_indices]
    item_indices, widths = item_indices[is_hit], items.widths[item_indices[is_hit]]
    low, high = shard.search.interval(starts[is_hit], widths, buckets[:, is_hit])

    # Identical windows share an interval, so deduplicate them across items and look each up once.
    _, unique_indices, window_ids = np.unique(
        low * (window + 1) + widths, return_index=True, return_inverse=True
    )
    counts = (high - low)[unique_indices]
    doc_indices, word_offsets = shard.locate(
        shard.search.suffixes[concat_ranges(low[unique_indices], counts)]
    )
    hit_spans = spans.build_span_lists(
        doc_indices,
        word_offsets,
        word_offsets + np.repeat(widths[unique_indices], counts),
        n_docs,
    )
    window_docs = _drop_duplicates(
        pa.table({"kind": lengths_to_parent_indices(counts), "doc": doc_indices})
    )
    pairs = window_docs.join(
        _drop_duplicates(pa.table({"kind": window_ids, "item": item_indices})), "kind"
    )
    pairs = _drop_duplicates(pairs.select(["doc", "item"])).sort_by("doc")
    item_ids_by_doc = to_list_array(
        items.ids.take(pairs["item"].to_numpy()), pairs["doc"].to_numpy(), n_docs
    )
    return to_struct_array(
        n_words=shard.n_words, spans=hit_spans, items=item_ids_by_doc
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names).aggregate([])


def _find_longest_in_partition(
    items: _BenchmarkBlock, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the longest match for every suffix across all shards of one partition."""
    item_indices, starts, lengths = items.suffixes()
    # Rows are start, rank and negated length. lexsort keys on the last row first, so the best match sorts first.
    best_matches = np.repeat([[0], [MAX_RANK], [0]], len(starts), axis=1)
    for batch in batches:
        for shard_slice in slice_by_bytes(batch["text"], shard_bytes):
            rows = batch[shard_slice].sort_by("rank")
            shard = _SuffixArrayShard(rows["text"].to_pylist(), items)
            match_lengths = shard.search.longest(starts, lengths)
            candidates = np.flatnonzero(
                (match_lengths > 0) & (match_lengths >= -best_matches[2])
            )
            intervals = np.stack(
                shard.search.interval(starts[candidates], match_lengths[candidates]),
                axis=1,
            )
            intervals, inverse = np.unique(intervals, axis=0, return_inverse=True)
            first_positions = np.minimum.reduceat(
                np.append(shard.search.suffixes, 0), intervals.ravel()
            )
            doc_indices, word_offsets = shard.locate(
                first_positions[::2][inverse.ravel()]
            )
            shard_matches = np.stack(
                [
                    word_offsets,
                    rows["rank"].to_numpy()[doc_indices],
                    -match_lengths[candidates],
                ]
            )
            is_better = (
                np.lexsort(
                    np.stack([best_matches[:, candidates], shard_matches], axis=2)
                )[:, 0]
                == 1
            )
            best_matches[:, candidates[is_better]] = shard_matches[:, is_better]
    matches = {
        "item_id": items.ids.take(item_indices),
        "item_start": starts - items.firsts[item_indices],
        "n_words": -best_matches[2],
        "rank": best_matches[1],
        "doc_start": best_matches[0],
    }
    yield pa.record_batch(matches).filter(best_matches[2] < 0)
