"""Exact substring deduplication across documents, with one suffix array per shard.

A suffix array covers only its own shard, so identical strings must be routed to the same one:

1. Every window of ``length`` bytes has an *anchor* (a minimizer): the minimum hash of its shorter
   substrings. Identical windows have the same anchor, as do about a dozen consecutive windows.
2. Anchors are counted across the corpus through :mod:`formgrid.llm.exchange`, which shuffles about
   one byte per hop per byte of text, before compression. A window whose anchor occurs once is unique
   and is skipped. Every other anchor is assigned a shard based on one of its locations, so the
   anchors of a repeated passage mostly map to the same shard.
3. Each run of windows with the same shard is shuffled there as a *piece*. The shard builds a suffix
   array by induced sorting and uses the permuted LCP array to find byte-identical windows.
4. A hot anchor (``crowded``) is salted across several shards. The earliest windows from each of
   those shards are then compared with a regular aggregation.

Hashes only determine where bytes are compared, so a collision never changes the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.llm import spans
from formgrid.llm.batches import (
    hash_to_buckets,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from formgrid.llm.exchange import FAN_OUT, Exchange
from formgrid.llm.rows import (
    KEY,
    MAX_RANK,
    join_results,
    key_columns,
    temp_column_name,
    stage_with_shuffle_cleanup,
    text_bytes,
)
from formgrid.llm.suffixes import permuted_lcp_array, sort_by_inducing
from formgrid.operators.skew import with_group_aggregates

# Anchors that first occur in the same zone of this many bytes are routed to the same shard.
_ZONE_BYTES = 256

# Hash text in batches small enough to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15

_ANCHOR_DTYPES = {"tags": "<u4", "zones": "<u2", "weights": "<u2"}
_ROUTE_DTYPES = {"tags": "<u4", "shards": "<u4", "ways": "<u4"}
_PIECES_SCHEMA = (
    "shard long, rank long, digest long, start long, crowded boolean, piece binary"
)
_MATCHES_SCHEMA = "rank long, digest long, start long, end long, unsettled binary"


class _ShardingConfig(NamedTuple):
    """Settings shared by tasks. ``n_shards`` is also the document block and anchor bucket count."""

    length: int
    n_shards: int
    crowd: int
    fan_out: int = FAN_OUT

    @property
    def anchors(self) -> Exchange:
        """The exchange that sends anchors from document blocks to anchor buckets."""
        return Exchange(self.n_shards, _ANCHOR_DTYPES, self.fan_out)

    @property
    def routes(self) -> Exchange:
        """The exchange that sends shard assignments from anchor buckets back to document blocks."""
        return Exchange(self.n_shards, _ROUTE_DTYPES, self.fan_out)


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 4 << 20,
    crowd: int = 8192,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``removed``, the maximal UTF-8 byte spans removed, and ``kept``, the remaining bytes. A span
    can split a character; use ``make_valid_utf8(kept)`` to get valid text. Substrings are matched
    against the original input and never cross documents. Repeats within a single id are kept, as
    are texts shorter than ``length``.

    A task holds the data derived from about ``shard_bytes`` of the corpus at a time, and about
    ``crowd`` occurrences of any one anchor. With more than ``fan_out`` shards, anchors are exchanged
    in two hops. None of these settings affects the result. See :mod:`formgrid.llm` for the handling
    of null and empty texts, null ids, duplicate rows, column name collisions and empty tables.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(*key_columns(), text_bytes().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    config = _ShardingConfig(length, total_bytes // shard_bytes + 1, crowd, fan_out)

    result_col = temp_column_name()
    removed_spans = F.col(result_col)["spans"]
    outputs = {
        "removed": spans.spans_or_empty(removed_spans),
        "kept": spans.remove_spans(text_bytes(), removed_spans),
    }
    return (
        join_results(docs, _find_repeated_spans(texts, config), result_col)
        .withColumns(outputs)
        .drop(result_col)
    )


def _find_repeated_spans(texts: DataFrame, config: _ShardingConfig) -> DataFrame:
    # Both passes over the blocks reuse the same shuffle output.
    texts_with_block = texts.withColumn(
        "block", F.pmod(F.xxhash64(*KEY), F.lit(config.n_shards))
    )
    blocks = texts_with_block.repartition("block").groupBy("block")
    anchors = blocks.applyInArrow(
        lambda block: _list_anchors(config, block), config.anchors.schema
    )
    buckets = config.anchors.deliver(anchors)
    routes = buckets.applyInArrow(
        lambda bucket: _route_anchors(config, bucket), config.routes.schema
    )
    cogrouped = blocks.cogroup(config.routes.deliver(routes))
    pieces = cogrouped.applyInArrow(
        lambda block, block_routes: _extract_candidate_pieces(
            config, block, block_routes
        ),
        _PIECES_SCHEMA,
    )
    shards = pieces.groupBy("shard")
    matches = shards.applyInArrow(
        lambda shard: _compare_windows(config, shard), _MATCHES_SCHEMA
    )
    matches = stage_with_shuffle_cleanup(matches, "passages")

    unresolved = matches.filter(F.isnotnull("unsettled"))
    ranked = with_group_aggregates(
        unresolved, ["unsettled"], ["rank", "start"], first=(F.min, "rank")
    )
    cross_shard_duplicates = ranked.filter(F.col("rank") > F.col("first")).drop("first")
    duplicates = matches.filter(F.isnull("unsettled")).unionByName(
        cross_shard_duplicates
    )
    spans_by_doc = duplicates.groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.withColumn("spans", spans.merge_spans(F.col("spans")))


def _list_anchors(config: _ShardingConfig, block: pa.Table) -> pa.Table:
    """Return a block's distinct anchors by bucket, each with its first zone and a weight."""
    runs = _AnchorRuns(block, config)
    order = np.argsort(runs.anchors)
    group_starts = find_run_starts(runs.anchors[order])
    anchors = runs.anchors[order[group_starts]]
    weights = np.add.reduceat((runs.n_windows // _ZONE_BYTES + 1)[order], group_starts)
    zones = np.minimum.reduceat(runs.starts[order], group_starts) // _ZONE_BYTES
    block_id = block["block"][0].as_py()
    weights = weights.clip(max=2**16 - 1)
    return config.anchors.pack(
        block_id, anchors >> 32, tags=anchors, zones=zones, weights=weights
    )


def _route_anchors(config: _ShardingConfig, bucket: pa.Table) -> pa.Table:
    """Return each block's repeated anchors with their target shard and number of shards needed."""
    blocks, tags, zones, weights = config.anchors.unpack(bucket)
    order = np.sort(tags << 31 | np.arange(len(tags))) & (1 << 31) - 1
    group_starts = find_run_starts(tags[order])
    anchor_idx = np.empty_like(order)
    anchor_idx[order] = lengths_to_parent_indices(
        np.diff(group_starts, append=len(order))
    )
    total_weights = np.add.reduceat(weights[order], group_starts)[anchor_idx]
    repeated_idx = np.flatnonzero(total_weights > 1)
    first_idx = order[group_starts[anchor_idx[repeated_idx]]]
    return config.routes.pack(
        bucket["to"][0].as_py(),
        blocks[repeated_idx],
        tags=tags[repeated_idx],
        shards=hash_to_buckets(
            blocks[first_idx] << 16 | zones[first_idx], config.n_shards
        ),
        ways=np.minimum(
            total_weights[repeated_idx] // config.crowd + 1, config.n_shards
        ),
    )


def _extract_candidate_pieces(
    config: _ShardingConfig, block: pa.Table, routes: pa.Table
) -> pa.Table:
    """Extract a block's candidate duplicate byte ranges, each with its target shard."""
    runs = _AnchorRuns(block, config)
    buckets, tags, shards, n_salts = config.routes.unpack(routes)
    route_idx = (
        pc.index_in(runs.anchors, pa.array(buckets << 32 | tags))
        .fill_null(-1)
        .to_numpy()
    )
    routed_runs = np.flatnonzero(route_idx >= 0)
    route_idx = route_idx[routed_runs]
    doc_idx = runs.docs[routed_runs]
    ranks, digests = (runs.keys[name].to_numpy()[doc_idx] for name in KEY)
    shard = (
        shards[route_idx] + hash_to_buckets(ranks ^ digests, n_salts[route_idx])
    ) % config.n_shards
    is_salted = n_salts[route_idx] > 1

    first_runs = find_run_starts(
        routed_runs - np.arange(len(routed_runs)), doc_idx, shard, is_salted
    )
    starts = runs.starts[routed_runs[first_runs]]
    ends = (
        starts
        + np.add.reduceat(runs.n_windows[routed_runs], first_runs)
        + config.length
        - 1
    )
    pieces = [
        runs.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.table(
        {
            "shard": shard[first_runs],
            "rank": ranks[first_runs],
            "digest": digests[first_runs],
            "start": starts - runs.offsets[doc_idx[first_runs]],
            "crowded": is_salted[first_runs],
            "piece": pa.array(pieces, pa.binary()),
        }
    )


def _compare_windows(config: _ShardingConfig, shard: pa.Table) -> pa.Table:
    """Return a shard's duplicate spans, plus one row per window that needs a cross-shard check."""
    ranks, digests, starts, is_salted = (
        shard[name].to_numpy() for name in (*KEY, "start", "crowded")
    )
    encoded = shard["piece"].combine_chunks().dictionary_encode()
    pieces = encoded.dictionary.to_pylist()
    piece_ids = encoded.indices.to_numpy()
    data = b"".join(pieces)
    offsets = lengths_to_offsets(list(map(len, pieces)))
    n_windows = np.diff(offsets) - config.length + 1
    min_piece_ranks = np.full(len(pieces), MAX_RANK)
    np.minimum.at(min_piece_ranks, piece_ids, ranks)
    window_ranks = np.full(len(data), MAX_RANK)
    window_ranks[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
        min_piece_ranks, n_windows
    )
    min_window_ranks = _min_over_equal_windows(data, window_ranks, config.length)

    # Later duplicates of an entire piece need no per-window comparison.
    duplicate_rows = np.flatnonzero(ranks > min_piece_ranks[piece_ids])
    original_rows = np.flatnonzero(ranks == min_piece_ranks[piece_ids])
    window_rows = np.repeat(original_rows, n_windows[piece_ids[original_rows]])
    window_offsets = concat_ranges(
        offsets[piece_ids[original_rows]], n_windows[piece_ids[original_rows]]
    )
    is_duplicate = min_window_ranks[window_offsets] < ranks[window_rows]
    run_starts = find_run_starts(window_rows, is_duplicate)
    run_lengths = np.diff(run_starts, append=len(window_rows))[is_duplicate[run_starts]]
    run_starts = run_starts[is_duplicate[run_starts]]
    unresolved = np.flatnonzero(~is_duplicate & is_salted[window_rows])

    span_rows = np.concatenate(
        [duplicate_rows, window_rows[run_starts], window_rows[unresolved]]
    )
    span_offsets = np.concatenate(
        [
            offsets[piece_ids[duplicate_rows]],
            window_offsets[run_starts],
            window_offsets[unresolved],
        ]
    )
    window_counts = np.concatenate(
        [n_windows[piece_ids[duplicate_rows]], run_lengths, np.ones_like(unresolved)]
    )
    windows = [
        data[offset : offset + config.length]
        for offset in window_offsets[unresolved].tolist()
    ]
    span_starts = starts[span_rows] + span_offsets - offsets[piece_ids[span_rows]]
    return pa.table(
        {
            "rank": ranks[span_rows],
            "digest": digests[span_rows],
            "start": span_starts,
            "end": span_starts + window_counts + config.length - 1,
            "unsettled": pa.array(
                [None] * (len(span_rows) - len(windows)) + windows, pa.binary()
            ),
        }
    )


class _AnchorRuns:
    """A block's concatenated texts, split into runs of windows that share a document and anchor.

    An anchor's upper 32 bits hold its bucket, and the lower 32 bits hold its tag.
    """

    def __init__(self, block: pa.Table, config: _ShardingConfig):
        block = block.sort_by([(name, "ascending") for name in KEY])
        texts = block["text"].to_pylist()
        self.keys = block.select(KEY)
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets(list(map(len, texts)))
        start_limits = np.maximum(
            self.offsets[1:] - config.length + 1, self.offsets[:-1]
        )

        min_hashes = _least_hashes(self.data, config.length)
        is_boundary = np.zeros(len(min_hashes) + 1, bool)
        is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
        is_boundary[self.offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_idx = lengths_to_parent_indices(
            np.diff(np.searchsorted(boundaries, self.offsets))
        )
        in_bounds = boundaries[:-1] < start_limits[doc_idx]
        self.docs = doc_idx[in_bounds]
        self.starts = boundaries[:-1][in_bounds]
        self.n_windows = np.diff(boundaries)[in_bounds]
        hashes = min_hashes[self.starts]
        self.anchors = hash_to_buckets(hashes, config.n_shards) << 32 | hashes.astype(
            np.uint32
        )


def _least_hashes(data: bytes, length: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of just over half the window length."""
    ngram_size = length * 9 // 16 + 1
    padded_size = len(data) + length
    words = np.ndarray(padded_size, "<u8", data.ljust(padded_size + 8), strides=(1,))
    min_hashes = np.empty(len(data), np.uint64)
    for offset in range(0, len(data), _HASH_BATCH_SIZE):
        batch = min_hashes[offset : offset + _HASH_BATCH_SIZE]
        covered = min(ngram_size, 8)
        values = words[offset : offset + len(batch) + length] & np.uint64(
            256**covered - 1
        )
        while step := min(covered, ngram_size - covered):
            values = mix64(values[:-step]) + values[step:]
            covered = covered + step
        values, covered = mix64(values), 1
        while step := min(covered, length - ngram_size + 1 - covered):
            values = np.minimum(values[:-step], values[step:])
            covered = covered + step
        batch[:] = values[: len(batch)]
    return min_hashes


def _min_over_equal_windows(data: bytes, values: np.ndarray, length: int) -> np.ndarray:
    """For each offset, return the minimum of ``values`` over identical ``length``-byte windows."""
    text = np.frombuffer(data, np.uint8)
    suffix_array = sort_by_inducing(text)
    group_starts = np.flatnonzero(
        permuted_lcp_array(text, suffix_array)[suffix_array] < length
    )
    min_values = np.empty_like(values)
    group_sizes = np.diff(group_starts, append=len(text))
    min_values[suffix_array] = np.repeat(
        np.minimum.reduceat(values[suffix_array], group_starts), group_sizes
    )
    return min_values
