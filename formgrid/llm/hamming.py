"""Find all pairs of 64-bit codes within a Hamming distance using the general pigeonhole principle.

Split the bits into ``m`` partitions and give each a threshold of -1 or more, so that the thresholds
sum to ``distance - m + 1``. Two codes within the distance are then within the threshold on some
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are allocated
per code, so a partition where the code's value is frequent can be skipped in exchange for a larger
probe radius on a more selective one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formgrid.operators.bounded import union_all
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage

BITS = 64
BUCKET_PAIRS = 1 << 20

# Candidate counts are estimated from exact histograms of bit fields up to this wide.
_FIELD_BITS = 11

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 8

_BUCKET_KEY = ["mask", "key"]
_ENTRIES_SCHEMA = "mask long, key long, code long, stored boolean, probing boolean"


def find_hamming_pairs(
    codes: DataFrame,
    distance: int,
    bucket_pairs: int = BUCKET_PAIRS,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return all pairs of ``code`` values within ``distance``, with ``node`` > ``other``.

    The codes should be materialized and distinct. The output may contain duplicate pairs. Buckets
    with more than ``bucket_pairs`` candidates are split on their remaining bits before comparison;
    the pigeonhole principle guarantees that no pair is lost. With ``labels``, each side of a pair
    is a struct of those columns and the code, which avoids joining them back.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    partitions = partition_correlated_bits(
        _total(codes, _compute_bit_products, BITS + 1, BITS + 1), distance + 1
    )
    fields = [
        np.array_split(bits, math.ceil(len(bits) / _FIELD_BITS)) for bits in partitions
    ]
    flat_fields = [field for partition_fields in fields for field in partition_fields]
    histograms = iter(
        _total(
            codes,
            partial(_compute_histograms, flat_fields),
            len(flat_fields),
            1 << _FIELD_BITS,
        )
    )
    estimators = [
        _ProbeCostEstimator(
            partition_fields,
            [next(histograms)[: 1 << len(field)] for field in partition_fields],
            distance,
        )
        for partition_fields in fields
    ]
    schema = StructType(
        [*StructType.fromDDL(_ENTRIES_SCHEMA), *(codes.schema[name] for name in labels)]
    )
    entries_df = codes.select("code", *labels).mapInArrow(
        partial(_generate_bucket_entries, estimators), schema
    )

    # Split only while the remaining bits shrink buckets enough to outweigh the row replication.
    is_splittable = (
        F.bit_count(F.bitwise_not("mask"))
        >= (distance + 1) * (distance + 1).bit_length()
    )
    n_candidates = (F.count_if("stored").cast("double") * F.count_if("probing")).alias(
        "candidates"
    )
    pair_dfs = []
    while True:
        entries_df = stage(entries_df, "buckets")
        bucket_sizes_df = (
            entries_df.filter(is_splittable).groupBy(*_BUCKET_KEY).agg(n_candidates)
        )
        oversized_df = stage(
            bucket_sizes_df.filter(F.col("candidates") > bucket_pairs).select(
                *_BUCKET_KEY
            ),
            "buckets",
        )
        if oversized_df.isEmpty():
            return union_all(
                [*pair_dfs, _verify_candidates(entries_df, distance, labels)]
            )
        pair_dfs.append(
            _verify_candidates(
                lookup_join(entries_df, oversized_df, _BUCKET_KEY, "left_anti"),
                distance,
                labels,
            )
        )
        entries_df = lookup_join(entries_df, oversized_df, _BUCKET_KEY, "left_semi")
        entries_df = entries_df.mapInArrow(partial(_split_buckets, distance), schema)


def partition_correlated_bits(
    products: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, greedily grouping correlated bits.

    ``products`` is the sum of the outer products of the codes' bit vectors, each with a constant 1
    appended. The grouping concentrates skew in a few partitions, which the thresholds can skip.
    """
    moments = products / max(products[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    affinity = np.abs(covariance) / np.where(
        std_products > 0, std_products, 1
    ) + np.outer(is_constant, is_constant)
    np.fill_diagonal(affinity, 0)

    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        members = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(members) < size:
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.sort(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and code using dynamic programming.

    ``costs[p, u, c]`` is the cost of threshold ``u - 1`` on partition ``p`` for code ``c``. The
    units ``u`` across all partitions must sum to the maximum value of ``u``, ``distance + 1``.
    """
    n_partitions, n_options, n_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        candidate_costs = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(n_options)
        ]
        backpointers.append(np.array([cost.argmin(axis=0) for cost in candidate_costs]))
        min_costs = np.array([cost.min(axis=0) for cost in candidate_costs])

    units = np.zeros((n_partitions, n_codes), np.int64)
    units[0] = n_options - 1
    for partition in range(n_partitions - 1, 0, -1):
        units[partition] = backpointers[partition - 1][units[0], np.arange(n_codes)]
        units[0] -= units[partition]
    return units - 1


class _ProbeCostEstimator:
    """Estimates the cost of probing one partition, assuming its fields are independent."""

    def __init__(
        self, fields: list[np.ndarray], counts: list[np.ndarray], distance: int
    ):
        self.bits = np.concatenate(fields)
        self.distance = distance
        self._fields = fields
        self._n_codes = max(counts[0].sum(), 1)
        # Fraction of all codes at exactly a given radius, indexed by field, radius and value.
        self._shares = [
            np.array(
                [_count_at_radius(histogram, radius) for radius in range(distance + 1)]
            )
            / self._n_codes
            for histogram in counts
        ]

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Return the probe cost plus expected candidate count per threshold (from -1) and code."""
        radii = range(self.distance + 1)
        probs = np.zeros((len(radii), len(bits)))
        probs[0] = 1
        for field, table in zip(self._fields, self._shares):
            field_probs = table[:, _extract_field_values(bits, field)]
            probs = np.array(
                [(probs[: r + 1] * field_probs[r::-1]).sum(axis=0) for r in radii]
            )
        n_probes = np.array([[math.comb(len(self.bits), radius)] for radius in radii])
        marginal_costs = self._n_codes * probs + _PROBE_COST * n_probes
        return np.vstack([np.zeros(len(bits)), marginal_costs.cumsum(axis=0)])


def _generate_bucket_entries(
    estimators: list[_ProbeCostEstimator], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield entries for each code's own bucket in every partition and for the buckets it probes."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        bits = _unpack_bits(codes)
        thresholds = allocate_thresholds(
            np.array([estimator.costs(bits) for estimator in estimators])
        )
        for estimator, threshold in zip(estimators, thresholds):
            mask = _build_bitmask(estimator.bits)
            for radius in range(threshold.max(initial=0) + 1):
                flip_masks = _build_flip_masks(estimator.bits, radius)
                code_indices = np.flatnonzero((threshold >= radius) | (radius == 0))
                row_indices = np.repeat(code_indices, len(flip_masks))
                entries = {
                    "mask": np.full(len(row_indices), mask),
                    "key": codes[row_indices] & mask
                    ^ np.tile(flip_masks, len(code_indices)),
                    "code": codes[row_indices],
                    "stored": np.full(len(row_indices), radius == 0),
                    "probing": threshold[row_indices] >= radius,
                }
                labels = {
                    name: batch[name].take(row_indices)
                    for name in batch.schema.names[1:]
                }
                yield pa.record_batch(entries | labels)


def _split_buckets(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each bucket on ``distance + 1`` disjoint subsets of its remaining bits.

    Codes within the distance match exactly on at least one subset.
    """
    for batch in batches:
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks):
            rows = batch.filter(masks == mask)
            remaining_bits = np.flatnonzero(_unpack_bits(np.array([~mask]))[0])
            for offset in range(distance + 1):
                split_mask = _build_bitmask(remaining_bits[offset :: distance + 1])
                keys = rows["key"].to_numpy() | rows["code"].to_numpy() & split_mask
                non_key_cols = {
                    name: rows[name]
                    for name in rows.schema.names
                    if name not in _BUCKET_KEY
                }
                yield pa.record_batch(
                    {
                        "mask": np.full(len(rows), mask | split_mask),
                        "key": keys,
                        **non_key_cols,
                    }
                )


def _verify_candidates(
    entries_df: DataFrame, distance: int, labels: Sequence[str]
) -> DataFrame:
    endpoint = F.struct(*labels, "code") if labels else F.col("code")
    probes_df = entries_df.filter("probing").select(
        *_BUCKET_KEY, endpoint.alias("node")
    )
    stored_df = entries_df.filter("stored").select(
        *_BUCKET_KEY, endpoint.alias("other")
    )
    node, other = F.col("node"), F.col("other")
    diff_bits = (
        node["code"].bitwiseXOR(other["code"]) if labels else node.bitwiseXOR(other)
    )
    is_match = (F.bit_count(diff_bits) <= distance) & (node > other)
    return probes_df.join(stored_df, _BUCKET_KEY).filter(is_match).select(node, other)


def _total(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by ``count_fn`` over all codes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(_unpack_bits(batch["code"].to_numpy()))
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.flat[nonzero_indices]}
        )

    partial_counts_df = codes.select("code").mapInArrow(
        count_partition, "cell long, n long"
    )
    sums = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _compute_bit_products(bits: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([bits, np.ones(len(bits))])
    return (augmented.T @ augmented).astype(np.int64)


def _compute_histograms(fields: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.bincount(_extract_field_values(bits, f), minlength=1 << _FIELD_BITS)
            for f in fields
        ]
    )


def _count_at_radius(counts: np.ndarray, radius: int) -> np.ndarray:
    """For each field value, sum the counts of the values at Hamming distance exactly ``radius``."""
    flip_masks = _build_flip_masks(np.arange(len(counts).bit_length() - 1), radius)
    return counts[np.arange(len(counts))[:, None] ^ flip_masks].sum(axis=1)


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    code_bytes = codes.astype("<i8").view(np.uint8)
    return np.unpackbits(code_bytes, bitorder="little").reshape(-1, BITS)


def _extract_field_values(bits: np.ndarray, field: np.ndarray) -> np.ndarray:
    return bits[:, field] @ (1 << np.arange(len(field)))


def _build_bitmask(positions: np.ndarray) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << np.asarray(positions, np.int64))


def _build_flip_masks(positions: np.ndarray, radius: int) -> np.ndarray:
    return np.array(
        [_build_bitmask(subset) for subset in combinations(positions, radius)], np.int64
    )
