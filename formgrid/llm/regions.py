"""The top levels of a distributed KD-tree, used to partition vectors and route queries to shards.

The top-level splits are the medians of a bounded sample. Each region's bounding box and size are
then computed from all vectors, so the sample affects only shard balance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import (
    hash_to_buckets,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# Vectors sampled per region, and the limit on the total number of components in the sample.
_SAMPLE_PER_REGION, SAMPLE_CELLS = 64, 8 << 20


class Regions:
    """A spatial partitioning of ``n_vectors`` materialised vectors into bounding boxes.

    The number of regions is at most ``wanted`` rounded up to a power of two. A region with more than
    ``capacity`` vectors, e.g. because of duplicates, is hash-partitioned across several shards.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        n_dims: int,
        wanted: int,
        capacity: int,
    ):
        max_regions = max(SAMPLE_CELLS // (_SAMPLE_PER_REGION * n_dims), 1)
        self.width = n_dims
        self._depth = min((wanted - 1).bit_length(), max_regions.bit_length() - 1)
        n_samples = _SAMPLE_PER_REGION << self._depth
        sample = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors + 1)) < n_samples
        )
        self._split(
            to_padded_matrix(
                sample.limit(2 * n_samples).toArrow()["embedding"].combine_chunks(),
                n_dims,
            )
        )
        self._ways = -(-self._measure(vectors) // capacity)
        self._first_shards = lengths_to_offsets(self._ways)

    @property
    def n_shards(self) -> int:
        """The number of shards that hold vectors."""
        return int(self._first_shards[-1])

    def holding(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the shard each vector is assigned to."""
        return self._shard_in(self._locate(vectors), ids)

    def most_promising(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return, for each query, a shard of the region with the highest score upper bound."""
        return self._shard_in(self._bounds(queries).argmax(axis=1), ids)

    def within_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard with the indices of the queries whose minimum score its upper bound meets."""
        is_candidate = self._bounds(queries) >= min_scores[:, None]
        regions = np.flatnonzero(is_candidate.any(axis=0))
        shards = concat_ranges(self._first_shards[regions], self._ways[regions])
        for shard, region in zip(
            shards.tolist(), np.repeat(regions, self._ways[regions])
        ):
            yield shard, np.flatnonzero(is_candidate[:, region])

    def _split(self, sample: np.ndarray) -> None:
        self._axes, self._cuts = np.zeros(1 << self._depth, int), np.zeros(
            1 << self._depth
        )
        points_by_node = {1: sample.astype(float)}
        for node in range(1, 1 << self._depth):
            points = points_by_node.pop(node)
            if len(points):
                self._axes[node] = np.ptp(points, axis=0).argmax()
                self._cuts[node] = np.median(points[:, self._axes[node]])
            is_right = points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )

    def _locate(self, vectors: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        for _ in range(self._depth):
            nodes = 2 * nodes + (vectors[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - (1 << self._depth)

    def _measure(self, vectors: DataFrame) -> np.ndarray:
        """Compute each region's bounding box and return its vector count."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            low = np.full(shape, np.inf)
            high = np.full(shape, -np.inf)
            sizes = np.zeros(shape[0], np.int64)
            for batch in batches:
                points = to_padded_matrix(batch["embedding"], self.width)
                regions = self._locate(points)
                order = np.argsort(regions)
                starts = find_run_starts(regions[order])
                unique_regions = regions[order[starts]]
                for bound, ufunc in ((low, np.minimum), (high, np.maximum)):
                    bound[unique_regions] = ufunc(
                        bound[unique_regions], ufunc.reduceat(points[order], starts)
                    )
                sizes += np.bincount(regions, minlength=len(sizes))
            bounds = {
                "side": np.arange(low.size),
                "low": low.ravel(),
                "high": high.ravel(),
            }
            yield pa.record_batch(bounds | {"n": sizes.repeat(self.width)}).filter(
                (low <= high).ravel()
            )

        shape = 1 << self._depth, self.width
        partials = vectors.mapInArrow(
            aggregate_partition, "side long, low double, high double, n long"
        )
        aggregated = (
            partials.groupBy("side")
            .agg(F.min("low"), F.max("high"), F.sum("n"))
            .toArrow()
        )
        stats = np.zeros((3, shape[0] * shape[1]))
        stats[:, aggregated["side"].to_numpy()] = [
            column.to_numpy() for column in aggregated.columns[1:]
        ]
        self._low, self._high, sizes = stats.reshape(3, *shape)
        return sizes[:, 0].astype(np.int64)

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the score upper bound for each query and region, allowing for rounding error."""
        float_queries = queries.astype(float)
        bounds = (
            float_queries.clip(min=0) @ self._high.T
            + float_queries.clip(max=0) @ self._low.T
        )
        max_magnitudes = np.abs(float_queries) @ np.maximum(-self._low, self._high).max(
            axis=0
        )
        bounds += 4 * self.width * np.finfo(float).eps * max_magnitudes[:, None]
        return np.where(self._ways > 0, bounds, -np.inf)

    def _shard_in(self, regions: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return self._first_shards[regions] + hash_to_buckets(
            ids, self._ways[regions].clip(min=1)
        )


def to_padded_matrix(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix with one row per vector."""
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), n_dims), values.dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        values
    )
    return matrix
