"""Rank the ``k`` smallest rows of a table without a full sort.

Quickselect finds the ``k``-th key. Each iteration samples random pivots from the remaining
candidate keys and counts exactly how many fall below, at and above each pivot. The search continues
in the bucket that contains the ``k``-th key. An iteration shuffles only those counts and reduces
the candidates by a factor of about 30.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm.batches import lengths_to_offsets
from formgrid.llm.rows import temp_column_name
from formgrid.operators.bounded import local_frame
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage

N_PIVOTS = 63

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33


def find_kth_key(
    df: DataFrame, keys: Sequence[str], k: int, n_pivots: int = N_PIVOTS
) -> tuple:
    """Return the ``k``-th smallest key (1-based), counting duplicates.

    ``keys`` must be non-null long columns. ``df`` is scanned twice per iteration, so it should be
    materialised.
    """
    candidates = df.select(F.array(*keys).alias("key"))
    for iteration in count():
        sample = candidates.orderBy(F.xxhash64(F.lit(iteration), "key")).take(n_pivots)
        pivots = sorted({tuple(row.key) for row in sample})
        bucket_expr = F.expr(_pivot_bucket_sql(pivots, 0, len(pivots)))
        for bucket, size in sorted(
            candidates.groupBy(bucket_expr.alias("part")).count().collect()
        ):
            if 0 < k <= size:
                break
            k -= size
        else:
            raise ValueError("k must lie between 1 and the number of rows")
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return pivots[pivot_index]
        if pivot_index > 0:
            candidates = candidates.filter(
                F.col("key") > _key_literal(pivots[pivot_index - 1])
            )
        if pivot_index < len(pivots):
            candidates = candidates.filter(
                F.col("key") < _key_literal(pivots[pivot_index])
            )


def rank_k_smallest(
    df: DataFrame, keys: Sequence[str], k: int, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 to ``k`` for the smallest rows by ``keys``, and null for the rest.

    Tied rows get consecutive ranks up to ``k``; any beyond that get null.
    """
    unranked = df.withColumn(rank_col, F.lit(None).cast("long"))
    if k == 0:
        return unranked
    within_cutoff = F.array(*keys) <= _key_literal(find_kth_key(df, keys, k))
    numbered = _add_row_numbers(df.filter(within_cutoff), keys, rank_col)
    ranked = numbered.withColumn(
        rank_col, F.when(F.col(rank_col) <= k, F.col(rank_col))
    )
    return unranked.filter(~within_cutoff).unionByName(ranked)


def _add_row_numbers(df: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """Number rows globally: range partition, sort, then add partition offsets to local row indices."""
    id_col = temp_column_name()
    part_col = temp_column_name()
    offset_col = temp_column_name()
    # Including the input partition id lets equal keys be split across range partitions.
    partitioned = df.withColumn(id_col, F.spark_partition_id()).repartitionByRange(
        *keys, id_col
    )
    sorted_df = partitioned.sortWithinPartitions(*keys).withColumn(
        id_col, F.monotonically_increasing_id()
    )
    staged_df = stage(sorted_df, "winners").withColumn(
        part_col, F.shiftright(id_col, _ROW_BITS)
    )
    partition_sizes = dict(sorted(staged_df.groupBy(part_col).count().collect()))
    offsets = zip(
        partition_sizes, lengths_to_offsets(list(partition_sizes.values())).tolist()
    )
    offsets = local_frame(
        df.sparkSession, offsets, f"{part_col} long, {offset_col} long"
    )
    rank = F.col(offset_col) + F.col(id_col) % (1 << _ROW_BITS) + 1
    return (
        lookup_join(staged_df, offsets, [part_col])
        .withColumn(rank_col, rank)
        .drop(id_col, part_col, offset_col)
    )


def _pivot_bucket_sql(pivots: list[tuple], low: int, high: int) -> str:
    """Build a SQL binary search that buckets ``key``: ``2i + 1`` at pivot ``i``, ``2i`` just below it."""
    if low == high:
        return str(2 * low)
    mid = (low + high) // 2
    pivot = _key_literal_sql(pivots[mid])
    left_sql = _pivot_bucket_sql(pivots, low, mid)
    right_sql = _pivot_bucket_sql(pivots, mid + 1, high)
    return (
        f"if(key < {pivot}, {left_sql}, if(key > {pivot}, {right_sql}, {2 * mid + 1}))"
    )


def _key_literal(key: tuple) -> Column:
    return F.expr(_key_literal_sql(key))


def _key_literal_sql(key: tuple) -> str:
    return f"array({', '.join(f'{value:d}L' for value in key)})"
