"""Skew-resistant joins and window operations for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formgrid.operators.bounded import local_frame
from formgrid.session import get_shuffle_partitions

# Local relations up to this many rows, such as a sheet's column list, can always be broadcast.
_SMALL_ROW_LIMIT = 16_384

# Target sample size and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 1 << 20
_MIN_SAMPLE_SHARE = 0.001

# A hot key is split into salt buckets (pieces) of about a quarter of a shuffle partition each.
_PIECES_PER_PARTITION = 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_partition_count(df: DataFrame, target_bytes: int) -> int:
    """Estimate a partition count for stored data that meets the target size and uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = max(cores, get_shuffle_partitions(df.sparkSession))
    return min(max_partitions, max(cores, estimated_bytes(df) // target_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    It must be a small local relation or fit within ``spark.sql.autoBroadcastJoinThreshold``.
    Spark only creates local relations up to ``spark.sql.execution.arrow.localRelationThreshold``.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if plan.nodeName() == "LocalRelation" and plan.maxRows().get() <= _SMALL_ROW_LIMIT:
        return True
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled and each hot
    key is salted: its rows are spread over several tasks and its lookup rows replicated to each.
    Either way, the result matches a plain join. Detecting hot keys costs a scan of the key
    columns, so prefer a plain join for data that cannot be skewed. To skip that scan, pass
    ``census``, a precomputed row ``count`` grouped by some or all of the join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would show the copies of a lookup row")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    skew_cols, hot_keys = _resolve_hot_keys(df, keys, census)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    salted, replicated = _salt_join_inputs(df, lookup, skew_cols, hot_keys)
    return salted.join(replicated.drop("_pieces"), [*keys, "_salt"], how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Inner join like :func:`lookup_join`, adding ``piece`` (salt) and ``n_pieces`` (salt count).

    Always shuffles, leaving rows with the same key and salt in one partition, so grouping by the
    keys, ``piece`` and any other columns needs no further shuffle. Grouping columns of ``census``
    that are not join keys are dropped.
    """
    skew_cols, hot_keys = _resolve_hot_keys(df, keys, census)
    extra_cols = [name for name in skew_cols if name not in keys]
    salted, replicated = (
        side.drop(*extra_cols)
        for side in _salt_join_inputs(df, lookup, skew_cols, hot_keys)
    )
    joined = salted.join(replicated.hint("shuffle_hash"), [*keys, "_salt"])
    return joined.withColumnsRenamed({"_salt": "piece", "_pieces": "n_pieces"})


def _resolve_hot_keys(
    df: DataFrame, keys: Sequence[str], census: DataFrame | None
) -> tuple[Sequence[str], dict[int, int]]:
    skew_cols = keys if census is None else census.drop("count").columns
    return skew_cols, (
        find_hot_keys(df, keys)
        if census is None
        else _hot_keys_from_counts(census, skew_cols)
    )


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, skew_cols: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    salt_counts = F.broadcast(
        local_frame(df.sparkSession, hot_keys.items(), "_key bigint, _pieces int")
    )

    def add_salt_count(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_key", F.xxhash64(*skew_cols))
        return hashed.join(salt_counts, "_key", "left").fillna({"_pieces": 1})

    # Salt by input partition ID: it can separate even identical rows and, unlike a random
    # number, stays the same when a task is retried.
    salted = add_salt_count(df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_pieces")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    replicated = add_salt_count(lookup).withColumn("_salt", all_salts)
    return salted.drop("_key", "_pieces"), replicated.drop("_key")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by non-null ``keys``.

    Each aggregate is a pair of a function that supports two-stage aggregation (``sum``, ``min`` or
    ``max``) and its input column. Groups are first salted by ``salt_cols``, which should
    distinguish rows within a group, so only partial aggregates are combined in a single task.
    """
    n_salts = get_shuffle_partitions(df.sparkSession) * _PIECES_PER_PARTITION
    salted = df.withColumn("_piece", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
    salted_keys = [*keys, "_piece"]
    window = Window.partitionBy(*keys)
    partial_aggs = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items()
    )
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
    }
    totals = salted.groupBy(*salted_keys).agg(*partial_aggs).withColumns(final_aggs)
    return salted.join(totals, salted_keys).select(*df.columns, *aggregates)


def number_rows(
    df: DataFrame, group_by: Sequence[str], keys: Sequence[str], name: str
) -> DataFrame:
    """Number rows consecutively from 1 within each ``group_by`` group. ``keys`` must be unique.

    Rows are ranked within hash buckets and offset by the cumulative size of the preceding buckets,
    so no window spans all rows of a group.
    """
    bucket_keys = [*group_by, "_bucket"]
    bucketed = df.withColumn("_bucket", hash_bucket(df.sparkSession, keys))
    running_total = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("_bucket")
    )
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    offsets = bucket_sizes.select(
        *bucket_keys, (running_total - F.col("count")).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*keys))
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, (F.col("_offset") + rank).alias(name)
    )


def hash_bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the hash bucket within which :func:`number_rows` ranks a row by its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(get_shuffle_partitions(spark)))


def mark_greatest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_greatest``, flagging exactly one row per key with the greatest ``order_by`` values.

    Hot key rows are ranked within each input partition first, then only the top rows are compared.
    """

    def is_top_ranked(*extra_keys: str) -> Column:
        window = Window.partitionBy(*keys, *extra_keys).orderBy(
            *map(F.desc_nulls_last, order_by)
        )
        return F.row_number().over(window) == 1

    has_hot_key = is_hot(keys, find_hot_keys(df, keys))
    hot_rows = (
        df.filter(has_hot_key)
        .withColumn("_piece", F.spark_partition_id())
        .withColumn("_piece", F.when(~is_top_ranked("_piece"), F.col("_piece")))
        .withColumn("is_greatest", F.isnull("_piece") & is_top_ranked("_piece"))
        .drop("_piece")
    )
    return (
        df.filter(~has_hot_key)
        .withColumn("is_greatest", is_top_ranked())
        .unionByName(hot_rows)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key too large for one task to the number of salt buckets it needs.

    Scans a sample of the key columns once. A missed hot key affects performance, not correctness.
    """
    fraction = min(
        1.0, max(_MIN_SAMPLE_SHARE, _SAMPLE_BYTES / (estimated_bytes(df) + 1))
    )
    return _hot_keys_from_counts(
        df.select(*keys, F.lit(1).alias("count")).sample(fraction, seed=0), keys
    )


def _hot_keys_from_counts(census: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    n_salts = get_shuffle_partitions(census.sparkSession) * _PIECES_PER_PARTITION
    hashed = census.select(F.xxhash64(*keys).alias("key"), "count")
    key_counts = hashed.rollup("key").agg(F.sum("count").alias("n"))
    top_keys = dict(key_counts.orderBy(F.desc("n")).take(n_salts + 1))
    total = top_keys.pop(None, 0)
    return {
        key: math.ceil(n * n_salts / total)
        for key, n in top_keys.items()
        if n * n_salts > total
    }


def is_hot(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row's key is among those detected by :func:`find_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hashes))
