"""Limit task size, so that larger tables use more tasks rather than more memory per task."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from formgrid.session import overriding, get_shuffle_partitions

# Sorting attributes takes dozens of times their stored size, so this is a few hundred MB in memory.
STORED_BYTES_PER_TASK = 4 << 20

_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
_FILE_COST = "spark.sql.files.openCostInBytes"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_OVERRIDES_LOCK = Lock()
_ACTIVE_CONTEXT_COUNTS: Counter[SparkSession] = Counter()
_OVERRIDES: dict[SparkSession, ExitStack] = {}


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily tune scan and shuffle partitioning to the size of the inputs.

    Spark's defaults use compressed sizes and a fixed partition count, which leaves a single task
    sorting many millions of attributes. Session settings that already give smaller partitions are
    kept. Contexts may nest or overlap; the original settings are restored when the last one exits.
    """
    spark = inputs[0].sparkSession
    size = sum(map(stored_bytes, inputs))
    with _OVERRIDES_LOCK:
        overrides = _OVERRIDES.setdefault(spark, ExitStack())
        overrides.enter_context(overriding(spark, _settings(spark, size)))
        _ACTIVE_CONTEXT_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            _ACTIVE_CONTEXT_COUNTS[spark] -= 1
            if not _ACTIVE_CONTEXT_COUNTS[spark]:
                del _ACTIVE_CONTEXT_COUNTS[spark]
                _OVERRIDES.pop(spark).close()


def stored_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, skipping any of unknown size."""
    default_size = _get_conf_bytes(df.sparkSession, "spark.sql.defaultSizeInBytes")
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(idx).stats().sizeInBytes()))
        for idx in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def _settings(spark: SparkSession, size: int) -> dict[str, str]:
    task_size = STORED_BYTES_PER_TASK
    if size <= task_size:
        return {}
    limits = {
        _SCAN_BYTES: 2 * task_size,
        _FILE_COST: task_size // 8,
        _SHUFFLE_BYTES: 2 * task_size,
    }
    settings = {
        key: min(limit, _get_conf_bytes(spark, key)) for key, limit in limits.items()
    }
    n_partitions = max(get_shuffle_partitions(spark), math.ceil(size / task_size))
    settings["spark.sql.shuffle.partitions"] = n_partitions
    return {key: str(value) for key, value in settings.items()}


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))
