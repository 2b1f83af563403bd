"""Utilities for materializing intermediate results, mainly in the shared scratch directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from formgrid.errors import FormgridError
from formgrid.storage.files import temporary, write_table

_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root, ``spark.checkpoint.dir``. The setting is optional in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise FormgridError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formgrid-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active :func:`workspace`, or else under the scratch root."""
    return f"{_WORKSPACE.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Redirect :func:`stage` output to a temporary directory that is deleted on exit."""
    with temporary(spark, get_scratch_root(spark), "workspace") as workspace_dir:
        token = _WORKSPACE.set(workspace_dir)
        try:
            yield
        finally:
            _WORKSPACE.reset(token)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a table in shared scratch storage.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def stage_result(
    spark: SparkSession, job: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """:func:`stage` the result of ``job`` and delete the intermediate tables it staged."""
    path = new_scratch_path(spark, prefix)
    with workspace(spark):
        return write_table(job(), path)


@contextmanager
def staged(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize a DataFrame like :func:`stage`, and delete the table on exit."""
    with temporary(df.sparkSession, get_scratch_root(df.sparkSession), prefix) as path:
        yield write_table(df, path, partition_by)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame until exit. Partitions on a lost executor are recomputed."""
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()
