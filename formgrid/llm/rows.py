"""Helpers for extracting operator inputs from documents and joining the results back."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.session import overriding
from formgrid.storage.scratch import stage

# Join key: a document's rank in the corpus, plus a hash to distinguish texts with the same rank.
KEY = ["rank", "digest"]
MAX_RANK = 2**63 - 1

Outputs = Callable[[Column], Mapping[str, Column]]


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def key_columns() -> list[Column]:
    """Return the non-null :data:`KEY` columns for a documents table."""
    return [expr.alias(name) for name, expr in _key_values().items()]


def rank_to_doc_id(rank: Column | str) -> Column:
    """Convert a rank back to its ``doc_id``."""
    return F.nullif(rank, F.lit(MAX_RANK))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def derive_columns(docs: DataFrame, expr: Column, build_outputs: Outputs) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``build_outputs`` derives from it."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(dict(build_outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def join_results(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left join ``results`` on :data:`KEY` as a struct column, which is null for unmatched documents.

    Results grow with the corpus, so this uses a sort-merge join, which can spill to disk, instead of
    a broadcast or hash join.
    """
    packed = results.select(F.struct("*").alias(output_col)).hint("merge")
    join_conditions = [
        expr == F.col(output_col)[field] for field, expr in _key_values().items()
    ]
    return docs.join(packed, join_conditions, "left")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files right after each action in this context, as they may contain full texts."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage_with_shuffle_cleanup(df: DataFrame, purpose: str) -> DataFrame:
    """Stage a DataFrame with :func:`eager_shuffle_cleanup` enabled."""
    with eager_shuffle_cleanup(df.sparkSession):
        return stage(df, purpose)


def _key_values() -> dict[str, Column]:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return dict(zip(KEY, [rank, F.xxhash64(text_bytes())]))
