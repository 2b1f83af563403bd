"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.operators.bounded import local_frame

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *"rank digest row spans size found label fold draw weight block shard origin budget".split(),
    *"features prediction probability SCORE removed hits n_words copies epoch a.b".split(),
]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with IDs starting at 0."""
    rows = [doc if isinstance(doc, tuple) else (i, doc) for i, doc in enumerate(texts)]
    return local_frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    existing = {name.lower() for name in df.columns}
    extra_cols = [
        F.lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name.lower() not in existing
    ]
    return df.select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("unsortable")
    )


def assert_columns_preserved(result: DataFrame, *output_cols: str) -> None:
    """Assert that each conflicting column appears once and only ``output_cols`` were replaced."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    row = result.first()
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_cols
    )
    assert all(row[name] != "mine" for name in output_cols)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su tra vo ré"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def run_sql(sql: str, data_dir: str, *tables: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()
