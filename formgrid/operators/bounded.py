"""Move small datasets, such as column lists, between Spark and the driver with a size limit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formgrid.errors import LimitError


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``LimitError`` if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise LimitError(f"more than {limit:,} {description}")
    return rows


def localize_if_small(df: DataFrame, limit: int) -> DataFrame:
    """Materialize ``df`` as a local relation, or return it as is if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    return df if len(rows) > limit else local_frame(df.sparkSession, rows, df.schema)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size, using Arrow so its tasks need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
