"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formgrid.errors import SchemaError
from formgrid.operators.bounded import collect_bounded
from formgrid.storage.files import read_parquet_column_names

MAX_SOURCES = 10_000

_RECORD_FIELDS = (
    "classification_id bigint, code string, creation_date timestamp_ntz, status string, "
    "identifier string, active int"
)

SCHEMAS = {
    "report_sources": "source string, run_order int",
    "classifications": "id bigint, source string, name string",
    "case_records": f"id bigint, source string, {_RECORD_FIELDS}",
    "record_persons": (
        "record_id bigint, source string, name string, father_last_name string, "
        "mother_last_name string, email string, phone_number string"
    ),
    "record_attributes": (
        "seq bigint, source string, record_id bigint, group_name string, name string, "
        "value string, active int"
    ),
    "attribute_changes": (
        "seq bigint, source string, code string, group_name string, variable string, "
        "value string, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "record_changes": (
        f"seq bigint, source string, id bigint, {_RECORD_FIELDS}, changed_at timestamp_ntz"
    ),
}

BASE_TABLES = ("classifications", "case_records", "record_persons", "record_attributes")


@dataclass(frozen=True)
class Tables:
    """The four base tables used to build a report, each containing rows from all sources."""

    classifications: DataFrame
    records: DataFrame
    persons: DataFrame
    attributes: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.attributes.sparkSession

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        dfs = (self.classifications, self.records, self.persons, self.attributes)
        return dict(zip(BASE_TABLES, dfs))

    def with_records(self, records: DataFrame) -> Tables:
        """Return a copy with the records table replaced."""
        return replace(self, records=records)

    def where_records(self, condition: Column) -> Tables:
        """Return a copy with the records table filtered by ``condition``."""
        return self.with_records(self.records.filter(condition))

    def of_sources(self, sources: list[str]) -> Tables:
        """Filter all tables to the given sources; the predicate is pushed down to every scan."""
        source_filter = F.col("source").isin(sources)
        return Tables(
            *(table.filter(source_filter) for table in self.by_name().values())
        )


def get_schema_without_source(name: str) -> StructType:
    """Return a table's single-source schema, which omits the ``source`` column."""
    return StructType(
        [f for f in StructType.fromDDL(SCHEMAS[name]) if f.name != "source"]
    )


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns by name, ignoring case and order, and cast them to its types."""
    _require_columns(df.columns, schema.names, table_name)
    actual_names = {name.lower(): name for name in df.columns}
    return df.select(
        *(F.col(actual_names[f.name]).cast(f.dataType).alias(f.name) for f in schema)
    )


def _require_columns(
    actual_columns: list[str], required_columns: list[str], table_name: str
) -> None:
    missing = [
        name for name in required_columns if name not in map(str.lower, actual_columns)
    ]
    if missing:
        raise SchemaError(f"{table_name} lacks the column(s) {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Fail on missing columns, which Spark reads as null."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    for file_columns in read_parquet_column_names(df):
        _require_columns(file_columns, df.columns, name)
    return df


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the four base tables with their declared schemas.

    Files are listed eagerly, so all derived DataFrames see the same snapshot.
    """
    return Tables(*(read_table(spark, data_dir, name) for name in BASE_TABLES))


def read_validated_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read untrusted base tables, casting to the declared types and failing on missing columns."""
    raw_dfs = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in BASE_TABLES
    }
    return Tables(
        *(
            conform_to_schema(raw_dfs[name], StructType.fromDDL(SCHEMAS[name]), name)
            for name in raw_dfs
        )
    )


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return a mapping of configured source label to run order, sorted by run order."""
    rows = collect_bounded(
        read_table(spark, data_dir, "report_sources"), MAX_SOURCES, "sources"
    )
    return dict(sorted(rows, key=lambda row: (row.run_order, row.source)))


def assign_run_order(sources: Iterable[str]) -> dict[str, int]:
    """Assign each source label its 1-based position as its run order."""
    return {label: run_order for run_order, label in enumerate(sources, start=1)}
