"""Jobs that publish the standard report and its variants as tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.slots import DEFAULT_SCHEDULE, Schedule, timestamp_ntz_literal
from formgrid.functions.text import (
    FIXED_HEADERS,
    parse_header_alias,
    parse_header_number,
)
from formgrid.functions.values import parse_date, parse_number
from formgrid.keys import CELL_KEY, CODE_KEY, COLUMN_KEY, RECORD, VARIABLE_KEY
from formgrid.operators.bounded import localize_if_small
from formgrid.operators.catalog import (
    MAX_LOCAL_ENTRIES,
    MAX_TABLE_COLUMNS,
    collect_columns,
    collect_headers,
    discover_catalog,
    number_catalog,
    join_catalog,
    shared_catalog,
)
from formgrid.operators.cells import filled, last_values, latest_per_key
from formgrid.operators.facts import report_facts, used_variables
from formgrid.operators.pivot import (
    build_report,
    collect_entries,
    pack,
    unpivot,
    pivot_entries,
)
from formgrid.operators.profiles import column_types
from formgrid.operators.skew import lookup_join
from formgrid.sinks.wide import Reshape, combine, read_wide_tables, write_wide_tables
from formgrid.sources.tables import Tables
from formgrid.storage import files
from formgrid.storage.scratch import staged, workspace

FIXED_SCHEMA = "country string, code string, creation_date timestamp_ntz, status string"
CODE_TITLE = {"code": FIXED_HEADERS["code"]}


def publish_wide_reports(
    tables: Tables, output_dir: str, max_columns: int = MAX_TABLE_COLUMNS
) -> None:
    """Publish one wide table per source: the four fixed columns, then one column per header."""
    with workspace(tables.spark):
        report = build_report(tables)
        headers = collect_columns(report.catalog, max_columns=max_columns)
        write_wide_tables(report.sparse_rows(), output_dir, FIXED_HEADERS, headers)


def publish_recent_reports(
    tables: Tables,
    output_dir: str,
    run_time: datetime,
    lookback_months: int,
    schedule: Schedule = DEFAULT_SCHEDULE,
    max_columns: int = MAX_TABLE_COLUMNS,
) -> None:
    """Publish wide tables for records created in the lookback window ending at the due slot."""
    end = timestamp_ntz_literal(schedule.due_slot(run_time))
    start = end - F.make_ym_interval(months=F.lit(lookback_months))
    recent_tables = tables.where_records(F.col("creation_date").between(start, end))
    publish_wide_reports(recent_tables, output_dir, max_columns)


def read_wide_reports(
    spark: SparkSession, input_dir: str, reshape: Reshape = pack
) -> DataFrame:
    """Read the standard or recent wide reports and combine all sources under a common schema."""
    return combine(spark, read_wide_tables(spark, input_dir), FIXED_SCHEMA, reshape)


def publish_code_tables(
    cells: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    max_columns: int = MAX_TABLE_COLUMNS,
) -> None:
    """Publish one wide table per source with one row per code, even if all its cells are blank."""
    rows = collect_entries(join_catalog(cells, catalog), CODE_KEY)
    write_wide_tables(
        rows, output_dir, CODE_TITLE, collect_columns(catalog, "header", max_columns)
    )


def code_table_cells(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Unpivot per-code wide tables to non-blank cells, parsing each header's number and alias."""
    cells = filled(combine(spark, tables, "code string", unpivot))
    header_parts = {
        "column_no": parse_header_number("header"),
        "alias": parse_header_alias("header"),
    }
    return cells.withColumns(header_parts)


def publish_long_table(spark: SparkSession, input_dir: str, path: str) -> DataFrame:
    """Unpivot stored per-code wide tables with arbitrary columns and publish one long table."""
    cells = code_table_cells(spark, read_wide_tables(spark, input_dir))
    return files.publish_table(
        cells.select(*CODE_KEY, "column_no", "alias", "value"), path
    )


def publish_consolidated_report(
    tables: Tables, path: str, max_columns: int = MAX_TABLE_COLUMNS
) -> DataFrame:
    """Publish a single wide table with one row per source and code, using a shared catalog."""
    catalog = shared_catalog(used_variables(tables), max_columns)
    rows = collect_entries(
        join_catalog(last_values(report_facts(tables)), catalog, per=()), CODE_KEY
    )
    wide = pivot_entries(
        rows, {"source": "Source", **CODE_TITLE}, collect_headers(catalog, max_columns)
    )
    return files.publish_table(wide, path)


def publish_record_tables(
    tables: Tables, output_dir: str, max_columns: int = MAX_TABLE_COLUMNS
) -> DataFrame:
    """Publish wide tables with one row per record and one column per group and variable.

    Values cannot collide at this grain. The wide format cannot distinguish null from missing
    values, so the same fields are also published in long format and returned.
    """
    spark = tables.spark
    facts = report_facts(tables)
    catalog = discover_catalog(used_variables(tables))
    fields = latest_per_key(
        facts, [*RECORD, "group_name", "variable", "code"], ["seq", "value"]
    )
    fields = lookup_join(
        fields, catalog.select(*COLUMN_KEY, "column_no", "header"), COLUMN_KEY
    )
    with files.publishing(spark, output_dir) as staging_dir:
        rows = collect_entries(
            files.write_table(fields, f"{staging_dir}/fields"), [*RECORD, "code"]
        )
        key_headers = {"record_id": "RecordId", **CODE_TITLE}
        headers = collect_columns(catalog, "header", max_columns)
        write_wide_tables(rows, f"{staging_dir}/wide", key_headers, headers, blank=None)
    return files.read_with_matching_schema(fields, f"{output_dir}/fields")


def publish_typed_tables(
    tables: Tables,
    output_dir: str,
    min_percent: int = 95,
    max_columns: int = MAX_TABLE_COLUMNS,
) -> DataFrame:
    """Publish wide tables with inferred column types, and return the types and their counts.

    Blank cells become null. Values that cannot be parsed as their column's type also become null,
    and their raw text is written to ``misfits``.
    """
    spark = tables.spark
    facts = report_facts(tables)
    catalog = number_catalog(used_variables(tables))
    with (
        staged(last_values(facts).drop("seq"), "cells") as cells,
        files.publishing(spark, output_dir) as staging_dir,
    ):
        types = files.write_table(
            column_types(cells, min_percent), f"{staging_dir}/types"
        )
        catalog = localize_if_small(
            catalog.join(types, VARIABLE_KEY), MAX_LOCAL_ENTRIES
        )
        columns = catalog.filter("is_first").select(
            *VARIABLE_KEY, "column_no", "column_type"
        )
        column_type = F.col("column_type")
        parsed_cells = lookup_join(cells, columns, VARIABLE_KEY).withColumn(
            "fitted",
            F.when(column_type == "double", parse_number("value").cast("string"))
            .when(column_type == "date", parse_date("value").cast("string"))
            .otherwise(F.nullif("value", F.lit(""))),
        )
        parse_failures = filled(parsed_cells).filter(F.isnull("fitted"))
        parse_failures.select(*CELL_KEY, "column_type", "value").write.parquet(
            f"{staging_dir}/misfits"
        )
        write_wide_tables(
            collect_entries(
                parsed_cells.withColumn("value", F.col("fitted")), CODE_KEY
            ),
            f"{staging_dir}/wide",
            CODE_TITLE,
            collect_columns(catalog, "header", max_columns),
            blank=None,
            types=collect_columns(catalog, "column_type", max_columns),
        )
    return files.read_with_matching_schema(types, f"{output_dir}/types")


def pin_catalog(tables: Tables, path: str) -> DataFrame:
    """Publish a snapshot of the current catalog so that later reports can reuse its headers."""
    return files.publish_table(number_catalog(used_variables(tables)), path)


def pinned_cells(tables: Tables, catalog_path: str) -> DataFrame:
    """Join the current cells to a pinned catalog, dropping variables that are not in it."""
    catalog = tables.spark.read.parquet(catalog_path)
    return join_catalog(last_values(report_facts(tables)), catalog)
