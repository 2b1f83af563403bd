"""Queries for the standard report: facts, columns, rows, cells and the pivot that combines them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.text import FIXED_HEADERS, format_timestamp
from formgrid.keys import CELL_KEY, RECORD, ROW_KEY
from formgrid.operators import catalog, cells, facts
from formgrid.operators.bounded import local_frame, union_all
from formgrid.operators.layout import mark_owners
from formgrid.operators.pivot import build_report
from formgrid.plans.cleaning import validate_facts
from formgrid.plans.wide_reports import publish_wide_reports, read_wide_reports
from formgrid.queries.common import WITH_REPORT, read_catalog, read_cells, read_facts
from formgrid.sources.scripts import run_scripts
from formgrid.sources.tables import read_validated_tables, read_sources, read_tables
from formgrid.storage.scratch import new_scratch_path, stage

FACT_VIEW_SQL = f"""{WITH_REPORT}
SELECT source, country, record_id, code, creation_date, status, identifier, name, father_last_name,
       mother_last_name, email, phone_number, group_name, variable, value, seq
FROM checked JOIN record_persons USING (source, record_id)
"""


def fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the base tables: one row per active, classified record, person and active attribute."""
    return facts.fact_view(read_tables(spark, data_dir))


TYPED_ROWS_SQL = f"""{WITH_REPORT}
SELECT source, record_id, seq,
       concat_ws(',', if(country IS NULL, 'country', NULL), if(code IS NULL, 'code', NULL),
                 if(creation_date IS NULL, 'creation_date', NULL),
                 if(status IS NULL, 'status', NULL), if(group_name IS NULL, 'group_name', NULL),
                 if(variable IS NULL, 'variable', NULL)) AS null_fields
FROM checked
WHERE null_fields <> ''
"""


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate facts in non-strict mode and return quarantined rows with their null field names."""
    tables = read_validated_tables(spark, data_dir)
    _, quarantine = validate_facts(
        tables, new_scratch_path(spark, "facts"), strict=False
    )
    return quarantine.select(*RECORD, "seq", "null_fields")


NUMBER_CATALOG_SQL = f"""{WITH_REPORT}
SELECT source, column_no, group_name, variable, alias, header FROM catalog
"""


def number_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's attribute columns and headers, numbered by group and variable."""
    catalog_df = read_catalog(spark, data_dir)
    return catalog_df.select(
        "source", "column_no", "group_name", "variable", "alias", "header"
    )


DISTINCT_LAYOUT_SQL = f"{WITH_REPORT} FROM layout"


def distinct_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct report rows with their record counts, flagging each code's owner row."""
    records = facts.reported_records(read_tables(spark, data_dir))
    report_rows = mark_owners(
        records.groupBy(*ROW_KEY).agg(F.count("*").alias("n_records"))
    )
    created = format_timestamp("creation_date").alias("created")
    return report_rows.select(*ROW_KEY, "n_records", created, "is_owner")


VALUE_FEED_SQL = f"""{WITH_REPORT}
SELECT source, code, group_name, variable, value, seq
FROM facts JOIN record_persons USING (source, record_id) JOIN layout USING (source, code)
"""


def value_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values by code, repeated for each person and each report row with that code."""
    return cells.value_feed(read_tables(spark, data_dir))


LAST_VALUE_SQL = f"{WITH_REPORT} FROM cells"


def last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each cell across all records and groups."""
    return cells.last_values(read_facts(spark, data_dir)).select(
        *CELL_KEY, "value", "seq"
    )


CELL_TYPES_SQL = f"""{WITH_REPORT}
SELECT source, code, variable, value, if(number IS NULL, 'string', 'number') AS cell_type,
       number AS cell_number
FROM typed_cells
"""


def cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each cell's type (number or string) and parse the numeric values."""
    return cells.infer_cell_types(read_cells(spark, data_dir))


DYNAMIC_PIVOT_SQL = f"""{WITH_REPORT}
SELECT source, country, code, creation_date, status, list(value ORDER BY column_no) AS cells
FROM grid
GROUP BY ALL
"""


def dynamic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's wide table and read it back with the attribute columns as one array."""
    output_dir = new_scratch_path(spark, "wide")
    publish_wide_reports(read_tables(spark, data_dir), output_dir)
    return read_wide_reports(spark, output_dir)


ATTRIBUTE_MAP_SQL = f"""{WITH_REPORT}
SELECT source, country, code, creation_date, status,
       list(struct_pack(header, value) ORDER BY column_no) AS entries
FROM grid
GROUP BY ALL
"""


def attribute_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all reports in one table with a header-to-value map, and return each map's entries."""
    staged = stage(
        build_report(read_tables(spark, data_dir)).attribute_maps(), "attribute-maps"
    )
    entries = F.map_entries("attributes").cast(
        "array<struct<header: string, value: string>>"
    )
    return staged.select(*ROW_KEY, entries.alias("entries"))


DENSE_GRID_SQL = f"""{WITH_REPORT}
SELECT source, country, code, creation_date, status, column_no, header, value FROM grid
"""


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of report row and column per source, including empty cells."""
    return build_report(read_tables(spark, data_dir)).dense_grid()


REPORT_COLUMNS_SQL = f"""{WITH_REPORT}
SELECT source, true AS is_header,
       ['Pais', 'Code', 'CreationDate', 'Status'] || list(header ORDER BY column_no) AS texts
FROM catalog
GROUP BY source
UNION ALL
SELECT source, false, [country, code, created, status] || list(value ORDER BY column_no)
FROM grid
GROUP BY source, country, code, creation_date, created, status
"""


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's header row and data rows as string arrays, in final column order."""
    report = build_report(read_tables(spark, data_dir))
    headers = F.concat(F.lit(list(FIXED_HEADERS.values())), "headers")
    values = F.concat(
        F.array("country", "code", format_timestamp("creation_date"), "status"), "cells"
    )
    header_rows = catalog.ordered_headers(report.catalog).select(
        "source", F.lit(True), headers
    )
    data_rows = report.dense_rows().select("source", F.lit(False), values)
    return header_rows.union(data_rows).toDF("source", "is_header", "texts")


SQL_SCRIPT_SQL = f"""{WITH_REPORT},
joined AS (FROM checked JOIN record_persons USING (source, record_id)),
lines AS (SELECT DISTINCT source, country, code, creation_date, status FROM joined),
results AS (
    SELECT source, 'catalog' AS script
    FROM (SELECT DISTINCT source, group_name, variable FROM joined)
    UNION ALL SELECT source, 'layout' FROM lines
    UNION ALL SELECT source, 'values' FROM joined JOIN lines USING (source, code)
)
SELECT source, script, count(results.source) AS n_rows
FROM (SELECT source, unnest(['catalog', 'layout', 'values']) AS script FROM report_sources)
LEFT JOIN results USING (source, script)
GROUP BY source, script
"""


def sql_script(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Run the stored scripts for every configured source and count each run's output rows."""
    tables = read_tables(spark, data_dir)
    sources = list(read_sources(spark, data_dir))
    results = run_scripts(
        tables, sources, new_scratch_path(spark, "scripts"), {"months": months}
    )
    runs = local_frame(
        spark, [(*run, 0) for run in results], "source string, script string, n int"
    )
    result_dfs = (
        df.select(F.lit(source), F.lit(script), F.lit(1)).toDF(*runs.columns)
        for (source, script), df in results.items()
    )
    return (
        union_all([runs, *result_dfs])
        .groupBy("source", "script")
        .agg(F.sum("n").alias("n_rows"))
    )
