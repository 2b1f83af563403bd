"""Variants of the standard report with different date ranges, columns, keys or types."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.slots import timestamp_ntz_literal
from formgrid.functions.text import parse_header_number
from formgrid.keys import CODE_KEY, RECORD
from formgrid.operators.cells import case_insensitive_values, filled
from formgrid.operators.facts import reported_records
from formgrid.operators.layout import row_contacts
from formgrid.operators.pivot import pivot, unpivot
from formgrid.plans import wide_reports
from formgrid.queries.common import RUN_TIME, WITH_REPORT, read_facts, report_sql
from formgrid.sources.tables import read_tables, table_path
from formgrid.storage.scratch import new_scratch_path, stage

PINNED_CATALOG_REPORT_SQL = f"""{WITH_REPORT},
pinned AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY group_name, variable) AS number
    FROM (SELECT DISTINCT source, group_name, variable FROM facts
          WHERE creation_date < '2022-01-01')
)
SELECT source, code, min(number) AS column_no, column_no || '_' || left(variable, 100) AS header,
       value
FROM cells JOIN pinned USING (source, variable)
GROUP BY source, code, variable, value
"""


def pinned_catalog_report(
    spark: SparkSession, data_dir: str, pinned_before: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Return current cells using a catalog pinned from records created before a cutoff date."""
    tables = read_tables(spark, data_dir)
    path = new_scratch_path(spark, "catalog")
    baseline = tables.where_records(
        F.col("creation_date") < timestamp_ntz_literal(pinned_before)
    )
    wide_reports.pin_catalog(baseline, path)
    return wide_reports.pinned_cells(tables, path).select(
        *CODE_KEY, "column_no", "header", "value"
    )


_RECENT_RECORDS_SQL = """(
    FROM case_records WHERE creation_date BETWEEN '2022-04-24 06:00' AND '2022-10-24 06:00'
)"""

RECENT_MONTHS_REPORT_SQL = f"""{report_sql(_RECENT_RECORDS_SQL)}
SELECT source, code, header, country, creation_date, status, value FROM placed WHERE value <> ''
"""


def recent_months_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, months: int = 6
) -> DataFrame:
    """Write wide tables for the last ``months`` months and return their non-empty cells."""
    output_dir = new_scratch_path(spark, "wide")
    wide_reports.publish_recent_reports(
        read_tables(spark, data_dir), output_dir, run_time, months
    )
    cells = filled(wide_reports.read_wide_reports(spark, output_dir, unpivot))
    return cells.select(
        *CODE_KEY, "header", "country", "creation_date", "status", "value"
    )


CONSOLIDATED_REPORT_SQL = f"""{WITH_REPORT},
shared AS (
    SELECT *, row_number() OVER (ORDER BY group_name, variable) AS number
    FROM (SELECT DISTINCT group_name, variable FROM facts)
)
SELECT source, code, min(number) AS column_no, column_no || '_' || left(variable, 100) AS header,
       value
FROM cells JOIN shared USING (variable)
WHERE value <> ''
GROUP BY source, code, variable, value
"""


def consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide table for all sources and return its non-empty cells."""
    tables = read_tables(spark, data_dir)
    path = new_scratch_path(spark, "consolidated")
    cells = filled(
        unpivot(wide_reports.publish_consolidated_report(tables, path), CODE_KEY)
    )
    return cells.select(
        *CODE_KEY, parse_header_number("header").alias("column_no"), "header", "value"
    )


RECORD_GROUP_PIVOT_SQL = f"""{WITH_REPORT}
SELECT source, record_id, group_name, variable, code, header, value
FROM facts JOIN catalog USING (source, group_name, variable)
QUALIFY row_number() OVER (
    PARTITION BY source, record_id, group_name, variable ORDER BY seq DESC, value DESC NULLS LAST
) = 1
"""


def record_group_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write wide tables keyed by record and form section, and return each record's fields."""
    tables = read_tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "records")
    fields = wide_reports.publish_record_tables(tables, output_dir)
    return fields.select(*RECORD, "group_name", "variable", "code", "header", "value")


CASE_INSENSITIVE_CELLS_SQL = f"""{WITH_REPORT}
SELECT source, lower(rtrim(code, ' ')) AS code_key, lower(rtrim(variable, ' ')) AS variable_key,
       max((seq, coalesce(value, '')))[2] AS value, count(DISTINCT (code, variable)) AS n_spellings
FROM facts
GROUP BY ALL
"""


def case_insensitive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with codes and variables matched ignoring case and trailing spaces."""
    return case_insensitive_values(read_facts(spark, data_dir))


TYPED_COLUMN_REPORT_SQL = f"""{WITH_REPORT},
counts AS (
    SELECT source, variable, count(*) FILTER (value <> '') AS n_filled, count(number) AS n_numbers,
           count(*) FILTER (regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND year(TRY_CAST(value AS DATE)) > 0) AS n_dates
    FROM typed_cells
    GROUP BY ALL
)
SELECT source, variable,
       CASE WHEN n_filled = 0 THEN 'string'
            WHEN n_numbers >= 0.95 * n_filled THEN 'double'
            WHEN n_dates >= 0.95 * n_filled THEN 'date'
            ELSE 'string' END AS column_type,
       n_filled,
       CASE column_type WHEN 'double' THEN n_filled - n_numbers
                        WHEN 'date' THEN n_filled - n_dates
                        ELSE 0 END AS n_rejected
FROM counts
"""


def typed_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed wide tables and return each column's inferred type and rejected value count."""
    tables = read_tables(spark, data_dir)
    return wide_reports.publish_typed_tables(tables, new_scratch_path(spark, "typed"))


REPORT_CONTACTS_SQL = f"""{WITH_REPORT}
SELECT *, count(*) OVER (PARTITION BY source, country, code, creation_date, status) AS n_contacts
FROM (
    SELECT DISTINCT source, country, code, creation_date, status, name, father_last_name,
           mother_last_name, email, phone_number
    FROM facts JOIN record_persons USING (source, record_id)
)
"""


def report_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact details for each report row, which are omitted from the workbook."""
    tables = read_tables(spark, data_dir)
    return row_contacts(reported_records(tables), tables.persons)


GENERIC_PIVOT_SQL = """
WITH kept AS (FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
kinds AS (SELECT list(DISTINCT event_type ORDER BY event_type) AS kinds FROM kept),
places AS (
    SELECT user_id, unnest(kinds) AS event_type, generate_subscripts(kinds, 1) AS column_no
    FROM (SELECT DISTINCT user_id, (FROM kinds) AS kinds FROM kept)
)
SELECT user_id, column_no, column_no || '_' || left(event_type, 100) AS header,
       max((event_id, coalesce(props, '')))[2] AS value
FROM places LEFT JOIN kept USING (user_id, event_type)
GROUP BY user_id, column_no, event_type
"""


def generic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest event per user and type, stage the result and return it unpivoted."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    wide_df = pivot(
        events, ["user_id"], attribute="event_type", value="props", order="event_id"
    )
    cells = unpivot(stage(wide_df, "pivot"), ["user_id"])
    return cells.select(
        "user_id", parse_header_number("header").alias("column_no"), "header", "value"
    )
