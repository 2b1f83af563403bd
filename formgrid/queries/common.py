"""Defaults and SQL fragments shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formgrid.operators.catalog import number_catalog
from formgrid.operators.cells import last_values
from formgrid.operators.facts import report_facts, used_variables
from formgrid.sources.tables import read_tables

# Default reporting timestamp for queries, in UTC.
RUN_TIME = datetime(2022, 10, 24, 11)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables in ``data_dir`` and return the report facts."""
    return report_facts(read_tables(spark, data_dir))


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables in ``data_dir`` and return the latest value of each cell."""
    return last_values(read_facts(spark, data_dir)).drop("seq")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables in ``data_dir`` and return the numbered column catalog."""
    return number_catalog(used_variables(read_tables(spark, data_dir)))


def number_sql(text_expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or yields null."""
    number_pattern = r"[+-]?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    parsed = rf"TRY_CAST(regexp_replace({text_expr}, '[,\t-\r ]', '', 'g') AS DOUBLE)"
    matches = rf"regexp_full_match({text_expr}, '[\t-\r ]*{number_pattern}[\t-\r ]*')"
    return f"CASE WHEN {matches} AND isfinite({parsed}) THEN {parsed} END"


def local_time_sql(utc_ts: str) -> str:
    """Build SQL that converts a UTC timestamp expression to the default schedule's time zone."""
    return f"timezone('America/Mexico_City', timezone('UTC', {utc_ts}))"


def slot_sql(local_ts: str) -> str:
    """Build SQL for the first default schedule slot at or after a local timestamp expression."""
    slots = (
        f"date_trunc('day', {local_ts}) + INTERVAL {hour} HOUR"
        for hour in (6, 11, 14, 17, 30)
    )
    return (
        "CASE "
        + " ".join(f"WHEN {local_ts} <= {slot} THEN {slot}" for slot in slots)
        + " END"
    )


def report_sql(
    records: str = "case_records", attributes: str = "record_attributes"
) -> str:
    """Build a ``WITH`` clause that derives a report from the given tables, one CTE per step."""
    return f"""
WITH eligible AS (
    SELECT r.source, c.name AS country, r.id AS record_id, r.code, r.creation_date, r.status,
           r.identifier
    FROM {records} r
    JOIN classifications c ON c.source = r.source AND c.id = r.classification_id
    WHERE r.active = 1
      AND EXISTS (FROM record_persons p WHERE p.source = r.source AND p.record_id = r.id)
),
checked AS (
    SELECT e.*, a.group_name, a.name AS variable, a.value, a.seq
    FROM eligible e
    JOIN {attributes} a ON a.source = e.source AND a.record_id = e.record_id
    WHERE a.active = 1
),
facts AS (
    FROM checked
    WHERE COLUMNS(['country', 'code', 'creation_date', 'status', 'group_name', 'variable'])
          IS NOT NULL
),
catalog AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY group_name, variable) AS column_no,
           left(variable, 100) AS alias, column_no || '_' || alias AS header
    FROM (SELECT DISTINCT source, group_name, variable FROM facts)
),
first_columns AS (
    FROM catalog QUALIFY row_number() OVER (PARTITION BY source, variable ORDER BY column_no) = 1
),
layout AS (
    SELECT source, country, code, creation_date, status, count(DISTINCT record_id) AS n_records,
           strftime(creation_date, '%m/%d/%Y %H:%M:%S') AS created,
           row_number() OVER (PARTITION BY source, code ORDER BY creation_date, country, status) = 1
               AS is_owner
    FROM facts
    GROUP BY source, country, code, creation_date, status
),
owners AS (FROM layout WHERE is_owner),
cells AS (
    SELECT source, code, variable, coalesce(f.value, '') AS value, seq
    FROM facts f
    QUALIFY row_number() OVER (
        PARTITION BY source, code, variable ORDER BY seq DESC, coalesce(f.value, '') DESC
    ) = 1
),
typed_cells AS (SELECT *, {number_sql("value")} AS number FROM cells),
placed AS (FROM cells JOIN first_columns USING (source, variable) JOIN owners USING (source, code)),
grid AS (
    SELECT l.*, c.column_no, c.header, coalesce(p.value, '') AS value
    FROM layout l
    JOIN catalog c ON c.source = l.source
    LEFT JOIN placed p ON p.source = l.source AND p.code = l.code AND p.column_no = c.column_no
                      AND p.is_owner = l.is_owner
),
sizes AS (
    SELECT s.source, s.run_order,
           (SELECT count(*) FROM layout WHERE source = s.source) AS n_rows,
           (SELECT count(*) + 4 FROM catalog WHERE source = s.source) AS n_columns,
           (SELECT count(*) FROM cells WHERE source = s.source AND value <> '') AS n_filled
    FROM report_sources s
)"""


def current_records_sql(condition: str = "true") -> str:
    """Build a subquery that upserts the record changes matching ``condition`` into the records."""
    return f"""(
    FROM (FROM case_records UNION ALL BY NAME FROM record_changes WHERE {condition})
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY seq DESC NULLS LAST) = 1
)"""


WITH_REPORT = report_sql()

WITH_CHANGES = f"""
WITH changes AS (
    SELECT *, {local_time_sql("changed_at")} AS local_time, {slot_sql("local_time")} AS slot,
           {local_time_sql("arrived_at")} AS arrival,
           {slot_sql("(slot + INTERVAL 1 SECOND)")} AS following_slot,
           CASE WHEN hour(slot) = 6 THEN 'morning' WHEN hour(slot) <> 6 THEN 'afternoon' END
               AS daypart,
           'Reporte ' || source || ' ' || strftime(slot, '%m-%d-%Y') || '.xlsx' AS file_name
    FROM (SELECT DISTINCT * FROM attribute_changes)
),
writes AS (
    SELECT * REPLACE (coalesce(value, '') AS value)
    FROM changes
    WHERE code IS NOT NULL AND variable IS NOT NULL AND changed_at IS NOT NULL
),
calendar AS (
    FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS slot FROM writes)
    WHERE hour(slot) IN (6, 11, 14, 17)
),
snapshots AS (
    SELECT c.slot, source, code, variable, arg_max(w.value, seq) AS value,
           coalesce(arg_max(w.value, seq) FILTER (arrival <= c.slot), '') AS sent_value
    FROM calendar c
    JOIN writes w ON w.slot <= c.slot
    GROUP BY ALL
)"""

LATEST_CHANGES = """(
    SELECT source, code, variable, arg_max(coalesce(value, ''), seq) AS value, max(seq) AS seq
    FROM attribute_changes
    WHERE code IS NOT NULL AND variable IS NOT NULL
    GROUP BY ALL
)"""
