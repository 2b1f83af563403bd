"""Data quality checks on the inputs, and audits of data a report drops, overwrites or alters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.slots import timestamp_ntz_literal
from formgrid.operators import audits, validation
from formgrid.operators.catalog import number_catalog
from formgrid.operators.facts import used_variables
from formgrid.plans.cleaning import compact_attributes, quarantine_orphans
from formgrid.queries.common import WITH_REPORT, number_sql, read_catalog, read_cells
from formgrid.sources.tables import read_table, read_tables
from formgrid.storage.scratch import new_scratch_path

ATTRIBUTE_COMPACTION_SQL = """
FROM record_attributes
WHERE active = 1 AND record_id IS NOT NULL AND group_name IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source, record_id, group_name, name ORDER BY seq DESC, value DESC NULLS LAST
) = 1
"""


def attribute_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded, inactive and null-key attribute rows, and return the remaining rows."""
    attributes = read_table(spark, data_dir, "record_attributes")
    compacted, _ = compact_attributes(attributes, new_scratch_path(spark, "attributes"))
    return compacted


DROPPED_RECORDS_SQL = f"""{WITH_REPORT}
SELECT source, id AS record_id, code,
       CASE WHEN active IS DISTINCT FROM 1 THEN 'inactive'
            WHEN NOT EXISTS (FROM classifications c
                             WHERE c.source = r.source AND c.id = r.classification_id)
                THEN 'unclassified'
            WHEN NOT EXISTS (FROM eligible e WHERE e.source = r.source AND e.record_id = r.id)
                THEN 'no_person'
            WHEN NOT EXISTS (FROM checked k WHERE k.source = r.source AND k.record_id = r.id)
                THEN 'no_active_attribute'
            ELSE 'null_field' END AS reason
FROM case_records r
WHERE NOT EXISTS (FROM facts f WHERE f.source = r.source AND f.record_id = r.id)
"""


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record excluded from the report, with the reason."""
    return validation.dropped_records(read_tables(spark, data_dir))


ORPHAN_ROWS_SQL = """
WITH links(source, table_name, target, id) AS (
    SELECT source, 'case_records', 'classifications', classification_id FROM case_records
    UNION ALL SELECT source, 'record_persons', 'case_records', record_id FROM record_persons
    UNION ALL SELECT source, 'record_attributes', 'case_records', record_id FROM record_attributes
),
known(source, target, id) AS (
    SELECT source, 'classifications', id FROM classifications
    UNION ALL SELECT source, 'case_records', id FROM case_records
)
SELECT source, table_name, problem, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN EXISTS (FROM known k WHERE k.target = l.target AND k.id = l.id)
                       THEN 'other_source'
                   ELSE 'missing' END AS problem
    FROM links l ANTI JOIN known USING (source, target, id)
)
GROUP BY ALL
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with unmatched foreign keys, and count them by table and problem."""
    return quarantine_orphans(
        read_tables(spark, data_dir), new_scratch_path(spark, "orphans")
    )


REPORT_RECONCILIATION_SQL = f"""{WITH_REPORT},
stages AS (
    SELECT source, 1 AS stage FROM record_attributes
    UNION ALL SELECT source, 2 FROM record_attributes WHERE active = 1
    UNION ALL SELECT a.source, 3 FROM record_attributes a
              JOIN case_records r ON r.source = a.source AND r.id = a.record_id
              WHERE a.active = 1
    UNION ALL SELECT source, 4 FROM checked
    UNION ALL SELECT source, 5 FROM facts
    UNION ALL SELECT source, 6 FROM cells
    UNION ALL SELECT source, 7 FROM cells WHERE value <> ''
)
SELECT source,
       ['inactive', 'no_record', 'record_dropped', 'null_field', 'overwritten', 'blank', 'shown']
           [stage] AS fate,
       count(*) - lead(count(*), 1, 0) OVER (PARTITION BY source ORDER BY stage) AS n_rows
FROM stages
GROUP BY source, stage
QUALIFY n_rows > 0
"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input with the report by counting attribute rows per outcome."""
    return validation.count_attribute_outcomes(read_tables(spark, data_dir))


SHARED_CODE_AUDIT_SQL = f"""{WITH_REPORT},
own_facts AS (FROM facts SEMI JOIN owners USING (source, country, code, creation_date, status)),
foreign_cells AS (
    FROM cells ANTI JOIN own_facts USING (source, code, variable, seq, value) WHERE value <> ''
),
codes AS (
    SELECT source, code, sum(n_records)::BIGINT AS n_records, count(*) - 1 AS n_blank_rows
    FROM layout
    GROUP BY ALL
)
SELECT source, code, c.n_records, creation_date, country, status, n_blank_rows,
       (SELECT count(*) FROM foreign_cells f WHERE f.source = c.source AND f.code = c.code)
           AS n_foreign_cells
FROM codes c JOIN owners USING (source, code)
WHERE c.n_records > 1
"""


def shared_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes shared by multiple records, where one record's values appear on another's row."""
    return audits.shared_codes(read_tables(spark, data_dir))


HEADER_COLLISIONS_SQL = f"""{WITH_REPORT},
keyed AS (
    SELECT *, unnest(['same_variable', 'same_alias', 'same_folded']) AS kind,
           unnest([variable, alias, lower(trim(variable, ' '))]) AS likeness
    FROM catalog
)
SELECT source, c.column_no, kind, c.group_name, c.variable, c.header,
       min(e.column_no) AS first_column_no
FROM keyed c JOIN keyed e USING (source, kind, likeness)
WHERE e.column_no < c.column_no AND (kind = 'same_variable' OR e.variable <> c.variable)
GROUP BY ALL
"""


def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are always blank or ambiguous because they collide with an earlier one."""
    return audits.header_collisions(read_catalog(spark, data_dir)).select(
        "source",
        "column_no",
        "kind",
        "group_name",
        "variable",
        "header",
        "first_column_no",
    )


OVERWRITTEN_VALUES_SQL = f"""{WITH_REPORT}
SELECT source, code, variable, c.value,
       (max((f.seq, f.value)) FILTER (f.value <> c.value))[2] AS hidden_value,
       count(DISTINCT f.value) AS n_values, count(*) AS n_facts,
       count(DISTINCT group_name) AS n_groups, count(DISTINCT record_id) AS n_records
FROM (SELECT * REPLACE (coalesce(value, '') AS value) FROM facts) f
JOIN cells c USING (source, code, variable)
GROUP BY source, code, variable, c.value
HAVING n_values > 1
"""


def overwritten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with conflicting values, and return the final value and the one it overwrote."""
    return audits.overwritten_values(read_tables(spark, data_dir))


LOSSY_NUMBER_CELLS_SQL = f"""{WITH_REPORT},
parts AS (
    SELECT *, regexp_replace(regexp_extract(value, '^[^eE]*'), '[^0-9]', '', 'g') AS digits,
           regexp_replace(regexp_extract(value, '^[^.eE]*'), '[^0-9,]', '', 'g') AS whole
    FROM typed_cells
    WHERE number IS NOT NULL
)
SELECT source, code, variable, value,
       CASE WHEN length(digits) > 15 THEN 'too_long'
            WHEN regexp_matches(whole, '^0[0-9]') THEN 'leading_zero'
            WHEN whole LIKE '%,%' AND NOT regexp_full_match(whole, '[0-9]{{1,3}}(,[0-9]{{3}})+')
                THEN 'odd_comma'
            WHEN value ILIKE '%e%' THEN 'exponent' END AS reason
FROM parts
WHERE reason IS NOT NULL
"""


def lossy_number_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells where a numeric cast is lossy, such as postal codes, account numbers or amounts."""
    return audits.lossy_numbers(read_cells(spark, data_dir))


DECIMAL_COMMA_CELL_TYPES_SQL = f"""{WITH_REPORT}
SELECT source, code, variable, value, number AS point_number,
       {number_sql("translate(value, '.,', ',.')")} AS comma_number
FROM typed_cells
WHERE point_number IS DISTINCT FROM comma_number
"""


def decimal_comma_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that parse differently with a point or a comma as the decimal separator."""
    return audits.locale_dependent_numbers(read_cells(spark, data_dir))


SHEET_LIMIT_VIOLATIONS_SQL = rf"""{WITH_REPORT}
SELECT source, code, variable, problem, length(value) AS n_chars
FROM (
    SELECT *, 'too_long' AS problem FROM cells WHERE length(value) > 32767
    UNION ALL
    SELECT *, 'illegal_character' FROM cells
    WHERE regexp_matches(value, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]')
    UNION ALL
    SELECT *, 'escape_lookalike' FROM cells WHERE regexp_matches(value, '_x[0-9A-Fa-f]{{4}}_')
)
"""


def sheet_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that must be truncated or escaped to be stored in a spreadsheet."""
    return audits.sheet_violations(read_cells(spark, data_dir))


CATALOG_DRIFT_SQL = f"""{WITH_REPORT},
earlier AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY group_name, variable)
              || '_' || left(variable, 100) AS old_header
    FROM (SELECT DISTINCT source, group_name, variable FROM facts
          WHERE creation_date < '2022-01-01')
)
SELECT source, group_name, variable, old_header, header AS new_header,
       CASE WHEN old_header IS NULL THEN 'added'
            WHEN old_header = header THEN 'same'
            ELSE 'renumbered' END AS change
FROM catalog LEFT JOIN earlier USING (source, group_name, variable)
"""


def catalog_drift(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Report which columns were added or renumbered by records created on or after ``since``."""
    tables = read_tables(spark, data_dir)
    baseline = tables.where_records(
        F.col("creation_date") < timestamp_ntz_literal(since)
    )
    return audits.catalog_drift(
        *(number_catalog(used_variables(t)) for t in (baseline, tables))
    )
