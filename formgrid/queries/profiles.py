"""Exact and approximate profiling queries for report columns and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.sheet import MAX_DATA_ROWS
from formgrid.functions.text import FIXED_HEADERS
from formgrid.operators import cooccurrence, estimates, profiles
from formgrid.operators.audits import variable_coverage
from formgrid.operators.catalog import discover_catalog
from formgrid.operators.cells import last_values
from formgrid.operators.facts import report_facts, reported_records, used_variables
from formgrid.operators.layout import distinct_rows
from formgrid.operators.sizing import bounded_tasks
from formgrid.queries.common import WITH_REPORT, read_cells, read_facts
from formgrid.sources.tables import read_sources, read_table, read_tables

COLUMN_PROFILE_SQL = f"""{WITH_REPORT}
SELECT source, variable, count(*) FILTER (value <> '') AS n_filled,
       n_filled / n_codes AS fill_rate, count(DISTINCT nullif(value, '')) AS n_distinct,
       count(number) AS n_numbers, min(number) AS min_number, max(number) AS max_number,
       max(length(value)) AS max_chars
FROM typed_cells
JOIN (SELECT source, count(*) AS n_codes FROM owners GROUP BY source) USING (source)
GROUP BY source, variable, n_codes
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's fill rate, cardinality, numeric statistics and maximum length."""
    tables = read_tables(spark, data_dir)
    return profiles.column_profile(
        last_values(report_facts(tables)), reported_records(tables)
    )


COLUMN_TOP_VALUES_SQL = f"""{WITH_REPORT}
SELECT source, variable,
       row_number() OVER (PARTITION BY source, variable ORDER BY count(*) DESC, value)::INT
           AS place,
       value, count(*) AS n_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY source, variable) AS share
FROM cells
WHERE value <> ''
GROUP BY source, variable, value
QUALIFY place <= 5
"""


def column_top_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent non-empty values in each column."""
    return profiles.top_values(read_cells(spark, data_dir), k)


STATUS_ROLLUP_SQL = f"""{WITH_REPORT}
SELECT (4 - bit_count(grouping(source, country, month, status)))::INT AS depth,
       source, country, month, status, count(*) AS n_rows, count(DISTINCT labelled) AS n_codes
FROM (SELECT *, date_trunc('month', creation_date)::DATE AS month, (source, code) AS labelled
      FROM layout)
GROUP BY ROLLUP (source, country, month, status)
HAVING n_rows > 0
"""


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows by source, country, creation month and status, with subtotals."""
    return profiles.status_rollup(
        distinct_rows(reported_records(read_tables(spark, data_dir)))
    )


GROUP_COMPLETENESS_SQL = f"""{WITH_REPORT},
fields AS (
    SELECT source, status, record_id, group_name, variable
    FROM facts
    GROUP BY ALL
    HAVING max((seq, coalesce(value, '')))[2] <> ''
)
SELECT source, status, group_name, n_records, count(DISTINCT record_id) AS n_started,
       count(record_id) AS n_fields, n_started / n_records AS share
FROM (SELECT source, status, count(DISTINCT record_id) AS n_records FROM facts GROUP BY ALL)
JOIN (SELECT DISTINCT source, group_name FROM facts) USING (source)
LEFT JOIN fields USING (source, status, group_name)
GROUP BY source, status, group_name, n_records
"""


def group_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that started each form section, by status, to show applicant drop-off."""
    tables = read_tables(spark, data_dir)
    return profiles.group_completeness(report_facts(tables), reported_records(tables))


VARIABLE_COOCCURRENCE_SQL = f"""{WITH_REPORT},
had AS (SELECT *, count(*) OVER (PARTITION BY source, variable) AS n FROM cells WHERE value <> '')
SELECT source, a.variable AS variable_a, b.variable AS variable_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM had a JOIN had b USING (source, code)
WHERE a.variable < b.variable
GROUP BY source, a.variable, b.variable, a.n, b.n
"""


def variable_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of columns is populated together."""
    return cooccurrence.variable_cooccurrence(read_cells(spark, data_dir))


CROSS_SOURCE_VARIABLES_SQL = f"""{WITH_REPORT},
used AS (
    SELECT source, variable, header, count(*) AS n_codes
    FROM placed SEMI JOIN report_sources USING (source)
    GROUP BY ALL
),
places AS (
    SELECT variable, count(*) AS n_sources,
           unnest((SELECT list(source) FROM report_sources)) AS source
    FROM used
    GROUP BY variable
)
SELECT variable, source, header, coalesce(n_codes, 0) AS n_codes, n_sources
FROM places LEFT JOIN used USING (source, variable)
"""


def cross_source_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variable's header in every configured source, or null where it is missing."""
    sources = list(read_sources(spark, data_dir))
    tables = read_tables(spark, data_dir).of_sources(sources)
    with bounded_tasks(*tables.by_name().values()):
        catalog = discover_catalog(used_variables(tables))
        return variable_coverage(report_facts(tables), catalog, sources)


REVIEW_SAMPLE_SQL = f"""{WITH_REPORT}
SELECT source, country, status,
       row_number() OVER (stratum ORDER BY sha256('42|' || code), code, creation_date)::INT
           AS place,
       code, creation_date, count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM layout
WINDOW stratum AS (PARTITION BY source, country, status)
QUALIFY place <= 20
"""


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a deterministic, weighted row sample, stratified by source, country and status."""
    report_rows = distinct_rows(reported_records(read_tables(spark, data_dir)))
    return profiles.stratified_sample(report_rows, size, seed)


def approx_report_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report size and workbook count for each configured source."""
    sizes = estimates.report_size(read_facts(spark, data_dir))
    return (
        read_table(spark, data_dir, "report_sources")
        .join(sizes, "source", "left")
        .fillna(0)
        .withColumn("n_columns", F.col("n_variables") + len(FIXED_HEADERS))
        .withColumn(
            "est_files", F.greatest(F.ceil(F.col("est_rows") / MAX_DATA_ROWS), F.lit(1))
        )
        .select("source", "n_columns", "est_rows", "est_cells", "est_files")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each variable's cardinality to distinguish categorical, free-text and ID fields."""
    return estimates.column_cardinality(
        read_table(spark, data_dir, "record_attributes")
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of each column's numeric values."""
    return estimates.numeric_quantiles(read_cells(spark, data_dir))


def approx_hot_cells(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the frequently updated cells (heavy hitters) that dominate the change log."""
    return estimates.hot_cells(
        read_table(spark, data_dir, "attribute_changes"), min_share
    )
