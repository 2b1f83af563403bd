"""Data profiling and summary statistics for report columns and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions.values import parse_date, parse_number
from formgrid.keys import CODE_KEY, RECORD, VARIABLE_KEY
from formgrid.operators.bounded import localize_if_small
from formgrid.operators.catalog import MAX_LOCAL_ENTRIES
from formgrid.operators.cells import is_last_value_filled, filled


def value_counts(cells: DataFrame) -> DataFrame:
    """Count cells by column and value, so downstream steps parse each distinct value only once."""
    return cells.groupBy(*VARIABLE_KEY, "value").agg(F.count("*").alias("n_cells"))


def column_profile(cells: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Compute each column's fill rate, cardinality, numeric statistics and maximum length.

    The fill rate is relative to the number of distinct codes per source in ``report_rows``.
    """
    is_filled = F.col("value") != ""
    code_counts = report_rows.groupBy("source").agg(
        F.count_distinct("code").alias("n_codes")
    )
    values = value_counts(cells).withColumn("number", parse_number("value"))
    stats = values.groupBy(*VARIABLE_KEY).agg(
        F.sum(F.when(is_filled, F.col("n_cells")).otherwise(0)).alias("n_filled"),
        F.count_if(is_filled).alias("n_distinct"),
        F.sum(F.when(F.isnotnull("number"), F.col("n_cells")).otherwise(0)).alias(
            "n_numbers"
        ),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(F.length("value")).cast("long").alias("max_chars"),
    )
    fill_rate = (F.col("n_filled") / F.col("n_codes")).alias("fill_rate")
    metrics = ["n_distinct", "n_numbers", "min_number", "max_number", "max_chars"]
    return stats.join(code_counts, "source").select(
        *VARIABLE_KEY, "n_filled", fill_rate, *metrics
    )


def column_types(cells: DataFrame, min_percent: int = 95) -> DataFrame:
    """Infer each column's type.

    The type is ``double`` or ``date`` if at least ``min_percent`` percent of the non-empty cells
    parse as that type, and ``string`` otherwise.
    """
    n_filled = F.col("n_filled")
    counts = cells.groupBy(*VARIABLE_KEY).agg(
        F.count_if(F.col("value") != "").alias("n_filled"),
        F.count(parse_number("value")).alias("n_numbers"),
        F.count(parse_date("value")).alias("n_dates"),
    )
    n_parsed = F.greatest("n_numbers", "n_dates")
    meets_threshold = (n_filled > 0) & (n_parsed * 100 >= n_filled * min_percent)
    column_type = F.when(~meets_threshold, "string").when(
        n_parsed == F.col("n_numbers"), "double"
    )
    return counts.select(
        *VARIABLE_KEY,
        column_type.otherwise("date").alias("column_type"),
        "n_filled",
        F.when(meets_threshold, n_filled - n_parsed).otherwise(0).alias("n_rejected"),
    )


def top_values(cells: DataFrame, k: int = 5) -> DataFrame:
    """Return each column's ``k`` most frequent values and their share of its non-empty cells.

    Spark keeps only each task's top ``k`` before the shuffle, so no task receives a whole column.
    """
    counts = value_counts(filled(cells))
    totals = counts.groupBy(*VARIABLE_KEY).agg(F.sum("n_cells").alias("n_filled"))
    window = Window.partitionBy(*VARIABLE_KEY).orderBy(F.desc("n_cells"), "value")
    top = counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )
    share = (F.col("n_cells") / F.col("n_filled")).alias("share")
    return top.join(totals, VARIABLE_KEY).select(
        *VARIABLE_KEY, "place", "value", "n_cells", share
    )


def status_rollup(df: DataFrame) -> DataFrame:
    """Count report rows and codes by source, country, creation month and status, with subtotals."""
    dimensions = ["source", "country", "month", "status"]
    monthly = df.withColumn(
        "month", F.trunc(F.col("creation_date").cast("date"), "month")
    )
    totals = monthly.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("n_rows"),
        F.count_distinct(*CODE_KEY).alias("n_codes"),
    )
    return totals.select("depth", *dimensions, "n_rows", "n_codes")


def group_completeness(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Count the ``records`` with at least one non-empty field, per status and form section."""
    section_keys = ["source", "status", "group_name"]
    section_counts = (
        facts.groupBy(*RECORD, "status", "group_name", "variable")
        .agg(is_last_value_filled().alias("filled"))
        .groupBy(*section_keys, "record_id")
        .agg(F.count_if("filled").alias("n_fields"))
        .groupBy(*section_keys)
        .agg(
            F.count_if(F.col("n_fields") > 0).alias("n_started"),
            F.sum("n_fields").alias("n_fields"),
        )
    )
    section_counts = localize_if_small(section_counts, MAX_LOCAL_ENTRIES)
    status_counts = records.groupBy("source", "status").agg(
        F.count("*").alias("n_records")
    )
    return (
        status_counts.join(
            section_counts.select("source", "group_name").distinct(), "source"
        )
        .join(section_counts, section_keys, "left")
        .fillna({"n_started": 0, "n_fields": 0})
        .withColumn("share", F.col("n_started") / F.col("n_records"))
    )


def stratified_sample(df: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Deterministically sample ``size`` report rows per source, country and status, with weights.

    Rows are ranked by a hash of their code, so a row tends to stay in the sample as data grows.
    """
    strata = ["source", "country", "status"]
    code_hash = F.sha2(F.concat(F.lit(f"{seed}|"), "code"), 256)
    window = Window.partitionBy(*strata).orderBy(code_hash, "code", "creation_date")
    sampled = df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= size
    )
    weight = (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    weights = df.groupBy(*strata).agg(weight)
    return sampled.join(weights, strata).select(
        *strata, "place", "code", "creation_date", "weight"
    )
