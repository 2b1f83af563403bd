"""Compute approximate statistics by shuffling fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.functions.values import parse_number
from formgrid.keys import CELL_KEY, ROW_KEY, VARIABLE_KEY
from formgrid.operators.catalog import distinct_variables
from formgrid.operators.cells import filled
from formgrid.operators.facts import active_attributes

# A theta sketch of 2^14 hashes is exact up to that many distinct values and has a standard error
# of 0.8% above that. It depends only on the set of values, not on duplicates or row order.
_SKETCH_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Frequent-item sketches are first merged into this many groups to keep the final merge small.
_MERGE_GROUPS = 64


def _theta_sketch(*columns: str) -> Column:
    return F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)


def report_size(facts: DataFrame) -> DataFrame:
    """Return each source's exact column count (``n_variables``) and estimated rows and cells."""
    column_counts = (
        distinct_variables(facts)
        .groupBy("source")
        .agg(F.count("*").alias("n_variables"))
    )
    estimates = facts.groupBy("source").agg(
        F.theta_sketch_estimate(_theta_sketch(*ROW_KEY)).alias("est_rows"),
        F.theta_sketch_estimate(_theta_sketch(*CELL_KEY)).alias("est_cells"),
    )
    return column_counts.join(estimates, "source")


def column_cardinality(attributes: DataFrame) -> DataFrame:
    """Estimate each variable's distinct value count, per source and across all sources."""
    values = filled(active_attributes(attributes)).filter(F.isnotnull("variable"))
    sketches = values.groupBy(*VARIABLE_KEY).agg(
        F.count("*").alias("n_values"), _theta_sketch("value").alias("sketch")
    )
    source_stats = F.struct(
        "source", "n_values", F.theta_sketch_estimate("sketch").alias("est_distinct")
    )
    merged = sketches.groupBy("variable").agg(
        F.collect_list(source_stats).alias("sources"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "overall"
        ),
    )
    exploded = merged.select("variable", F.inline("sources"), "overall")
    overall = F.col("overall").alias("est_distinct_all")
    return exploded.select(*VARIABLE_KEY, "n_values", "est_distinct", overall)


def numeric_quantiles(cells: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each column's numeric quantiles with a relative rank error of ``1 / accuracy``."""
    numbers = cells.select(*VARIABLE_KEY, parse_number("value").alias("number"))
    summary = numbers.groupBy(*VARIABLE_KEY).agg(
        F.count("number").alias("n"),
        F.percentile_approx("number", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return summary.filter(F.col("n") > 0).select(*VARIABLE_KEY, "n", *quantile_cols)


def hot_cells(changes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all cells with at least ``min_share`` of the log's rows, and none below half of that.

    Makes a single pass with a frequent-items sketch whose error is below ``min_share / 4``.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(16 / min_share))
    cells = changes.filter(~any_null(CELL_KEY)).select(
        F.to_json(F.struct(*CELL_KEY)).alias("cell")
    )
    partial_sketches = cells.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", F.col("cell"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("n_rows"),
    )
    # Group by a constant so that an empty log returns no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("total_rows"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged.select(F.inline(top_items).alias("cell", "est_rows"), "total_rows")
        .filter(F.col("est_rows") >= F.col("total_rows") * (0.75 * min_share))
        .withColumn("cell", F.from_json("cell", changes.select(*CELL_KEY).schema))
        .select("cell.*", "est_rows", "total_rows")
    )
