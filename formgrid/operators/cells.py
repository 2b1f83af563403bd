"""Resolve facts into cells, with one value per code and variable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions.text import null_to_empty, collation_key
from formgrid.functions.values import cell_type, parse_number
from formgrid.keys import CELL_KEY, CODE_KEY, OWNER_ORDER, RECORD
from formgrid.operators.facts import (
    ATTRIBUTE_FIELDS,
    join_attributes,
    named_attributes,
    reported_records,
)
from formgrid.operators.skew import find_hot_keys, is_hot, lookup_join
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import stage

_REPEAT_BLOCK = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest tuple of ``order_by`` columns for each key. Nulls sort first.

    Uses an aggregate rather than a ranking window so that hot keys are reduced before the shuffle.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_latest"), *aggregates
    )
    return grouped.select("*", "_latest.*").drop("_latest")


def last_values(
    values: DataFrame, keys: Sequence[str] = CELL_KEY, *aggregates: Column
) -> DataFrame:
    """Return the latest ``seq`` and ``value`` for each key.

    A later null overwrites an earlier value with an empty string. Ties on ``seq`` are broken by
    the greatest value.
    """
    normalized = values.withColumn("value", null_to_empty("value"))
    return latest_per_key(normalized, keys, ["seq", "value"], *aggregates)


def is_last_in_piece(*keys: str) -> Column:
    """Flag the fact with the greatest ``(seq, value)`` for each key within a record piece.

    Needs only one partition-local sort instead of a two-phase aggregation.
    """
    window = Window.partitionBy("record_id", "piece", "source").orderBy(
        *keys, "seq", "value"
    )
    is_last = F.lead("piece").over(window).isNull()
    for key in keys:
        is_last |= ~F.lead(key).over(window).eqNullSafe(F.col(key))
    return is_last


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """Merge the ``cells`` of codes that span several pieces, using :func:`last_values`."""
    return last_values(pieces.select(*CODE_KEY, F.inline("cells")))


def last_values_by_code(values: DataFrame) -> DataFrame:
    """Apply :func:`last_values` to materialized values, partitioning the result by code.

    Grouping the cells into report rows can reuse the same shuffle. Hot codes are pre-aggregated,
    so a task receives at most one row per variable for each of them.
    """
    values = values.select(*CELL_KEY, "seq", "value")
    is_hot_code = is_hot(CODE_KEY, find_hot_keys(values, CODE_KEY))
    combined = values.filter(~is_hot_code).unionByName(
        last_values(values.filter(is_hot_code))
    )
    return last_values(combined.repartition(*CODE_KEY))


def is_last_value_filled() -> Column:
    """Return an aggregate that checks whether :func:`last_values` would give a non-empty value.

    Ties on ``seq`` are broken by the greatest value, so it is enough to check that a non-empty row
    has the maximum ``seq``. This avoids shuffling the values.
    """
    return F.max(F.when(F.col("value") != "", F.col("seq"))).eqNullSafe(F.max("seq"))


def filled(cells: DataFrame) -> DataFrame:
    """Keep only cells with a non-empty value."""
    return cells.filter(F.col("value") != "")


def infer_cell_types(cells: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add ``cell_type`` and ``cell_number``, inferred independently from each cell's text."""
    parsed = cells.withColumn("cell_number", parse_number("value", decimal_comma))
    return parsed.select(
        *cells.columns, cell_type("cell_number").alias("cell_type"), "cell_number"
    )


def case_insensitive_values(facts: DataFrame) -> DataFrame:
    """Resolve cells under a collation that ignores case and trailing spaces."""
    variants = last_values(facts).withColumns(
        {"code_key": collation_key("code"), "variable_key": collation_key("variable")}
    )
    keys = ["source", "code_key", "variable_key"]
    cells = last_values(variants, keys, F.count("*").alias("n_spellings"))
    return cells.select(*keys, "value", "n_spellings")


def value_feed(tables: Tables) -> DataFrame:
    """Repeat each fact once per person on its record and per report row with its code.

    Both fan-out factors are computed per record and applied after the single attribute join,
    so the duplicated rows are never shuffled.
    """
    person_counts = tables.persons.groupBy(*RECORD).agg(F.count("*").alias("n_persons"))
    records = stage(reported_records(tables).join(person_counts, RECORD), "records")
    row_counts = records.groupBy(*CODE_KEY).agg(
        F.count_distinct(*OWNER_ORDER).alias("n_rows")
    )
    n_copies = (F.col("n_persons") * F.col("n_rows")).alias("copies")
    copy_counts = lookup_join(records, row_counts, CODE_KEY).select(
        *RECORD, "code", n_copies
    )
    facts = join_attributes(copy_counts, named_attributes(tables.attributes))
    return repeat_rows(facts, F.col("copies")).select(*CODE_KEY, *ATTRIBUTE_FIELDS)


def repeat_rows(df: DataFrame, times: Column, block: int = _REPEAT_BLOCK) -> DataFrame:
    """Repeat each row ``times`` times (must be >= 1), exploding in blocks to bound array size."""
    blocks = df.withColumn(
        "_made", F.explode(F.sequence(F.lit(0), times - 1, F.lit(block)))
    )
    size = F.least(times - F.col("_made"), F.lit(block)).cast("int")
    return blocks.withColumn("_made", F.explode(F.array_repeat(F.lit(0), size))).drop(
        "_made"
    )
