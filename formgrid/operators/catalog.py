"""Build the column catalog: a report's attribute columns, their order and their headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.errors import LimitError
from formgrid.functions.sheet import MAX_COLUMNS
from formgrid.functions.text import FIXED_HEADERS, column_header, truncate_alias
from formgrid.operators.bounded import collect_bounded, local_frame, localize_if_small
from formgrid.operators.skew import lookup_join

# Per-source column limits: the limit for a worksheet and the default limit for a wide table.
MAX_ATTRIBUTE_COLUMNS = MAX_COLUMNS - len(FIXED_HEADERS)
MAX_TABLE_COLUMNS = 250_000

# Maximum number of column headers, across all sources, that a run may collect to the driver.
MAX_TOTAL_COLUMNS = 1_000_000

# Catalogs with up to this many entries are inlined in the plan; larger ones remain tables.
MAX_LOCAL_ENTRIES = 250_000

PER_SOURCE = ("source",)


def distinct_variables(facts: DataFrame, per: Sequence[str] = PER_SOURCE) -> DataFrame:
    """Return the distinct ``(group_name, variable)`` pairs, across all sources if ``per=()``."""
    return facts.select(*per, "group_name", "variable").distinct()


def assign_column_numbers(
    variables: DataFrame, per: Sequence[str] = PER_SOURCE
) -> DataFrame:
    """Assign each distinct variable a header and a 1-based number, ordered by group and name.

    A variable in several groups gets one column per group. ``is_first`` flags the lowest-numbered
    one, which receives all its values. The windows run over one row per column, not over the facts.
    """
    order_window = Window.partitionBy(*per).orderBy("group_name", "variable")
    variable_window = Window.partitionBy(*per, "variable")
    numbered = variables.withColumn(
        "column_no", F.row_number().over(order_window).cast("long")
    )
    return numbered.withColumns(
        {
            "alias": truncate_alias("variable"),
            "header": column_header("column_no", "variable"),
            "is_first": F.col("column_no") == F.min("column_no").over(variable_window),
        }
    )


def number_catalog(facts: DataFrame, per: Sequence[str] = PER_SOURCE) -> DataFrame:
    """Build the column catalog from the facts lazily."""
    return assign_column_numbers(distinct_variables(facts, per), per)


def discover_catalog(facts: DataFrame, per: Sequence[str] = PER_SOURCE) -> DataFrame:
    """Materialize the column catalog for reuse, without scanning the value column."""
    return localize_if_small(number_catalog(facts, per), MAX_LOCAL_ENTRIES)


def shared_catalog(facts: DataFrame, max_columns: int) -> DataFrame:
    """Build a single catalog for all sources, checking the column limit before sorting."""
    variables = distinct_variables(facts, per=())
    rows = collect_bounded(variables, max_columns, "columns")
    return discover_catalog(
        local_frame(facts.sparkSession, rows, variables.schema), per=()
    )


def join_catalog(
    values: DataFrame,
    catalog: DataFrame,
    per: Sequence[str] = PER_SOURCE,
    how: str = "inner",
) -> DataFrame:
    """Add the ``column_no`` and ``header`` of each variable's first column, regardless of group.

    Variables missing from the catalog are dropped; ``how="left"`` keeps them with nulls instead.
    """
    first_columns = catalog.filter("is_first").select(
        *per, "variable", "column_no", "header"
    )
    return lookup_join(values, first_columns, [*per, "variable"], how)


def ordered_headers(catalog: DataFrame) -> DataFrame:
    """Return each source's ``headers`` in column order."""
    sorted_columns = F.sort_array(F.collect_list(F.struct("column_no", "header")))
    return catalog.groupBy("source").agg(sorted_columns["header"].alias("headers"))


def collect_columns(
    catalog: DataFrame,
    field: str = "header",
    max_columns: int = MAX_ATTRIBUTE_COLUMNS,
    max_total: int = MAX_TOTAL_COLUMNS,
) -> dict[str, list[str]]:
    """Collect one catalog field per source, in column order, to build a wide schema on the driver.

    Fails if any source has more than ``max_columns`` columns or the total exceeds ``max_total``.
    """
    widest = (
        catalog.filter(F.col("column_no") > max_columns)
        .orderBy(F.desc("column_no"))
        .first()
    )
    if widest:
        raise LimitError(
            f"source {widest.source!r} has {widest.column_no:,} attribute columns; "
            f"the limit is {max_columns:,}"
        )
    entries = catalog.select("source", "column_no", field)
    columns: dict[str, list[str]] = {}
    for source, _, value in sorted(
        collect_bounded(entries, max_total, "columns in all sources")
    ):
        columns.setdefault(source, []).append(value)
    return columns


def collect_headers(
    catalog: DataFrame, max_columns: int = MAX_ATTRIBUTE_COLUMNS
) -> list[str]:
    """Collect the headers in column order. The catalog must use a single column numbering."""
    entries = catalog.select("column_no", "header")
    return [
        row.header for row in sorted(collect_bounded(entries, max_columns, "columns"))
    ]
