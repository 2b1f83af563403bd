"""Pivot and unpivot between long and wide formats, with columns discovered from the data.

``groupBy().pivot()`` tests every input row against every column. This module instead collects a
row's non-empty cells into a sparse array, shuffles only that array, and fills in blanks last.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.functions.text import FIXED_HEADERS, format_timestamp
from formgrid.keys import CODE_KEY, ROW_KEY, VARIABLE_KEY
from formgrid.operators.bounded import localize_if_small
from formgrid.operators.catalog import (
    MAX_ATTRIBUTE_COLUMNS,
    MAX_TABLE_COLUMNS,
    collect_headers,
    discover_catalog,
    ordered_headers,
    join_catalog,
    shared_catalog,
)
from formgrid.operators.cells import filled, last_values
from formgrid.operators.inventory import Inventory
from formgrid.operators.layout import distinct_rows, mark_owners
from formgrid.operators.skew import lookup_join
from formgrid.sources.tables import MAX_SOURCES, Tables
from formgrid.storage.scratch import new_scratch_path

# Parquet schemas pass through the Hadoop config, which would expand a header like ``${env.HOME}``.
# Expansion stops at the first unset variable, so one is added to the leading columns' metadata.
_NO_EXPANSION = {"expansion": "${formgrid.none}"}


@dataclass(frozen=True)
class Report:
    """Reports for any number of sources, held in a common schema."""

    catalog: DataFrame
    """One row per attribute column."""
    layout: DataFrame
    """One row per report row, with ``is_owner``."""
    cells: DataFrame
    """One row per non-empty cell: ``source``, ``code``, ``column_no``, ``header`` and ``value``."""

    def sparse_rows(self) -> DataFrame:
        """Return the layout with each row's ``entries``. Non-owner rows bypass the join."""
        owners = self.layout.filter("is_owner").join(
            collect_entries(self.cells, CODE_KEY), CODE_KEY, "left"
        )
        non_owners = self.layout.filter(~F.col("is_owner"))
        rows = owners.unionByName(non_owners, allowMissingColumns=True).drop("is_owner")
        return rows.withColumn("entries", F.coalesce("entries", F.array()))

    def dense_rows(self) -> DataFrame:
        """Return each report row with its source's ``headers`` and a parallel ``cells`` array."""
        rows = lookup_join(
            self.sparse_rows(), ordered_headers(self.catalog), ["source"]
        )
        return rows.select(
            *ROW_KEY, "headers", densify(F.size("headers")).alias("cells")
        )

    def attribute_maps(self) -> DataFrame:
        """Return each report row with ``attributes``, a map from every header to its value."""
        attributes = F.map_from_arrays("headers", "cells").alias("attributes")
        return self.dense_rows().select(*ROW_KEY, attributes)

    def dense_grid(self) -> DataFrame:
        """Return one row per report row and column, including blank cells."""
        # The arrays are never empty, but a non-outer explode would build each twice to check that.
        cells = self.dense_rows().select(
            "*", F.posexplode_outer("cells").alias("place", "value")
        )
        column_no = (F.col("place") + 1).cast("long").alias("column_no")
        return cells.select(
            *ROW_KEY, column_no, F.get("headers", "place").alias("header"), "value"
        )


def build_report(tables: Tables) -> Report:
    """Discover columns eagerly and build rows and cells lazily. Only the cells read values."""
    inventory = Inventory.take(tables, new_scratch_path(tables.spark, "inventory"))
    catalog = discover_catalog(inventory.variables())
    cells = last_values(inventory.report_facts())
    return assemble_report(catalog, inventory.reported_records(), cells)


def assemble_report(catalog: DataFrame, records: DataFrame, cells: DataFrame) -> Report:
    """Build a report from its column catalog, underlying records and resolved cells."""
    layout = mark_owners(distinct_rows(records))
    return Report(catalog, layout, join_catalog(filled(cells), catalog))


def wide_report(tables: Tables, source: str) -> DataFrame:
    """Return one source's report in wide format: the fixed columns, then one column per header."""
    report = build_report(tables.of_sources([source]))
    rows = report.sparse_rows().withColumn(
        "creation_date", format_timestamp("creation_date")
    )
    return pivot_entries(
        rows, FIXED_HEADERS, collect_headers(report.catalog, MAX_TABLE_COLUMNS)
    )


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    value: str,
    order: str,
    max_columns: int = MAX_ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Pivot an entity-attribute-value table to one row per key and one string column per attribute.

    Keeps the value with the greatest ``order``. Rows with a null key or attribute are ignored.
    """
    key_names = {f"_key{idx}": key for idx, key in enumerate(keys)}
    values = df.filter(~any_null([*keys, attribute])).select(
        *(F.col(key).alias(name) for name, key in key_names.items()),
        F.lit("").alias("group_name"),
        F.col(attribute).cast("string").alias("variable"),
        F.col(value).cast("string").alias("value"),
        F.col(order).alias("seq"),
    )
    catalog = shared_catalog(values, max_columns)
    headers = collect_headers(catalog, max_columns)
    cells = join_catalog(last_values(values, [*key_names, "variable"]), catalog, per=())
    return pivot_entries(collect_entries(cells, list(key_names)), key_names, headers)


def collect_entries(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's ``(column_no, value)`` pairs into an ``entries`` array in column order.

    Cells are already deduplicated to one per column, so group size is bounded by the column count.
    """
    entries = F.sort_array(F.collect_list(F.struct("column_no", "value")))
    return cells.groupBy(*keys).agg(entries.alias("entries"))


def renumber_entries(
    df: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Remap the column numbers in ``entries`` from one catalog to another, matching by variable."""
    old_columns = old_catalog.select(*VARIABLE_KEY, F.col("column_no").alias("old_no"))
    pairs = F.sort_array(F.collect_list(F.struct("old_no", "column_no")))
    mapping = join_catalog(old_columns, new_catalog, how="left").groupBy("source")
    mapping = localize_if_small(
        mapping.agg(pairs["column_no"].alias("new_numbers")), MAX_SOURCES
    )

    def remap_entry(entry: Column) -> Column:
        idx = (entry["column_no"] - 1).cast("int")
        return entry.withField("column_no", F.get("new_numbers", idx))

    entries = F.sort_array(F.transform("entries", remap_entry))
    return (
        lookup_join(df, mapping, ["source"])
        .withColumn("entries", entries)
        .drop("new_numbers")
    )


def densify(width: Column, fill_value: str | float | None = "") -> Column:
    """Expand sparse ``entries`` to a dense array padded with ``fill_value``, in linear time."""
    col_nos = F.col("entries.column_no")

    def fill_gap(start: Column, end: Column) -> Column:
        gap = end - F.coalesce(start, F.lit(0))
        return F.array_repeat(F.lit(fill_value), gap.cast("int"))

    def pad_entry(entry: Column, idx: Column) -> Column:
        padding = fill_gap(
            F.get("entries", idx - 1)["column_no"], entry["column_no"] - 1
        )
        return F.concat(padding, F.array(entry["value"]))

    return F.concat(
        F.flatten(F.transform("entries", pad_entry)),
        fill_gap(F.array_max(col_nos), width),
    )


def pivot_entries(
    df: DataFrame,
    key_names: Mapping[str, str],
    headers: Sequence[str],
    fill_value: str | None = "",
    types: Sequence[str] | None = None,
) -> DataFrame:
    """Expand ``entries`` to one column per header, after the key columns renamed by ``key_names``.

    Value columns are strings unless ``types`` is given. Headers can contain arbitrary text, so
    they are applied as column names last and are never parsed.
    """
    cells = densify(F.lit(len(headers)), fill_value).alias("_cells")
    dtypes = types or ["string"] * len(headers)
    exprs = [f"CAST(_cells[{idx}] AS {dtype})" for idx, dtype in enumerate(dtypes)]
    metadata = _NO_EXPANSION if any("${" in header for header in headers) else None
    key_cols = (F.col(name).alias(name, metadata=metadata) for name in key_names)
    return (
        df.select(*key_cols, cells)
        .selectExpr(*key_names, *exprs)
        .toDF(*key_names.values(), *headers)
    )


def pack(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename the leading columns to ``keys`` and pack the rest into a ``cells`` array."""
    value_cols = [f"_{idx}" for idx in range(len(wide.columns) - len(keys))]
    cells = f"CAST(array({', '.join(value_cols)}) AS array<string>) AS cells"
    return wide.toDF(*keys, *value_cols).selectExpr(*keys, cells)


def unpivot(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename the leading columns to ``keys`` and unpivot the rest into ``header`` and ``value``."""
    headers = F.from_json(F.lit(json.dumps(wide.columns[len(keys) :])), "array<string>")
    cells = pack(wide, keys).select(
        *keys, F.posexplode("cells").alias("_place", "value")
    )
    return cells.select(*keys, F.get(headers, "_place").alias("header"), "value")
