"""Data quality audits for reports: misattributed, lost or conflicting values, and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions.sheet import check_cell_text
from formgrid.functions.text import null_to_empty, normalize_text
from formgrid.functions.values import number_loss_reason, parse_number
from formgrid.keys import (
    CELL_KEY,
    CODE_KEY,
    COLUMN_KEY,
    OWNER_ORDER,
    RECORD,
    VARIABLE_KEY,
)
from formgrid.operators.catalog import join_catalog
from formgrid.operators.cells import filled, last_values, latest_per_key
from formgrid.operators.facts import (
    PIECE_KEY,
    complete_records,
    facts_in_pieces,
    join_attributes,
    named_attributes,
    reported_records,
)
from formgrid.operators.sizing import bounded_tasks
from formgrid.operators.skew import lookup_join, with_group_aggregates
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import stage, stage_result


def shared_codes(tables: Tables) -> DataFrame:
    """Find codes shared by multiple records.

    Reports the owning row, the number of rows left blank and the number of cells taken from them.
    """
    duplicates = with_group_aggregates(
        reported_records(tables),
        CODE_KEY,
        ["record_id"],
        n_records=(F.sum, F.lit(1)),
        owner=(F.min, F.struct(*OWNER_ORDER)),
    ).filter(F.col("n_records") > 1)
    duplicates = stage(
        duplicates.withColumn("own", F.struct(*OWNER_ORDER) == F.col("owner")),
        "sharing",
    )

    facts = join_attributes(duplicates, named_attributes(tables.attributes))
    latest_values = latest_per_key(
        facts.withColumn("value", null_to_empty("value")),
        CELL_KEY,
        ["seq", "value", "own"],
    )
    non_owner_cells = filled(latest_values).filter(~F.col("own")).groupBy(*CODE_KEY)
    return (
        duplicates.groupBy(*CODE_KEY, "n_records", "owner")
        .agg((F.count_distinct(*OWNER_ORDER) - 1).alias("n_blank_rows"))
        .select(*CODE_KEY, "n_records", "owner.*", "n_blank_rows")
        .join(
            non_owner_cells.agg(F.count("*").alias("n_foreign_cells")), CODE_KEY, "left"
        )
        .fillna({"n_foreign_cells": 0})
    )


def overwritten_values(tables: Tables) -> DataFrame:
    """Find cells with conflicting values, reporting the final value and the last one overwritten.

    Values are deduplicated first, and the expensive distinct counts run only on cells that have a
    conflict.
    """
    with bounded_tasks(*tables.by_name().values()):
        return stage_result(
            tables.spark,
            lambda: _summarize_conflicts(_candidate_conflicts(tables)),
            "overwritten",
        )


def _candidate_conflicts(tables: Tables) -> DataFrame:
    """Deduplicate facts and drop cells that a partition-local check shows to have a single value."""
    records = stage(complete_records(tables).select(*RECORD, "code"), "records")
    facts = facts_in_pieces(records, named_attributes(tables.attributes))
    writes = facts.groupBy(
        *PIECE_KEY, "variable", null_to_empty("value").alias("value"), "group_name"
    )
    writes = writes.agg(F.max("seq").alias("seq"), F.count("*").alias("n"))
    has_multiple_writes = (
        F.count("*").over(Window.partitionBy(*PIECE_KEY, "variable")) > 1
    )
    candidates = writes.withColumn(
        "is_open", has_multiple_writes | ~F.col("is_whole")
    ).filter("is_open")
    return stage(candidates.drop("piece", "is_whole", "is_open"), "writes")


def _summarize_conflicts(writes: DataFrame) -> DataFrame:
    cells = last_values(
        writes, CELL_KEY, (F.min("value") != F.max("value")).alias("contested")
    )
    conflicts = cells.filter("contested").select(
        *CELL_KEY, F.col("value").alias("winner")
    )
    last_overwritten = F.max(
        F.when(F.col("value") != F.col("winner"), F.struct("seq", "value"))
    )
    return (
        lookup_join(writes, stage(conflicts, "contested"), CELL_KEY)
        .groupBy(*CELL_KEY, "winner")
        .agg(
            last_overwritten["value"].alias("hidden_value"),
            F.count_distinct("value").alias("n_values"),
            F.sum("n").alias("n_facts"),
            F.count_distinct("group_name").alias("n_groups"),
            F.count_distinct("record_id").alias("n_records"),
        )
        .withColumnRenamed("winner", "value")
    )


def header_collisions(catalog: DataFrame) -> DataFrame:
    """Find columns that duplicate or resemble an earlier one, with the first match per ``kind``."""

    def min_column_no(key: Column, condition: Column) -> Column:
        return F.min(F.when(condition, F.col("column_no"))).over(
            Window.partitionBy("source", key)
        )

    def min_other_variable_column_no(key: Column) -> Column:
        first_variable = F.min_by("variable", "column_no").over(
            Window.partitionBy("source", key)
        )
        differs = F.col("variable") != first_variable
        return F.when(differs, min_column_no(key, F.lit(True))).otherwise(
            min_column_no(key, differs)
        )

    collision_checks = {
        "same_variable": min_column_no(F.col("variable"), F.lit(True)),
        "same_alias": min_other_variable_column_no(F.col("alias")),
        "same_folded": min_other_variable_column_no(normalize_text("variable")),
    }
    id_columns = ["source", "column_no", "group_name", "variable", "header"]
    return (
        catalog.withColumns(collision_checks)
        .unpivot(id_columns, list(collision_checks), "kind", "first_column_no")
        .filter(F.col("first_column_no") < F.col("column_no"))
    )


def catalog_drift(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Compare two catalogs' headers, labelling each column as same, renumbered, added or removed."""
    old_headers = old_catalog.select(*COLUMN_KEY, F.col("header").alias("old_header"))
    new_headers = new_catalog.select(*COLUMN_KEY, F.col("header").alias("new_header"))
    change = (
        F.when(F.isnull("old_header"), "added")
        .when(F.isnull("new_header"), "removed")
        .when(F.col("old_header") == F.col("new_header"), "same")
        .otherwise("renumbered")
    )
    return old_headers.join(new_headers, COLUMN_KEY, "full").withColumn(
        "change", change
    )


def variable_coverage(
    facts: DataFrame, catalog: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Return each variable's header and code count per source, including sources that lack it."""
    with bounded_tasks(facts):
        code_counts = facts.groupBy(*VARIABLE_KEY).agg(
            F.count_distinct("code").alias("n_codes")
        )
        code_counts = stage(code_counts, "coverage")
    exploded_sources = F.explode(F.lit(list(sources)).cast("array<string>"))
    return (
        catalog.filter("is_first")
        .groupBy("variable")
        .agg(F.count("*").alias("n_sources"))
        .withColumn("source", exploded_sources)
        .join(join_catalog(code_counts, catalog), VARIABLE_KEY, "left")
        .fillna({"n_codes": 0})
        .select("variable", "source", "header", "n_codes", "n_sources")
    )


def lossy_numbers(cells: DataFrame) -> DataFrame:
    """Find numeric cells that would lose information in a spreadsheet, with the ``reason``."""
    return cells.withColumn("reason", number_loss_reason("value")).filter(
        F.isnotnull("reason")
    )


def locale_dependent_numbers(cells: DataFrame) -> DataFrame:
    """Find cells that parse differently with a decimal point than with a decimal comma."""
    parsed_columns = {
        "point_number": parse_number("value"),
        "comma_number": parse_number("value", decimal_comma=True),
    }
    with_separator = cells.filter(
        F.col("value").contains(".") | F.col("value").contains(",")
    )
    return with_separator.withColumns(parsed_columns).filter(
        ~F.equal_null(*parsed_columns)
    )


def sheet_violations(cells: DataFrame) -> DataFrame:
    """Return one row per cell and ``problem`` that stops a sheet from storing the text unchanged."""
    problem = F.explode_outer(check_cell_text("value")).alias("problem")
    checked = cells.select(
        *CELL_KEY, problem, F.length("value").cast("long").alias("n_chars")
    )
    return checked.filter(F.isnotnull("problem"))
