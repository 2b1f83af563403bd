"""Detect changes between two extracts of the same databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions.text import null_to_empty
from formgrid.keys import CELL_KEY, RECORD
from formgrid.operators.bounded import union_all
from formgrid.operators.changes import RECORD_KEY, RECORD_STATE
from formgrid.operators.facts import (
    PIECE_KEY,
    complete_records,
    facts_in_pieces,
    named_attributes,
)
from formgrid.sources.tables import Tables
from formgrid.storage.scratch import stage


def changed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return inserted and updated records, plus removed records as soft deletes (``active=0``)."""
    pairs = _pair_old_and_new_states(old, new, RECORD_KEY, RECORD_STATE)
    state = F.coalesce("new", F.col("old").withField("active", F.lit(0))).alias("state")
    changed = pairs.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed.select(*RECORD_KEY, state).select(*RECORD_KEY, "state.*")


def changed_cells(old: Tables, new: Tables) -> DataFrame:
    """Return cells whose ``old_value`` and ``new_value`` differ, treating missing cells as empty.

    ``group_name`` comes from the cell's latest write. A record's rows from both extracts are
    co-located, so each task can drop unchanged cells for codes it contains in full.
    """
    latest_aggs = [F.max(side).alias(side) for side in ("old", "new")]
    is_changed = null_to_empty("old.value") != null_to_empty("new.value")
    pieces = (
        _union_old_and_new_writes(old, new)
        .groupBy(*PIECE_KEY, "variable")
        .agg(*latest_aggs)
    )
    cells = (
        pieces.filter(is_changed | ~F.col("is_whole"))
        .groupBy(*CELL_KEY)
        .agg(*latest_aggs)
    )
    return cells.filter(is_changed).select(
        *CELL_KEY,
        F.coalesce("new.group_name", "old.group_name").alias("group_name"),
        *(
            null_to_empty(f"{side}.value").alias(f"{side}_value")
            for side in ("old", "new")
        ),
    )


def _union_old_and_new_writes(old: Tables, new: Tables) -> DataFrame:
    """Union both extracts' facts, partitioned by piece, as ``old`` or ``new`` write structs."""
    extracts = {False: old, True: new}
    is_new = F.col("is_new")
    records = union_all(
        complete_records(tables).select(*RECORD, "code", F.lit(side).alias("is_new"))
        for side, tables in extracts.items()
    )
    attributes = union_all(
        named_attributes(tables.attributes).withColumn("is_new", F.lit(side))
        for side, tables in extracts.items()
    )
    presence_flags = F.bool_or(~is_new).alias("in_old"), F.bool_or(is_new).alias(
        "in_new"
    )
    flagged_records = stage(
        records.groupBy(*RECORD, "code").agg(*presence_flags), "holders"
    )
    in_same_extract = F.when(is_new, F.col("in_new")).otherwise(F.col("in_old"))
    write = F.struct("seq", null_to_empty("value").alias("value"), "group_name")
    facts = facts_in_pieces(flagged_records, attributes).filter(in_same_extract)
    return facts.withColumns(
        {"old": F.when(~is_new, write), "new": F.when(is_new, write)}
    )


def _pair_old_and_new_states(
    old: DataFrame, new: DataFrame, keys: list[str], state_cols: list[str]
) -> DataFrame:
    """Return each key's maximum old and new state, reducing hot keys before the shuffle."""
    old_states = old.select(*keys, F.struct(*state_cols).alias("old"))
    new_states = new.select(*keys, F.struct(*state_cols).alias("new"))
    combined = old_states.unionByName(new_states, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
