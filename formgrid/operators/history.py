"""Reconstruct cell and record history from the change logs."""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.functions.slots import Schedule
from formgrid.functions.text import null_to_empty
from formgrid.keys import CELL_KEY
from formgrid.operators.changes import RECORD_KEY, timestamped_changes, slotted_changes
from formgrid.operators.facts import is_active
from formgrid.operators.skew import find_hot_keys, is_hot, estimate_partition_count
from formgrid.session import get_shuffle_partitions

_BYTES_PER_TIMELINE_TASK = 4 << 20

_SPAN_KEY = [*CELL_KEY, "span"]


def slot_snapshots(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each cell's value at every slot from its first change to the end of the log."""
    slotted = slotted_changes(changes, schedule)
    states = _states_by_slot(
        slotted.withColumn("write", F.struct("seq", "value")), {"write": "value"}
    )
    return _forward_fill_slots(states, slotted, schedule).select(
        "slot", *CELL_KEY, "value"
    )


def slot_differences(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the cells that were filled, cleared or changed since the previous slot."""
    writes = slotted_changes(changes, schedule).withColumn(
        "write", F.struct("seq", "value")
    )
    prev_value = F.lag("new_value", 1, "").over(
        Window.partitionBy(*CELL_KEY).orderBy("slot_no")
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old == "", "filled").when(new == "", "cleared").otherwise("changed")
    )
    return (
        _states_by_slot(writes, {"write": "new_value"})
        .withColumn("old_value", prev_value)
        .filter(old != new)
        .withColumn("slot", schedule.slot_time("slot_no"))
        .select("slot", *CELL_KEY, old, new, change_type.alias("change"))
    )


def restatements(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Find the slots and cells that were reported incorrectly because of late-arriving changes.

    Each change produces two events for its cell: one at event time and one at arrival time.
    """
    slotted = slotted_changes(changes, schedule)
    arrival_slot = schedule.slot_number(schedule.local_time("arrived_at"))
    write = F.struct("seq", "value")
    events = (
        slotted.withColumnRenamed("slot_no", "true_from")
        .withColumn("known_from", F.greatest("true_from", arrival_slot))
        .withColumn(
            "slot_no", F.explode(F.array_distinct(F.array("true_from", "known_from")))
        )
        .withColumn("true", write)
        .withColumn("known", F.when(F.col("slot_no") == F.col("known_from"), write))
    )
    states = _states_by_slot(events, {"known": "sent_value", "true": "correct_value"})
    mismatches = _forward_fill_slots(
        states.filter("sent_value != correct_value"), slotted, schedule
    )
    return mismatches.select("slot", *CELL_KEY, "sent_value", "correct_value")


def status_transitions(
    records: DataFrame, changes: DataFrame, schedule: Schedule
) -> DataFrame:
    """Count record status transitions since the previous slot, per slot and source.

    A null status means the record is unknown, is inactive or has no status.
    """
    status = F.when(is_active(), F.col("status"))
    slot_no = schedule.slot_number(schedule.local_time("changed_at")).alias("slot_no")
    window = Window.partitionBy(*RECORD_KEY).orderBy("slot_no")
    initial_state = F.struct(
        F.lit(None).cast("long").alias("seq"), status.alias("status")
    )
    states = (
        changes.groupBy(*RECORD_KEY, slot_no)
        .agg(F.max(F.struct("seq", status.alias("status"))).alias("state"))
        .join(
            records.select(*RECORD_KEY, initial_state.alias("extracted")),
            RECORD_KEY,
            "left",
        )
        .withColumn("state", F.max("state").over(window))
        .withColumn(
            "old_status", F.coalesce(F.lag("state").over(window), "extracted")["status"]
        )
        .withColumns(
            {"new_status": F.col("state.status"), "slot": schedule.slot_time("slot_no")}
        )
    )
    transitions = states.filter(~F.equal_null("old_status", "new_status"))
    grouped = transitions.groupBy("slot", "source", "old_status", "new_status")
    return grouped.agg(F.count("*").alias("n_records"))


def _states_by_slot(events: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Return each cell's latest values at every slot with events; ``until`` is the next such slot.

    ``aliases`` maps ``(seq, value)`` struct columns to output names. Events are pre-aggregated by
    slot, so even a hot cell's window has at most one row per slot.
    """
    window = Window.partitionBy(*CELL_KEY).orderBy("slot_no")
    slots = events.groupBy(*CELL_KEY, "slot_no").agg(
        *(F.max(name).alias(name) for name in aliases)
    )
    # These rows are exploded downstream, so prevent AQE from coalescing the small partitions.
    slots = slots.repartition(
        estimate_partition_count(events, _BYTES_PER_TIMELINE_TASK), *CELL_KEY
    )
    values = (
        null_to_empty(F.max(name).over(window)["value"]).alias(alias)
        for name, alias in aliases.items()
    )
    return slots.select(
        *CELL_KEY, "slot_no", F.lead("slot_no").over(window).alias("until"), *values
    )


def _forward_fill_slots(
    states: DataFrame, slotted: DataFrame, schedule: Schedule
) -> DataFrame:
    """Forward-fill each state over the slots where it is valid, up to the latest change's slot."""
    last_slot = F.lit(slotted.agg(F.max("slot_no")).first()[0]).cast("long")
    valid_slots = F.sequence("slot_no", F.least(F.col("until") - 1, last_slot))
    exploded = states.filter(F.col("slot_no") <= last_slot).withColumn(
        "slot_no", F.explode(valid_slots)
    )
    return exploded.withColumn("slot", schedule.slot_time("slot_no"))


def cell_versions(changes: DataFrame, n_spans: int | None = None) -> DataFrame:
    """Build each cell's SCD Type 2 history: one version per run of equal values in log order.

    Most cells need a single window. A hot cell's changes would not fit in one task, so they are
    split into ``n_spans`` seq ranges, and only the runs at range boundaries are merged.
    """
    timestamped = timestamped_changes(changes)
    hot_keys = find_hot_keys(timestamped, CELL_KEY)
    non_hot = timestamped.filter(~is_hot(CELL_KEY, hot_keys)).withColumn(
        "span", F.lit(0)
    )
    versions = _runs_within_spans(non_hot).withColumn(
        "version_no", F.col("run_no").cast("long")
    )
    if hot_keys:
        n_spans = n_spans or 4 * get_shuffle_partitions(changes.sparkSession)
        hot_versions = _merge_runs_across_spans(
            _runs_within_spans(
                _with_spans(timestamped.filter(is_hot(CELL_KEY, hot_keys)), n_spans)
            )
        )
        versions = hot_versions.unionByName(versions.select(*hot_versions.columns))
    range_cols = {
        "from_seq": F.col("start.seq"),
        "to_seq": F.col("next_start.seq"),
        "valid_from": F.col("start.changed_at"),
        "valid_to": F.col("next_start.changed_at"),
    }
    return versions.withColumns(range_cols).select(
        *CELL_KEY, "version_no", "value", *range_cols, "n_changes"
    )


def _with_spans(changes: DataFrame, n_spans: int) -> DataFrame:
    """Add ``span``, a bucket index that splits ``seq`` into ranges with similar row counts."""
    discretizer = QuantileDiscretizer(
        inputCol="seq",
        outputCol="span",
        numBuckets=n_spans,
        relativeError=0.25 / n_spans,
    )
    # A non-nullable span lets both consumers of the runs reuse the same shuffles.
    return discretizer.fit(changes).transform(changes).fillna({"span": 0.0})


def _runs_within_spans(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and number the runs of equal values per cell and span as ``run_no``."""
    window = Window.partitionBy(*_SPAN_KEY).orderBy("seq")
    run_starts = (
        changes.select(*_SPAN_KEY, "seq", "value", "changed_at")
        .distinct()
        .withColumn("place", F.row_number().over(window))
        .withColumn("before", F.lag("value").over(window))
        .withColumn("beyond", F.count("*").over(Window.partitionBy(*_SPAN_KEY)) + 1)
        .filter(~F.equal_null("value", "before"))
        .withColumn("start", F.struct("seq", "changed_at"))
    )
    run_end = F.coalesce(F.lead("place").over(window), "beyond")
    return run_starts.select(
        *_SPAN_KEY,
        "value",
        "start",
        F.lead("start").over(window).alias("next_start"),
        F.row_number().over(window).alias("run_no"),
        (run_end - F.col("place")).alias("n_changes"),
    )


def _merge_runs_across_spans(runs: DataFrame) -> DataFrame:
    """Merge runs that cross span boundaries and assign every run a ``version_no``."""
    is_boundary = (F.col("run_no") == 1) | F.isnull("next_start")
    window = Window.partitionBy(*CELL_KEY).orderBy("span", "run_no")
    is_changed = ~F.equal_null("value", F.lag("value").over(window))
    increment = F.when(F.col("run_no") == 1, is_changed.cast("int")).otherwise(
        F.col("run_no") - 1
    )
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumn("step", increment)
        .withColumn(
            "next_start", F.coalesce("next_start", F.lead("start").over(window))
        )
        .withColumn("version_no", F.sum("step").over(window))
    )
    merged = boundary_runs.groupBy(*CELL_KEY, "version_no", "value").agg(
        F.min("start").alias("start"),
        F.max_by("next_start", "start").alias("next_start"),
        F.sum("n_changes").alias("n_changes"),
    )
    first_runs = boundary_runs.filter(F.col("run_no") == 1).select(
        *_SPAN_KEY, "version_no"
    )
    interior_runs = runs.filter(~is_boundary).join(first_runs, _SPAN_KEY)
    interior_runs = interior_runs.withColumn(
        "version_no", F.col("version_no") + F.col("run_no") - 1
    )
    return merged.unionByName(interior_runs.select(*merged.columns))
