"""Apply change logs to records and cells, and split them into batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions.conditions import any_null
from formgrid.functions.slots import (
    Schedule,
    daypart,
    to_naive_utc,
    seconds_between,
    timestamp_ntz_literal,
)
from formgrid.functions.text import null_to_empty, report_file_name
from formgrid.keys import CELL_KEY, CHANGE_KEY, CODE_KEY, OWNER_ORDER
from formgrid.operators.cells import filled, latest_per_key
from formgrid.operators.facts import report_facts, reported_records
from formgrid.operators.layout import owner_rows
from formgrid.sources.tables import Tables

RECORD_KEY = ["source", "id"]
RECORD_STATE = [
    "classification_id",
    "code",
    "creation_date",
    "status",
    "identifier",
    "active",
]


def cell_changes(changes: DataFrame) -> DataFrame:
    """Keep attribute changes with a complete cell key, replacing null values with empty strings."""
    return changes.filter(~any_null(CELL_KEY)).withColumn(
        "value", null_to_empty("value")
    )


def timestamped_changes(changes: DataFrame) -> DataFrame:
    """Return the :func:`cell_changes` with a non-null ``changed_at``."""
    return cell_changes(changes).filter(F.isnotnull("changed_at"))


def slotted_changes(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Return timestamped changes with ``slot_no``, the first slot that includes each change."""
    localized = timestamped_changes(changes).withColumn(
        "local_time", schedule.local_time("changed_at")
    )
    return localized.withColumn("slot_no", schedule.slot_number("local_time"))


def extracted_versions(records: DataFrame) -> DataFrame:
    """Project extracted records to the input schema of :func:`merge_records`."""
    last_seq = F.lit(None).cast("long").alias("last_seq")
    return records.select(
        *RECORD_KEY, *RECORD_STATE, last_seq, F.lit(True).alias("extracted")
    )


def changed_versions(changes: DataFrame) -> DataFrame:
    """Project record changes to the input schema of :func:`merge_records`."""
    last_seq = F.col("seq").alias("last_seq")
    return changes.select(
        *RECORD_KEY, *RECORD_STATE, last_seq, F.lit(False).alias("extracted")
    )


def merge_records(versions: DataFrame) -> DataFrame:
    """Return each record's latest version by seq. Changes take precedence over the extract."""
    extracted = F.bool_or("extracted").alias("extracted")
    merged = latest_per_key(
        versions, RECORD_KEY, ["last_seq", *RECORD_STATE], extracted
    )
    return merged.select(*RECORD_KEY, *RECORD_STATE, "last_seq", "extracted")


def current_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the records with the changes upserted."""
    return merge_records(
        extracted_versions(records).unionByName(changed_versions(changes))
    )


def report_as_of(
    tables: Tables,
    attribute_changes: DataFrame,
    record_changes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return a point-in-time snapshot of the non-empty cells and their report row fields.

    Applies both change logs to the extract, up to and including ``as_of``.
    """
    within_cutoff = F.col("changed_at") <= timestamp_ntz_literal(to_naive_utc(as_of))
    tables = tables.with_records(
        current_records(tables.records, record_changes.filter(within_cutoff))
    )
    extracted = report_facts(tables).withColumn("value", null_to_empty("value"))
    updates = cell_changes(attribute_changes.filter(within_cutoff))
    values = extracted.select(
        *CELL_KEY, F.lit(False).alias("logged"), "seq", "value"
    ).unionByName(
        updates.select(*CELL_KEY, F.lit(True).alias("logged"), "seq", "value")
    )
    cells = filled(latest_per_key(values, CELL_KEY, ["logged", "seq", "value"]))
    owners = owner_rows(reported_records(tables))
    return cells.join(owners, CODE_KEY).select(*CELL_KEY, *OWNER_ORDER, "value")


def assign_slots(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """Return each change's local time, first reporting slot, next slot and gap between the two."""
    slot_no = F.col("slot_no")
    return (
        changes.select(*CHANGE_KEY, "changed_at")
        .distinct()
        .select(*CHANGE_KEY, schedule.local_time("changed_at").alias("local_time"))
        .withColumn("slot_no", schedule.slot_number("local_time"))
        .withColumn("slot", schedule.slot_time(slot_no))
        .withColumn("following_slot", schedule.slot_time(slot_no + 1))
        .withColumn("gap_seconds", seconds_between("slot", "following_slot"))
        .withColumn("daypart", daypart("slot"))
        .drop("slot_no")
    )


def bundle_contents(changes: DataFrame, schedule: Schedule) -> DataFrame:
    """List the updated workbooks and count the changes for each slot."""
    slotted = assign_slots(changes.filter(F.isnotnull("changed_at")), schedule)
    source_counts = slotted.groupBy("slot", "source").count()
    return source_counts.groupBy("slot", daypart("slot").alias("daypart")).agg(
        F.sort_array(F.collect_list(report_file_name("source", "slot"))).alias("files"),
        F.sum("count").alias("n_rows"),
    )


def split_into_time_batches(
    log: DataFrame, time_column: str, n_batches: int
) -> list[DataFrame]:
    """Split a log into consecutive time ranges with roughly equal row counts.

    ``time_column`` must not contain nulls.
    """
    epoch_seconds = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), time_column
    )
    probabilities = [k / n_batches for k in range(1, n_batches)]
    bounds = log.select(epoch_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    batch_id = sum(((epoch_seconds > bound).cast("int") for bound in bounds), F.lit(0))
    return [log.filter(batch_id == k) for k in range(n_batches)]
