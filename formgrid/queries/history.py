"""Report history queries: slots, snapshots, versions, and stores updated from the change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formgrid.functions.slots import DEFAULT_SCHEDULE
from formgrid.keys import CELL_KEY, CODE_KEY
from formgrid.operators import changes, history
from formgrid.plans.stores import CellStore, RecordStore, ReportStore
from formgrid.queries.common import (
    LATEST_CHANGES,
    WITH_CHANGES,
    WITH_REPORT,
    current_records_sql,
    local_time_sql,
    report_sql,
    slot_sql,
)
from formgrid.sources.tables import read_table, read_tables
from formgrid.storage.scratch import new_scratch_path, stage

_ROW_AND_VALUE_COLUMNS = ["country", "creation_date", "status", "value"]


def _read_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attribute_changes")


SLOT_ASSIGNMENT_SQL = f"""{WITH_CHANGES}
SELECT source, seq, local_time, slot, following_slot,
       date_diff('second', slot, following_slot) AS gap_seconds, daypart
FROM changes
"""


def slot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's local time, the first slot to include it, and the gap to the next."""
    return changes.assign_slots(
        _read_attribute_changes(spark, data_dir), DEFAULT_SCHEDULE
    )


BUNDLE_MANIFEST_SQL = f"""{WITH_CHANGES}
SELECT slot, daypart, list(DISTINCT file_name ORDER BY file_name) AS files, count(*) AS n_rows
FROM changes
WHERE slot IS NOT NULL
GROUP BY ALL
"""


def bundle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the updated workbooks and the change count for each slot."""
    return stage(
        changes.bundle_contents(
            _read_attribute_changes(spark, data_dir), DEFAULT_SCHEDULE
        ),
        "manifest",
    )


SLOT_SNAPSHOTS_SQL = (
    f"{WITH_CHANGES} SELECT slot, source, code, variable, value FROM snapshots"
)


def slot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of every changed cell at each slot covered by the change log."""
    return stage(
        history.slot_snapshots(
            _read_attribute_changes(spark, data_dir), DEFAULT_SCHEDULE
        ),
        "snapshots",
    )


SLOT_REPORT_DIFF_SQL = f"""{WITH_CHANGES}
SELECT slot, source, code, variable,
       lag(value, 1, '') OVER (PARTITION BY source, code, variable ORDER BY slot) AS old_value,
       value AS new_value,
       CASE WHEN old_value = '' THEN 'filled' WHEN value = '' THEN 'cleared' ELSE 'changed' END
           AS change
FROM snapshots
QUALIFY old_value <> new_value
"""


def slot_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between consecutive slots."""
    return history.slot_differences(
        _read_attribute_changes(spark, data_dir), DEFAULT_SCHEDULE
    )


CELL_HISTORY_SQL = f"""{WITH_CHANGES},
marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY source, code, variable ORDER BY seq
    ) AS opens
    FROM writes
),
versions AS (
    SELECT source, code, variable, version_no, value, min(seq) AS from_seq,
           arg_min(changed_at, seq) AS valid_from, count(*) AS n_changes
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source, code, variable ORDER BY seq)
                    AS version_no
          FROM marked)
    GROUP BY ALL
)
SELECT source, code, variable, version_no, value, from_seq, lead(from_seq) OVER cell AS to_seq,
       valid_from, lead(valid_from) OVER cell AS valid_to, n_changes
FROM versions
WINDOW cell AS (PARTITION BY source, code, variable ORDER BY version_no)
"""


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each cell's value history as SCD Type 2 versions with validity ranges."""
    return stage(
        history.cell_versions(_read_attribute_changes(spark, data_dir)), "history"
    )


LATE_CHANGE_RESTATEMENTS_SQL = f"""{WITH_CHANGES}
SELECT slot, source, code, variable, sent_value, value AS correct_value
FROM snapshots
WHERE sent_value <> value
"""


def late_change_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells in each slot's report that need restating due to late-arriving changes."""
    return history.restatements(
        _read_attribute_changes(spark, data_dir), DEFAULT_SCHEDULE
    )


STATUS_TRANSITIONS_SQL = f"""
WITH log AS (
    SELECT *, {local_time_sql("changed_at")} AS local_time, {slot_sql("local_time")} AS slot
    FROM record_changes
),
versions AS (
    SELECT source, id, slot, (1, seq, if(active = 1, status, NULL)) AS version FROM log
    UNION ALL
    SELECT source, id, TIMESTAMP '-infinity', (0, 0, if(active = 1, status, NULL))
    FROM case_records
),
moves AS (
    SELECT l.slot, source, id, (max(version) FILTER (v.slot < l.slot))[3] AS old_status,
           (max(version) FILTER (v.slot <= l.slot))[3] AS new_status
    FROM (SELECT DISTINCT slot, source, id FROM log) l JOIN versions v USING (source, id)
    GROUP BY l.slot, source, id
)
SELECT slot, source, old_status, new_status, count(*) AS n_records
FROM moves
WHERE old_status IS DISTINCT FROM new_status
GROUP BY ALL
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records whose status changed between consecutive slots."""
    records = read_table(spark, data_dir, "case_records")
    record_log = read_table(spark, data_dir, "record_changes")
    return history.status_transitions(records, record_log, DEFAULT_SCHEDULE)


CELL_STORE_MERGE_SQL = f"""{WITH_REPORT}
SELECT source, code, variable, coalesce(l.value, c.value) AS value,
       CASE WHEN l.seq IS NULL THEN 'extract' WHEN c.seq IS NULL THEN 'inserted' ELSE 'updated' END
           AS origin
FROM cells c FULL JOIN {LATEST_CHANGES} l USING (source, code, variable)
"""


def cell_store_merge(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Load a cell store, upsert the changes in batches, replay one batch, and return the cells."""
    store = CellStore(spark, new_scratch_path(spark, "cells"))
    store.load(read_tables(spark, data_dir))
    batches = changes.split_into_time_batches(
        _read_attribute_changes(spark, data_dir), "arrived_at", n_batches
    )
    for batch in [*batches, batches[0]]:
        store.apply(batch)
    return store.read()


RECORD_UPSERT_SQL = f"""
SELECT source, id, classification_id, code, creation_date, status, identifier, active,
       seq AS last_seq,
       CASE WHEN seq IS NULL THEN 'extract'
            WHEN EXISTS (FROM case_records e WHERE e.source = r.source AND e.id = r.id)
                THEN 'updated'
            ELSE 'inserted' END AS origin
FROM {current_records_sql()} r
"""


def record_upsert(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Load a record store, upsert the changes in batches, replay one batch, and return the rows."""
    store = RecordStore(spark, new_scratch_path(spark, "records"))
    store.load(read_table(spark, data_dir, "case_records"))
    record_log = read_table(spark, data_dir, "record_changes")
    batches = changes.split_into_time_batches(record_log, "changed_at", n_batches)
    for batch in [*batches, batches[0]]:
        store.apply(batch)
    return store.read()


INCREMENTAL_REPORT_REFRESH_SQL = f"""{report_sql(current_records_sql())}
SELECT source, code, header, country, creation_date, status, value FROM placed WHERE value <> ''
"""


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a report store, refresh it twice from the record change log, and return the report."""
    tables = read_tables(spark, data_dir)
    record_log = read_table(spark, data_dir, "record_changes")
    store = ReportStore(spark, new_scratch_path(spark, "report"))
    store.load(tables)
    for _ in range(2):
        store.refresh(tables, record_log)
    return store.read().select(*CODE_KEY, "header", *_ROW_AND_VALUE_COLUMNS)


_AS_OF_CONDITION = "changed_at <= '2022-10-31 12:00'"

REPORT_AS_OF_SQL = f"""{report_sql(current_records_sql(_AS_OF_CONDITION))},
logged AS (
    SELECT source, code, variable, arg_max(coalesce(value, ''), seq) AS value
    FROM attribute_changes
    WHERE variable IS NOT NULL AND {_AS_OF_CONDITION}
    GROUP BY ALL
),
merged AS (
    SELECT source, code, variable, coalesce(l.value, c.value) AS value
    FROM cells c FULL JOIN logged l USING (source, code, variable)
)
SELECT source, code, variable, country, creation_date, status, value
FROM merged JOIN owners USING (source, code)
WHERE value <> ''
"""


def report_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2022, 10, 31, 12)
) -> DataFrame:
    """Rebuild the report's non-blank cells at ``as_of`` (UTC) from the extract and both logs."""
    tables = read_tables(spark, data_dir)
    record_log = read_table(spark, data_dir, "record_changes")
    cells = changes.report_as_of(
        tables, _read_attribute_changes(spark, data_dir), record_log, as_of
    )
    return cells.select(*CELL_KEY, *_ROW_AND_VALUE_COLUMNS)
