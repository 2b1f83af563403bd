"""Change data capture (CDC) by diffing consecutive full extracts, for databases without a log.

Each change log is a directory that the streaming jobs can use as input. A capture atomically adds
one subdirectory, named with its batch number, capture timestamp and a checksum of its changes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions.slots import to_naive_utc, timestamp_ntz_literal
from formgrid.keys import CELL_KEY
from formgrid.operators.changes import RECORD_KEY
from formgrid.operators.differences import changed_cells, changed_records
from formgrid.operators.sizing import bounded_tasks
from formgrid.operators.skew import number_rows
from formgrid.session import run_concurrently
from formgrid.sources.tables import SCHEMAS, read_tables
from formgrid.storage import files
from formgrid.storage.scratch import stage, stage_result

_PREFIX = "capture_"


def capture_changes(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    logs_dir: str,
    captured_at: datetime,
) -> DataFrame:
    """Diff two extracts, append the changes to both logs under ``logs_dir``, and return them.

    Each change gets a unique ``seq``, greater than any already in its log, and ``captured_at`` as
    its timestamp. Captures are idempotent: a rerun appends nothing, or only what is missing after
    a crash. Concurrent writers are not supported.
    """
    old = read_tables(spark, old_dir)
    new = read_tables(spark, new_dir)
    with bounded_tasks(*old.by_name().values(), *new.by_name().values()):
        records, cells = run_concurrently(
            spark,
            lambda: stage(changed_records(old.records, new.records), "records"),
            lambda: stage_result(spark, lambda: changed_cells(old, new), "cells"),
        )
    cell_updates = cells.drop("old_value").withColumnRenamed("new_value", "value")
    with bounded_tasks(records, cells):
        run_concurrently(
            spark,
            lambda: _append_to_log(
                records,
                RECORD_KEY,
                logs_dir,
                "record_changes",
                to_naive_utc(captured_at),
            ),
            lambda: _append_to_log(
                cell_updates,
                CELL_KEY,
                logs_dir,
                "attribute_changes",
                to_naive_utc(captured_at),
            ),
        )
    record_changes = records.select(
        "source", F.lit("record").alias("kind"), F.col("id").alias("record_id"), "code"
    )
    cell_changes = cells.drop("group_name").withColumn("kind", F.lit("cell"))
    return record_changes.unionByName(cell_changes, allowMissingColumns=True)


def read_log(spark: SparkSession, logs_dir: str, name: str) -> DataFrame:
    """Read the full ``record_changes`` or ``attribute_changes`` log under ``logs_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{logs_dir}/{name}", recursiveFileLookup=True
    )


def _append_to_log(
    changes: DataFrame, keys: list[str], logs_dir: str, name: str, captured_at: datetime
) -> None:
    spark = changes.sparkSession
    log_path = f"{logs_dir}/{name}"
    files.make_folder(spark, log_path)
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    hash_sum = changes.agg(F.sum(row_hash)).first()[0]
    if hash_sum is None:
        return
    checksum = f"{int(hash_sum) % 2**64:016x}"
    capture_id = f"{captured_at:%Y%m%dT%H%M%S%f}_{checksum}"
    captures = [
        capture
        for capture in files.list_names(spark, log_path)
        if capture.startswith(_PREFIX)
    ]
    # Treat consecutive captures with identical changes as a retry, regardless of timestamp.
    is_retry = bool(captures) and captures[-1].endswith(checksum)
    if is_retry or any(capture.endswith(capture_id) for capture in captures):
        return

    log = read_log(spark, logs_dir, name)
    last_seq = log.agg(F.max("seq")).first()[0] or 0
    timestamps = dict.fromkeys(
        ["changed_at", "arrived_at"], timestamp_ntz_literal(captured_at)
    )
    numbered = number_rows(changes, [], keys, "seq")
    rows = numbered.withColumns({"seq": F.col("seq") + last_seq, **timestamps}).select(
        *log.columns
    )
    files.publish_table(
        rows, f"{log_path}/{_PREFIX}{len(captures) + 1:08d}_{capture_id}"
    )
