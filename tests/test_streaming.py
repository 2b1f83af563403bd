from __future__ import annotations

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace
from unittest import mock

import pytest
from formgrid.operators.changes import split_into_time_batches
from formgrid.session import overriding
from formgrid.sources.tables import Tables
from formgrid.streaming.cells import WideReports
from formgrid.streaming.changes import ChangeIngest, ChangeRouter
from formgrid.streaming.job import StreamJob, read_change_stream, poll_idle_sources
from formgrid.streaming.records import LiveReport, StatusCounts
from tests.support import counting_rows, make_input_df, collect_sorted_rows, make_tables

NOW = datetime(2024, 5, 1, 12)


def make_initialized_job(
    job_class: type[StreamJob], tables: Tables, job_dir
) -> StreamJob:
    job = job_class(tables.spark, str(job_dir))
    job.load(tables)
    return job


def deliver(job: StreamJob, **changes_by_log) -> None:
    """Append changes to the job's input directories and process all available data."""
    for name in job.logs:
        changes = changes_by_log.get(name, [])
        changes = (
            make_input_df(job.spark, name, changes)
            if isinstance(changes, list)
            else changes
        )
        changes.write.mode("append").parquet(f"{job.folder}/in/{name}")
    input_streams = [
        read_change_stream(job.spark, f"{job.folder}/in/{name}", name)
        for name in job.logs
    ]
    job.catch_up(*input_streams, state_partitions=2)


def write(
    seq: int,
    code: str,
    variable: str,
    value: str,
    group: str = "Form",
    source: str = "A",
):
    return (seq, source, code, group, variable, value, NOW, NOW)


def record(seq: int, record_id: int, code: str, status: str = "open", active: int = 1):
    return (seq, "A", record_id, 1, code, NOW, status, None, active, NOW)


def test_new_variable_renumbers_columns_only_for_its_source(spark, tmp_path):
    job = WideReports(spark, str(tmp_path))
    deliver(
        job,
        attribute_changes=[
            write(5, "R1", "m", "1"),
            write(5, "R1", "m", "2", source="B"),
        ],
    )
    before = job.tables()
    deliver(
        job, attribute_changes=[write(6, "R2", "a", "3"), write(4, "R1", "m", "late")]
    )
    after = job.tables()

    assert (before["A"].columns, collect_sorted_rows(before["A"])) == (
        ["Code", "1_m"],
        [("R1", "1")],
    )
    assert after["A"].columns == ["Code", "1_a", "2_m"]
    assert collect_sorted_rows(after["A"]) == [("R1", "", "1"), ("R2", "3", "")]
    assert after["B"].inputFiles() == before["B"].inputFiles()


def test_accepted_changes_are_partitioned_by_source_and_local_date(spark, tmp_path):
    job = ChangeIngest(spark, str(tmp_path))
    after_midnight_utc = (1, "A", "R1", "Form", "v", None, datetime(2024, 5, 1, 2), NOW)
    deliver(job, attribute_changes=[after_midnight_utc, write(2, None, "v", "x")])
    deliver(job, attribute_changes=[after_midnight_utc])
    assert (
        len(list(tmp_path.glob("accepted/*/source=A/local_date=2024-04-30/*.parquet")))
        == 1
    )
    assert collect_sorted_rows(job.read(), "seq", "null_field") == [
        (1, None),
        (2, "code"),
    ]


def test_status_counts_removes_empty_groups(example, tmp_path):
    job = make_initialized_job(StatusCounts, example, tmp_path)
    assert ("A", "North", "done", 1, 0) in collect_sorted_rows(job.read())
    deliver(job, record_changes=[record(9, 2, "R2", "paid")])
    deliver(job, record_changes=[record(8, 2, "R2", "done")])
    assert collect_sorted_rows(job.read().filter("country = 'North'")) == [
        ("A", "North", "open", 3, 0),
        ("A", "North", "paid", 1, 1),
    ]


def test_live_report_includes_values_only_while_matching_record_exists(
    example, tmp_path
):
    def apply_and_collect(**changes_by_log):
        deliver(job, **changes_by_log)
        return collect_sorted_rows(job.read(), "code", "status", "value")

    job = make_initialized_job(LiveReport, example, tmp_path)
    assert apply_and_collect(attribute_changes=[write(1, "N1", "age", "20")]) == []
    assert apply_and_collect(record_changes=[record(1, 4, "N1")]) == [
        ("N1", "open", "20")
    ]
    assert apply_and_collect(record_changes=[record(2, 4, "N2")]) == []
    assert apply_and_collect(record_changes=[record(3, 6, "N1", "back")]) == [
        ("N1", "back", "20")
    ]


@pytest.mark.parametrize("kind", [ChangeRouter, StatusCounts, LiveReport])
def test_single_change_batch_scans_and_shuffles_few_rows(spark, tmp_path, kind):
    ids = range(30_000)
    rows_by_table = {
        "classifications": [(1, "A", "North")],
        "case_records": [(n, "A", 1, f"R{n}", NOW, "open", None, 1) for n in ids],
        "record_persons": [(n, "A", *[None] * 5) for n in ids],
        "record_attributes": [(n, "A", n, "Form", "age", "1", 1) for n in ids],
    }
    job = make_initialized_job(
        kind, make_tables(spark, rows_by_table), tmp_path / "job"
    )
    deliver(job, attribute_changes=[write(n, f"R{n}", "age", "2") for n in ids])
    attribute_change = write(10**6, "R7", "age", "3")
    status_change = record(1, 7, "R7", "paid")
    low_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    with overriding(spark, low_threshold_conf), counting_rows(
        spark, tmp_path / "events"
    ) as row_counts:
        deliver(
            job, attribute_changes=[attribute_change], record_changes=[status_change]
        )
    assert 0 < row_counts["scanned"] < len(ids) / 10 and row_counts["shuffled"] < 100
    assert (
        job.read()
        .filter("value = '3'" if kind is ChangeRouter else "status = 'paid'")
        .count()
        == 1
    )


def test_replayed_batch_does_not_mark_sources_idle():
    def make_progress(minute: int, *offset_deltas: int) -> SimpleNamespace:
        sources = [
            SimpleNamespace(startOffset=5, endOffset=5 + delta)
            for delta in offset_deltas
        ]
        return SimpleNamespace(
            timestamp=f"2024-05-01T12:0{minute}:00.000Z", sources=sources
        )

    progress_updates = [
        None,
        make_progress(0, 0, 1),
        make_progress(1, 1, 1),
        *[make_progress(2, 1, 0)] * 2,
        make_progress(3, 0, 0),
    ]
    query = mock.Mock(
        **{"awaitTermination.side_effect": [False] * len(progress_updates) + [True]}
    )
    type(query).lastProgress = mock.PropertyMock(side_effect=progress_updates)
    noon = NOW.replace(tzinfo=timezone.utc)
    assert list(poll_idle_sources(query, ["records", "values"])) == [
        (noon + timedelta(minutes=2), ["values"]),
        (noon + timedelta(minutes=3), ["records", "values"]),
    ]
