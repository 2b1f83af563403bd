from __future__ import annotations

from datetime import datetime

import pytest

from formgrid.functions.slots import Schedule
from formgrid.operators import history
from formgrid.queries.history import CELL_HISTORY_SQL
from formgrid.sources.tables import read_table
from tests.support import assert_matches_sql, make_input_df, collect_sorted_rows

NOON_SCHEDULE = Schedule(["12:00"], "UTC")


def noon(day: int) -> datetime:
    return datetime(2024, 1, day, 12)


@pytest.fixture
def log(spark):
    """Build a change log: a value, a correction two days late, and a stale write with a newer timestamp."""
    writes = [(1, "a", 1, 1), (3, "b", 2, 4), (2, "stale", 5, 5)]
    rows = [
        (seq, "A", "R", "G", "v", v, noon(event_day), noon(arrival_day))
        for seq, v, event_day, arrival_day in writes
    ]
    return make_input_df(spark, "attribute_changes", rows)


def test_snapshots_forward_fill_values_in_seq_order(log):
    snapshots = collect_sorted_rows(
        history.slot_snapshots(log, NOON_SCHEDULE), "slot", "value"
    )
    assert snapshots == [(noon(1), "a"), *((noon(day), "b") for day in range(2, 6))]


def test_differences_ignore_stale_writes(log):
    differences_df = history.slot_differences(log, NOON_SCHEDULE)
    assert collect_sorted_rows(differences_df, "slot", "change") == [
        (noon(1), "filled"),
        (noon(2), "changed"),
    ]


def test_late_arriving_change_restates_all_affected_slots(log):
    restatements = collect_sorted_rows(
        history.restatements(log, NOON_SCHEDULE), "slot", "sent_value", "correct_value"
    )
    assert restatements == [(noon(2), "a", "b"), (noon(3), "a", "b")]


@pytest.mark.parametrize("n_spans", [2, 7, 600])
def test_versions_are_independent_of_log_partitioning(spark, awkward_dir, n_spans):
    versions_df = history.cell_versions(
        read_table(spark, awkward_dir, "attribute_changes"), n_spans
    )
    assert_matches_sql(versions_df, CELL_HISTORY_SQL, awkward_dir)
