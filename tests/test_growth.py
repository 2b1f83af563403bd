"""Scalability tests: task size stays bounded as tables grow, and shuffle volume stays low."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from hashlib import shake_128

import pytest
from formgrid.operators import inventory, sizing
from formgrid.operators.differences import changed_cells
from formgrid.operators.facts import checked_facts
from formgrid.operators.inventory import Inventory
from formgrid.plans.cleaning import compact_attributes
from formgrid.queries import audits, profiles
from formgrid.session import overriding, get_shuffle_partitions
from formgrid.sources.tables import read_tables
from tests import datasets
from tests.support import to_multiset, counting_rows

N_RECORDS, N_FIELDS = 1000, 50
N_FACTS = N_RECORDS * N_FIELDS
SLOT = datetime(2024, 5, 1, 6)


@pytest.fixture(scope="module")
def forms_dir(tmp_path_factory):
    forms = {
        ("A", n): {f"q{i}": f"{n}/{i}" for i in range(N_FIELDS)}
        for n in range(N_RECORDS)
    }
    return datasets.write(
        tmp_path_factory.mktemp("forms"), datasets.make_reportable_records(forms)
    )


@pytest.fixture
def forms(spark, forms_dir, no_broadcast):
    """Yield the form tables with the session set to a single shuffle partition."""
    with overriding(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield read_tables(spark, forms_dir)


@pytest.fixture
def large_forms(spark, forms, monkeypatch):
    """Yield ``forms`` with the per-task byte budget set to 1/8 of the attributes table size."""
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", sizing.stored_bytes(forms.attributes) // 8
    )
    with overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    ):
        yield forms


def test_overlapping_jobs_restore_shuffle_partitions(spark, large_forms):
    first_ctx, second_ctx = (
        sizing.bounded_tasks(*[large_forms.attributes] * n) for n in (1, 2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert get_shuffle_partitions(spark) >= 16
    assert get_shuffle_partitions(spark) == 1


def test_column_names_are_not_shuffled_with_every_value(spark, no_broadcast, tmp_path):
    # Use synthetic names long enough that shuffle compression cannot deduplicate them.
    names = [shake_128(b"%d" % i).hexdigest(2000) for i in range(10)]
    forms = {("A", n * 64): dict.fromkeys(names, "x") for n in range(200)}
    tables = read_tables(
        spark,
        datasets.write(tmp_path / "forms", datasets.make_reportable_records(forms)),
    )
    table_inventory = Inventory.take(tables, f"{tmp_path}/inventory")
    with counting_rows(spark, tmp_path / "events") as metrics:
        rows = table_inventory.facts_in_pieces().select("variable").collect()
    assert sorted(row.variable for row in rows) == sorted(names * len(forms))
    assert metrics["shuffled_bytes"] < len(forms) * sum(map(len, names)) / 10


@pytest.mark.parametrize("limit", [3, 1000])
def test_fact_names_are_preserved_with_or_without_column_numbering(
    awkward, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(inventory, "MAX_NUMBERED_COLUMNS", limit)
    facts_df = Inventory.take(awkward, f"{tmp_path}/inventory").facts_in_pieces()
    assert to_multiset(facts_df.drop("piece", "is_whole")) == to_multiset(
        checked_facts(awkward)
    )


def test_compaction_distributes_large_table_across_tasks(spark, large_forms, tmp_path):
    with counting_rows(spark, tmp_path / "events") as metrics:
        compacted_df, archive_df = compact_attributes(
            large_forms.attributes, f"{tmp_path}/out"
        )
    assert (compacted_df.count(), archive_df.count()) == (N_FACTS, 0)
    assert metrics["largest_task"] < N_FACTS / 3


def test_code_count_aggregation_is_distributed_across_tasks(
    spark, large_forms, forms_dir, tmp_path
):
    with counting_rows(spark, tmp_path / "events") as metrics:
        rows = profiles.cross_source_variables(spark, forms_dir).collect()
    assert [row.n_codes for row in rows] == [N_RECORDS] * N_FIELDS
    assert metrics["largest_task"] < N_FACTS / 3


def test_unchanged_cells_are_dropped_after_one_shuffle(spark, forms, tmp_path):
    updated_forms = replace(forms, attributes=forms.attributes.replace("7/3", "edited"))
    with counting_rows(spark, tmp_path / "events") as metrics:
        changes = changed_cells(forms, updated_forms).collect()
    assert changes == [("A", "R7", "q3", "Form", "7/3", "edited")]
    assert metrics["shuffled"] < 2.5 * N_FACTS


def test_cells_without_conflicts_are_dropped_after_one_shuffle(
    spark, forms, forms_dir, tmp_path
):
    with counting_rows(spark, tmp_path / "events") as metrics:
        assert audits.overwritten_values(spark, forms_dir).collect() == []
    assert metrics["shuffled"] < 1.5 * N_FACTS
