from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formgrid.errors import LimitError
from formgrid.operators.audits import catalog_drift
from formgrid.operators.bounded import local_frame
from formgrid.operators.catalog import number_catalog
from formgrid.operators.cells import repeat_rows
from formgrid.operators.facts import used_variables
from formgrid.operators.pivot import build_report, pivot, unpivot, wide_report
from formgrid.plans import wide_reports
from tests import datasets
from tests.support import to_multiset, collect_sorted_rows, make_tables

FIXED_HEADERS = ["Pais", "Code", "CreationDate", "Status"]


def reference_pivot(
    rows_by_table: dict[str, list[tuple]],
) -> tuple[dict[str, list[str]], Counter]:
    """Pivot in plain Python, returning the headers per source and all report rows with cells."""
    countries = {
        (source, classification_id): name
        for classification_id, source, name in rows_by_table["classifications"]
    }
    keys_with_person = {
        (source, record_id) for record_id, source, *_ in rows_by_table["record_persons"]
    }
    records = {
        (source, record_id): (
            source,
            countries.get((source, classification_id)),
            code,
            created,
            status,
        )
        for record_id, source, classification_id, code, created, status, _, active in rows_by_table[
            "case_records"
        ]
        if active == 1 and (source, record_id) in keys_with_person
    }
    facts = sorted(
        (seq, value or "", group, variable, records[source, record_id])
        for seq, source, record_id, group, variable, value, active in rows_by_table[
            "record_attributes"
        ]
        if active == 1
        and None not in (group, variable, *records.get((source, record_id), [None]))
    )
    columns: dict[str, list[str]] = {}
    for source, _, variable in sorted(
        {(row[0], group, variable) for _, _, group, variable, row in facts}
    ):
        columns.setdefault(source, []).append(variable)
    grid = {row: [""] * len(columns[row[0]]) for *_, row in facts}
    for _, value, _, variable, (source, _, code, _, _) in facts:
        matching_rows = [row for row in grid if (row[0], row[2]) == (source, code)]
        first_row = min(matching_rows, key=lambda row: (row[3], row[1], row[4]))
        grid[first_row][columns[source].index(variable)] = value
    headers = {
        source: [
            f"{column_no}_{variable[:100]}"
            for column_no, variable in enumerate(variables, start=1)
        ]
        for source, variables in columns.items()
    }
    return headers, Counter((*row, tuple(cells)) for row, cells in grid.items())


def test_wide_report_matches_worked_example(example):
    report_df = wide_report(example, "A")
    assert report_df.columns == [
        *FIXED_HEADERS,
        "1_age",
        "2_addr.city",
        "3_phone",
        "4_phone",
    ]
    assert collect_sorted_rows(report_df) == [
        ("North", "R1", "01/01/2024 08:00:00", "open", "31", "", "0456", ""),
        ("North", "R2", "01/02/2024 09:30:00", "done", "", "Lima", "", ""),
        ("South", "R2", "01/03/2024 14:00:00", "open", "", "", "", ""),
    ]


def test_sources_with_same_ids_and_codes_are_isolated(example):
    report_df = wide_report(example, "B")
    assert report_df.columns == [*FIXED_HEADERS, "1_income"]
    assert collect_sorted_rows(report_df) == [
        ("East", "R1", "02/01/2024 00:00:00", "open", "1,234.5")
    ]


def test_source_without_facts_has_only_fixed_columns(example):
    report_df = wide_report(example, "C")
    assert (report_df.columns, report_df.count()) == (FIXED_HEADERS, 0)


@given(seed=st.integers(0, 10**6), partitions=st.integers(1, 5))
def test_report_matches_reference_pivot_for_any_partitioning(spark, seed, partitions):
    rows_by_table = datasets.awkward(seed)
    tables = make_tables(spark, rows_by_table)
    report = build_report(
        replace(tables, attributes=tables.attributes.repartition(partitions))
    )
    assert (
        to_multiset(report.dense_rows().drop("headers"))
        == reference_pivot(rows_by_table)[1]
    )


def test_exceeding_column_limit_fails_before_writing(example, tmp_path):
    with pytest.raises(LimitError, match="'A' has 4 attribute columns; the limit is 3"):
        wide_reports.publish_wide_reports(example, f"{tmp_path}/wide", max_columns=3)
    assert not list(tmp_path.iterdir())


def test_variables_missing_from_pinned_catalog_are_dropped(example, tmp_path):
    wide_reports.pin_catalog(
        example.where_records(F.col("id") == 3), f"{tmp_path}/catalog"
    )
    cells_df = wide_reports.pinned_cells(example, f"{tmp_path}/catalog")
    actual_rows = collect_sorted_rows(cells_df, "source", "code", "header", "value")
    assert actual_rows == [("A", "R2", "1_addr.city", "Lima")]


def test_catalog_drift_includes_removed_columns(example):
    filtered_tables = example.where_records(F.col("id") == 1)
    drift_df = catalog_drift(
        *(
            number_catalog(used_variables(tables))
            for tables in (example, filtered_tables)
        )
    )
    assert collect_sorted_rows(
        drift_df.filter("source = 'A'"), "old_header", "new_header", "change"
    ) == [
        ("1_age", "1_age", "same"),
        ("2_addr.city", None, "removed"),
        ("3_phone", "2_phone", "renumbered"),
        ("4_phone", "3_phone", "renumbered"),
    ]


def test_pivot_and_unpivot_support_composite_keys(spark):
    readings_df = local_frame(
        spark,
        [("x", 1, "t.max", 20, 1), ("x", 1, "t.max", 9, 2), ("x", 2, "wind", None, 1)],
        "value string, seq int, measure string, reading int, at int",
    )
    wide_df = pivot(readings_df, ["value", "seq"], "measure", "reading", "at")
    assert wide_df.columns == ["value", "seq", "1_t.max", "2_wind"]
    assert collect_sorted_rows(wide_df) == [("x", 1, "9", ""), ("x", 2, "", "")]
    assert collect_sorted_rows(unpivot(wide_df, ["site", "day"]))[0] == (
        "x",
        1,
        "1_t.max",
        "9",
    )
    with pytest.raises(LimitError):
        pivot(readings_df, ["seq"], "measure", "reading", "at", max_columns=1)


def test_rows_repeat_across_block_boundaries(spark):
    repeated_df = repeat_rows(spark.range(1, 9), F.col("id"), block=3)
    assert to_multiset(repeated_df) == {(n,): n for n in range(1, 9)}
