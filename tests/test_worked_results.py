"""Check queries against hand-computed results to catch errors shared by a query and its SQL.

The personal data and corrupted strings are synthetic.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from formgrid.queries import audits, history, profiles, report, variants
from formgrid.session import in_background
from tests import datasets
from tests.support import to_multiset

JANUARY = datetime(2022, 1, 10)
JULY = datetime(2022, 7, 5)
SIX_MONTHS_AGO = datetime(2022, 4, 24, 6)

# 06:00 Mexico City time in UTC, before and after daylight saving time ends.
SUMMER_SLOT = datetime(2022, 10, 25, 11)
WINTER_SLOT = datetime(2022, 10, 31, 12)
AFTER_WINTER_SLOT = WINTER_SLOT + timedelta(seconds=1)

PERSON_ANA = ("Ana", "Paz", None, "ana@example.org", None)
ALL_NULL = (None,) * 5
EMPTY_NAME = ("", None, None, None, None)
XML_UNSAFE_TEXT = "_x0041_\x01"

# In source A, records 1 and 2 share a code; record 3's differs only in case and whitespace.
TABLES = {
    "report_sources": [("A", 1), ("B", 2), ("C", 3)],
    "classifications": [(1, "A", "North"), (2, "A", "South"), (1, "B", "East")],
    "case_records": [
        (1, "A", 1, "K", JANUARY, "open", "d1", 1),
        (2, "A", 2, "K", JULY, "done", None, 1),
        (3, "A", 1, "k ", SIX_MONTHS_AGO, "open", None, 1),
        (4, "A", 1, "X", JULY, "open", None, 0),
        (5, "A", 1, "N", JULY, None, None, 1),
        (1, "B", 1, "K", JULY, "open", None, 1),
    ],
    "record_persons": [
        *((record_id, "A", *PERSON_ANA) for record_id in (1, 1, 3, 4, 5)),
        (2, "A", *ALL_NULL),
        (2, "A", *EMPTY_NAME),
        (1, "B", *PERSON_ANA),
    ],
    "record_attributes": [
        (1, "A", 1, "g", "age", "7", 1),
        (2, "A", 2, "h", "age", "007", 1),
        (3, "A", 1, "g", "note", XML_UNSAFE_TEXT, 1),
        (4, "A", 3, "g", "Age ", "9", 1),
        *[(5, "A", 3, "g", "age", "7", 1)] * 2,
        (6, "A", 3, "g", "note", "old\x02", 1),
        (7, "A", 3, "g", "note", None, 1),
        (8, "A", 1, "g", "age", "0", 0),
        (9, "A", 99, "g", "age", "0", 1),
        (10, "A", 4, "g", "age", "0", 1),
        (11, "A", 5, "g", "age", "0", 1),
        (1, "B", 1, "f", "note", "1,234.5", 1),
        (1, "B", 1, "f", "note", "1", 1),
    ],
    "record_changes": [
        *[(1, "A", 1, 1, "K", JANUARY, "open", "d1", 0, SUMMER_SLOT)] * 2,
        (2, "A", 3, 1, "k ", SIX_MONTHS_AGO, "done", None, 1, AFTER_WINTER_SLOT),
    ],
    "attribute_changes": [
        (1, "A", "k ", "g", "age", None, SUMMER_SLOT, SUMMER_SLOT),
        *[(2, "A", "K", "g", "new", "x", WINTER_SLOT, AFTER_WINTER_SLOT)] * 2,
        (3, "A", "unknown", "g", "age", "1", WINTER_SLOT, WINTER_SLOT),
        (1, "B", "K", "f", "note", "late", AFTER_WINTER_SLOT, AFTER_WINTER_SLOT),
        (2, "B", "K", "f", "note", "undated", None, SUMMER_SLOT),
    ],
}

ROW_1 = ("A", "North", "K", JANUARY, "open")
ROW_2 = ("A", "South", "K", JULY, "done")
ROW_3 = ("A", "North", "k ", SIX_MONTHS_AGO, "open")
ROW_B = ("B", "East", "K", JULY, "open")

RECORD_1 = ("A", "North", 1, "K", JANUARY, "open", "d1")
RECORD_2 = ("A", "South", 2, "K", JULY, "done", None)
RECORD_3 = ("A", "North", 3, "k ", SIX_MONTHS_AGO, "open", None)
RECORD_B = ("B", "East", 1, "K", JULY, "open", None)

DRAWN_FIRST, DRAWN_SECOND = sorted(
    [("K", JANUARY), ("k ", SIX_MONTHS_AGO)],
    key=lambda row: hashlib.sha256(f"42|{row[0]}".encode()).hexdigest(),
)


def make_source_a_entries(*values: str) -> tuple:
    return tuple(zip(["1_Age ", "2_age", "3_note", "4_age"], values, strict=True))


EXPECTED = {
    report.fact_view: [
        *[
            (*RECORD_1, *PERSON_ANA, "g", "age", "7", 1),
            (*RECORD_1, *PERSON_ANA, "g", "note", XML_UNSAFE_TEXT, 3),
        ]
        * 2,
        (*RECORD_2, *ALL_NULL, "h", "age", "007", 2),
        (*RECORD_2, *EMPTY_NAME, "h", "age", "007", 2),
        (*RECORD_3, *PERSON_ANA, "g", "Age ", "9", 4),
        *[(*RECORD_3, *PERSON_ANA, "g", "age", "7", 5)] * 2,
        (*RECORD_3, *PERSON_ANA, "g", "note", "old\x02", 6),
        (*RECORD_3, *PERSON_ANA, "g", "note", None, 7),
        ("A", "North", 5, "N", JULY, None, None, *PERSON_ANA, "g", "age", "0", 11),
        (*RECORD_B, *PERSON_ANA, "f", "note", "1,234.5", 1),
        (*RECORD_B, *PERSON_ANA, "f", "note", "1", 1),
    ],
    report.value_feed: [
        *[("A", "K", "g", "age", "7", 1)] * 4,
        *[("A", "K", "h", "age", "007", 2)] * 4,
        *[("A", "K", "g", "note", XML_UNSAFE_TEXT, 3)] * 4,
        ("A", "k ", "g", "Age ", "9", 4),
        *[("A", "k ", "g", "age", "7", 5)] * 2,
        ("A", "k ", "g", "note", "old\x02", 6),
        ("A", "k ", "g", "note", None, 7),
        ("B", "K", "f", "note", "1,234.5", 1),
        ("B", "K", "f", "note", "1", 1),
    ],
    report.attribute_map: [
        (*ROW_1, make_source_a_entries("", "007", XML_UNSAFE_TEXT, "")),
        (*ROW_2, make_source_a_entries("", "", "", "")),
        (*ROW_3, make_source_a_entries("9", "7", "", "")),
        (*ROW_B, (("1_note", "1,234.5"),)),
    ],
    audits.shared_code_audit: [("A", "K", 2, JANUARY, "North", "open", 1, 1)],
    audits.overwritten_values: [
        ("A", "K", "age", "007", "7", 2, 2, 2, 2),
        ("A", "k ", "note", "", "old\x02", 2, 2, 1, 1),
        ("B", "K", "note", "1,234.5", "1", 2, 2, 1, 1),
    ],
    audits.header_collisions: [
        ("A", 2, "same_folded", "g", "age", "2_age", 1),
        ("A", 4, "same_folded", "h", "age", "4_age", 1),
        ("A", 4, "same_variable", "h", "age", "4_age", 2),
    ],
    audits.report_reconciliation: [
        *(
            ("A", outcome, 1)
            for outcome in ("inactive", "no_record", "record_dropped", "null_field")
        ),
        ("A", "shown", 4),
        ("A", "blank", 1),
        ("A", "overwritten", 3),
        ("B", "shown", 1),
        ("B", "overwritten", 1),
    ],
    audits.sheet_limit_violations: [
        ("A", "K", "note", "illegal_character", 8),
        ("A", "K", "note", "escape_lookalike", 8),
    ],
    variants.case_insensitive_cells: [
        ("A", "k", "age", "7", 3),
        ("A", "k", "note", "", 2),
        ("B", "k", "note", "1,234.5", 1),
    ],
    variants.consolidated_report: [
        ("A", "K", 1, "1_note", XML_UNSAFE_TEXT),
        ("A", "K", 3, "3_age", "007"),
        ("A", "k ", 2, "2_Age ", "9"),
        ("A", "k ", 3, "3_age", "7"),
        ("B", "K", 1, "1_note", "1,234.5"),
    ],
    variants.recent_months_report: [
        ("A", "K", "2_age", "South", JULY, "done", "007"),
        ("A", "k ", "1_Age ", "North", SIX_MONTHS_AGO, "open", "9"),
        ("A", "k ", "2_age", "North", SIX_MONTHS_AGO, "open", "7"),
        ("B", "K", "1_note", "East", JULY, "open", "1,234.5"),
    ],
    variants.report_contacts: [
        *((*row, *PERSON_ANA, 1) for row in (ROW_1, ROW_3, ROW_B)),
        (*ROW_2, *ALL_NULL, 2),
        (*ROW_2, *EMPTY_NAME, 2),
    ],
    profiles.column_profile: [
        ("A", "Age ", 1, 0.5, 1, 1, 9.0, 9.0, 1),
        ("A", "age", 2, 1.0, 2, 2, 7.0, 7.0, 3),
        ("A", "note", 1, 0.5, 1, 0, None, None, 8),
        ("B", "note", 1, 1.0, 1, 1, 1234.5, 1234.5, 7),
    ],
    profiles.column_top_values: [
        ("A", "Age ", 1, "9", 1, 1.0),
        ("A", "age", 1, "007", 1, 0.5),
        ("A", "age", 2, "7", 1, 0.5),
        ("A", "note", 1, XML_UNSAFE_TEXT, 1, 1.0),
        ("B", "note", 1, "1,234.5", 1, 1.0),
    ],
    profiles.status_rollup: [
        (0, None, None, None, None, 4, 3),
        (1, "A", None, None, None, 3, 2),
        (1, "B", None, None, None, 1, 1),
        (2, "A", "North", None, None, 2, 2),
        (2, "A", "South", None, None, 1, 1),
        (2, "B", "East", None, None, 1, 1),
        (3, "A", "North", date(2022, 1, 1), None, 1, 1),
        (3, "A", "North", date(2022, 4, 1), None, 1, 1),
        (3, "A", "South", date(2022, 7, 1), None, 1, 1),
        (3, "B", "East", date(2022, 7, 1), None, 1, 1),
        (4, "A", "North", date(2022, 1, 1), "open", 1, 1),
        (4, "A", "North", date(2022, 4, 1), "open", 1, 1),
        (4, "A", "South", date(2022, 7, 1), "done", 1, 1),
        (4, "B", "East", date(2022, 7, 1), "open", 1, 1),
    ],
    profiles.group_completeness: [
        ("A", "open", "g", 2, 2, 4, 1.0),
        ("A", "open", "h", 2, 0, 0, 0.0),
        ("A", "done", "g", 1, 0, 0, 0.0),
        ("A", "done", "h", 1, 1, 1, 1.0),
        ("B", "open", "f", 1, 1, 1, 1.0),
    ],
    profiles.cross_source_variables: [
        ("Age ", "A", "1_Age ", 1, 1),
        ("age", "A", "2_age", 2, 1),
        *(
            (variable, source, None, 0, 1)
            for variable in ("Age ", "age")
            for source in "BC"
        ),
        ("note", "A", "3_note", 2, 2),
        ("note", "B", "1_note", 1, 2),
        ("note", "C", None, 0, 2),
    ],
    profiles.review_sample: [
        ("A", "North", "open", 1, *DRAWN_FIRST, 1.0),
        ("A", "North", "open", 2, *DRAWN_SECOND, 1.0),
        ("A", "South", "done", 1, "K", JULY, 1.0),
        ("B", "East", "open", 1, "K", JULY, 1.0),
    ],
    history.report_as_of: [
        ("A", "K", "age", "South", JULY, "done", "007"),
        ("A", "K", "new", "South", JULY, "done", "x"),
        ("A", "k ", "Age ", "North", SIX_MONTHS_AGO, "open", "9"),
        ("B", "K", "note", "East", JULY, "open", "1,234.5"),
    ],
    history.bundle_manifest: [
        (datetime(2022, 10, 25, 6), "morning", ("Reporte A 10-25-2022.xlsx",), 1),
        (datetime(2022, 10, 31, 6), "morning", ("Reporte A 10-31-2022.xlsx",), 2),
        (datetime(2022, 10, 31, 11), "afternoon", ("Reporte B 10-31-2022.xlsx",), 1),
    ],
    history.status_transitions: [
        (datetime(2022, 10, 25, 6), "A", "open", None, 1),
        (datetime(2022, 10, 31, 11), "A", "open", "done", 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently to save time, yielding their futures keyed by query."""
    data_dir = datasets.write(tmp_path_factory.mktemp("worked"), TABLES)
    with in_background(
        spark, lambda query: to_multiset(query(spark, data_dir)), EXPECTED
    ) as futures:
        yield dict(zip(EXPECTED, futures))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(results, query):
    assert results[query].result() == Counter(EXPECTED[query])
