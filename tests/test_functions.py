from __future__ import annotations

from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from formgrid.functions import sheet, text, values
from formgrid.functions.slots import (
    DEFAULT_SCHEDULE,
    Schedule,
    daypart,
    seconds_between,
)
from tests.support import evaluate


def assert_maps(spark, expression, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), data_type))) == cases
    )


def test_parse_number_accepts_valid_formats(spark):
    cases = {
        "42": 42,
        "-7": -7,
        "+3": 3,
        " 12 ": 12,
        "\t8\x0b\n": 8,
        "007": 7,
        ".5": 0.5,
        "5.": 5,
    }
    cases |= {
        "1e5": 1e5,
        "1,234.5": 1234.5,
        "12,5": 125,
        "99999999999": 99999999999,
        "1e-999": 0,
    }
    assert_maps(spark, values.parse_number("x"), cases)


def test_parse_number_returns_null_for_invalid_input(spark):
    inputs = [
        "",
        " ",
        "abc",
        "12d",
        "1f",
        "0x1F",
        "$5",
        "2024-01-31",
        "1.2.3",
        "1_age",
        "NaN",
        ",",
    ]
    inputs += [
        "Infinity",
        "1e999",
        "1e",
        ".",
        ",5",
        "1 2",
        "\u0661",
        "5\u2028",
        "\xa05",
        "\x015",
    ]
    inputs += ["9" * 90_000, "1" * 90_000 + "x", None]
    assert_maps(spark, values.parse_number("x"), dict.fromkeys(inputs))


def test_parse_number_with_decimal_comma(spark):
    cases = {"12,5": 12.5, "1.234,50": 1234.5, "1,234.50": None, "3.14": 314}
    assert_maps(spark, values.parse_number("x", decimal_comma=True), cases)


def test_parse_amount_infers_decimal_separator(spark):
    cases = {
        "12,5": 12.5,
        "1.234,50": 1234.5,
        "1,234.50": 1234.5,
        "1,234": 1234,
        "x,5": None,
    }
    assert_maps(spark, values.parse_amount("x"), cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    cases |= dict.fromkeys(
        ["2021-02-29", "0000-01-01", "2020-2-9", " 2020-02-09", "2020-02-09\n"]
    )
    assert_maps(spark, values.parse_date("x"), cases)


def test_number_loss_reason_returns_first_match(spark):
    cases = {
        "0123456789012345": "too_long",
        "1.234567890123456e3": "too_long",
        "1e5": "exponent",
    }
    cases |= {"-007": "leading_zero", "0,5": "odd_comma", "1234,567": "odd_comma"}
    cases |= dict.fromkeys(["123456789012345", "0.5", "1,234,567.25", "007x", ""])
    assert_maps(spark, values.number_loss_reason("x"), cases)


def test_headers_truncate_by_code_point_and_round_trip(spark):
    header = text.column_header(F.lit(12), "x")
    long_name = "\U0001fa7a" * 101
    assert_maps(
        spark,
        header,
        {"1_age": "12_1_age", "": "12_", long_name: "12_" + long_name[:100]},
    )
    assert_maps(spark, text.parse_header_alias(header), {"1_age": "1_age", "": ""})
    assert_maps(spark, text.parse_header_number(header), {"1_age": 12})


def test_format_timestamp_ignores_dst_in_session_time_zone(spark):
    cases = {
        datetime(2021, 10, 3, 2, 15): "10/03/2021 02:15:00",
        datetime(2024, 1, 2, 23, 59, 59, 999_000): "01/02/2024 23:59:59",
        None: None,
    }
    assert_maps(spark, text.format_timestamp("x"), cases, "timestamp_ntz")
    comma_cases = {datetime(2024, 1, 2): "2 Jan, 2024"}
    assert_maps(
        spark, text.format_timestamp("x", "d MMM, yyyy"), comma_cases, "timestamp_ntz"
    )


def test_report_file_name(spark):
    cases = {datetime(2024, 1, 10, 6): "Reporte A B 01-10-2024.xlsx"}
    assert_maps(spark, text.report_file_name(F.lit("A B"), "x"), cases, "timestamp_ntz")


def test_timestamp_maps_to_slot_interval_and_daypart(spark):
    slot = DEFAULT_SCHEDULE.next_slot(DEFAULT_SCHEDULE.local_time("x"))
    hours = seconds_between(slot, DEFAULT_SCHEDULE.following_slot(slot)) / 3600
    cases = {
        datetime(2024, 1, 10, 6): (datetime(2024, 1, 10, 6), 5, "morning"),
        datetime(2024, 1, 10, 12): (datetime(2024, 1, 10, 6), 5, "morning"),
        datetime(2024, 1, 10, 12, 0, 0, 1): (datetime(2024, 1, 10, 11), 3, "afternoon"),
        datetime(2024, 1, 10, 19): (datetime(2024, 1, 10, 14), 3, "afternoon"),
        datetime(2024, 1, 10, 23): (datetime(2024, 1, 10, 17), 13, "afternoon"),
        datetime(2024, 1, 10, 23, 0, 1): (datetime(2024, 1, 11, 6), 5, "morning"),
        datetime(2021, 7, 1, 12): (datetime(2021, 7, 1, 11), 3, "afternoon"),
        datetime(2022, 10, 29, 22): (datetime(2022, 10, 29, 17), 13, "afternoon"),
        datetime(1969, 12, 31, 19): (datetime(1969, 12, 31, 14), 3, "afternoon"),
        None: (None, None, None),
    }
    assert_maps(spark, F.struct(slot, hours, daypart(slot)), cases, "timestamp_ntz")


def test_schedule_sorts_and_deduplicates_times(spark):
    schedule = Schedule(["23:30", time(0), "23:30"], "UTC")
    cases = {
        datetime(2024, 1, 1): datetime(2024, 1, 1),
        datetime(2024, 1, 1, 9): datetime(2024, 1, 1, 23, 30),
        datetime(2024, 1, 1, 23, 31): datetime(2024, 1, 2),
    }
    assert schedule.times == [time(0), time(23, 30)]
    assert_maps(spark, schedule.next_slot("x"), cases, "timestamp_ntz")
    with pytest.raises(ValueError, match="at least one"):
        Schedule([])


@pytest.mark.parametrize(
    ("run_time", "slot"),
    [
        (datetime(2022, 10, 24, 11), datetime(2022, 10, 24, 6)),
        (datetime(2022, 10, 24, 11, 2), datetime(2022, 10, 24, 6)),
        (datetime(2022, 10, 31, 11), datetime(2022, 10, 30, 17)),
        (datetime.fromisoformat("2022-10-24T18:00+02:00"), datetime(2022, 10, 24, 11)),
    ],
)
def test_due_slot_returns_latest_slot_at_or_before_run_time(run_time, slot):
    assert DEFAULT_SCHEDULE.due_slot(run_time) == slot


def test_column_letters_round_trip_for_all_columns(spark):
    cases = {1: "A", 26: "Z", 27: "AA", 702: "ZZ", 703: "AAA", 16_384: "XFD"}
    assert_maps(spark, sheet.column_letters(F.col("x")), cases, "int")
    address = F.concat(sheet.column_letters(F.col("id")), F.lit('7"'))
    columns_df = spark.range(1, sheet.MAX_COLUMNS + 1)
    assert columns_df.filter(
        ~sheet.read_column_number(address).eqNullSafe(F.col("id"))
    ).isEmpty()
