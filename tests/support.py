"""Test helpers to build inputs, compare results, and parse workbooks independently of formgrid."""

from __future__ import annotations

import json
import re
import zipfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from formgrid.operators.bounded import local_frame
from formgrid.sources.tables import BASE_TABLES, Tables
from tests.datasets import ALL_SCHEMAS

_SPREADSHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def make_input_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return local_frame(spark, rows, ALL_SCHEMAS[table_name])


def make_tables(spark: SparkSession, rows_by_table: dict[str, list[tuple]]) -> Tables:
    return Tables(
        *(
            make_input_df(spark, name, rows_by_table.get(name, []))
            for name in BASE_TABLES
        )
    )


def evaluate(
    spark: SparkSession, expression: Column, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    df = local_frame(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return a Counter of row tuples for order-independent comparison."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(
            *([_to_hashable(v) for v in column.to_pylist()] for column in table.columns)
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted with nulls first."""
    rows = to_multiset(df.select(*columns) if columns else df).elements()
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def counting_rows(spark: SparkSession, log_dir: Path) -> Iterator[Counter]:
    """Collect task metrics for the enclosed block from the Spark event log.

    The yielded Counter is populated on exit with ``scanned`` (rows read from Parquet),
    ``shuffled`` (shuffle rows written), ``shuffled_bytes`` (shuffle bytes written) and
    ``largest_task`` (maximum shuffle rows read by a single task).
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            totals["scanned"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            shuffle_records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            totals["largest_task"] = max(totals["largest_task"], shuffle_records_read)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ALL_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.schema.names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert (unexpected, missing) == ([], [])


def read_workbook(path: Path | str) -> list[list[str | float]]:
    """Read a single-sheet workbook into rows of cell values using a standard XML parser."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    (sheet,) = parts["xl/workbook.xml"].iter(f"{_SPREADSHEET_NS}sheet")
    assert sheet.get("name") == "Sheet"
    (sheet_rel,) = parts["xl/_rels/workbook.xml.rels"]

    rows = []
    for row_number, row in enumerate(
        parts[f"xl/{sheet_rel.get('Target')}"].iter(f"{_SPREADSHEET_NS}row"), start=1
    ):
        assert row.get("r") == str(row_number)
        cells = {
            _parse_column_number(cell.get("r"), row_number): _parse_cell_value(cell)
            for cell in row
        }
        assert list(cells) == sorted(cells) and len(cells) == len(row)
        rows.append(cells)
    assert all(max(cells) <= len(rows[0]) for cells in rows)
    return [[cells.get(n + 1, "") for n in range(len(rows[0]))] for cells in rows]


def _parse_column_number(address: str, row_number: int) -> int:
    letters = re.fullmatch(f"([A-Z]+){row_number}", address)[1]
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _parse_cell_value(cell: ElementTree.Element) -> str | float:
    assert cell.find(f"{_SPREADSHEET_NS}f") is None
    if cell.get("t") != "inlineStr":
        return float(cell.findtext(f"{_SPREADSHEET_NS}v"))
    text = cell.findtext(f"{_SPREADSHEET_NS}is/{_SPREADSHEET_NS}t")
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
