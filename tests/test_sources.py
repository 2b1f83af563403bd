from __future__ import annotations

import traceback
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formgrid.errors import ScriptError
from formgrid.sources.scripts import plan_script
from formgrid.sources.tables import Tables
from tests.support import to_multiset, collect_sorted_rows


def write_extract(tables: Tables, source_label: str, output_dir) -> str:
    """Write a source's tables to Parquet with reversed, uppercased columns and an extra column."""
    output_dir.mkdir()
    for name, df in tables.of_sources([source_label]).by_name().items():
        table = df.drop("source").toArrow()
        columns = {
            column.upper(): table[column] for column in reversed(table.column_names)
        }
        extra_columns = {"Remark": pa.nulls(table.num_rows, pa.string())}
        pq.write_table(
            pa.table(columns | extra_columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_same_tables(actual: Tables, expected: Tables) -> None:
    for name, expected_df in expected.by_name().items():
        assert actual.by_name()[name].dtypes == expected_df.dtypes
        assert to_multiset(actual.by_name()[name]) == to_multiset(expected_df)


@pytest.mark.parametrize(
    "label", ["A' OR '1' = '1", "A\\' OR true --", "${spark.app.name}"]
)
def test_script_arguments_cannot_inject_sql(example, label):
    sql = "SELECT :source AS label, count(*) AS n FROM case_records WHERE source = :source"
    assert collect_sorted_rows(
        plan_script(example, "count", sql, {"source": label})
    ) == [(label, 0)]


def test_missing_argument_error_includes_argument_name(example):
    with pytest.raises(ScriptError, match="'recent' needs the argument 'months'"):
        plan_script(example, "recent", "SELECT :source, :months", {"source": "A"})


def test_script_allows_braces_and_semicolon_but_rejects_commands(example):
    assert collect_sorted_rows(
        plan_script(example, "text", "SELECT '{a}' RLIKE 'a{1}';\n", {})
    ) == [(True,)]
    with pytest.raises(ScriptError, match="not a valid query"):
        plan_script(example, "command", "SET spark.sql.ansi.enabled = true", {})


def test_scripts_do_not_modify_session_temp_views(spark, example):
    spark.range(1).createTempView("case_records")
    try:
        assert (
            plan_script(example, "all", "SELECT * FROM case_records", {}).count() == 9
        )
        assert spark.table("case_records").count() == 1
        assert not spark.catalog.tableExists("record_persons")
    finally:
        spark.catalog.dropTempView("case_records")
