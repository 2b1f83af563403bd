from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from formgrid.operators import cooccurrence, estimates
from formgrid.queries import profiles
from formgrid.queries.common import WITH_REPORT, read_cells
from tests.support import assert_matches_sql, to_multiset, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_report_size(spark, data_dir):
    exact_sql = f"""{WITH_REPORT}
    SELECT source, n_columns, n_rows, (SELECT count(*) FROM cells WHERE source = s.source)
    FROM sizes s
    """
    assert collect_sorted_rows(profiles.approx_report_size(spark, data_dir)) == [
        (source, n_columns, approx_count(n_rows), approx_count(n_cells), 1)
        for source, n_columns, n_rows, n_cells in sorted(
            to_multiset(run_sql(exact_sql, data_dir))
        )
    ]


def test_column_cardinality(spark, data_dir):
    exact_sql = """
    WITH used AS (FROM record_attributes WHERE active = 1 AND name IS NOT NULL AND value <> '')
    SELECT source, name, count(*), count(DISTINCT value),
           (SELECT count(DISTINCT value) FROM used WHERE name = u.name)
    FROM used u
    GROUP BY source, name
    """
    assert collect_sorted_rows(profiles.approx_column_cardinality(spark, data_dir)) == [
        (*exact_fields, approx_count(n_distinct), approx_count(n_distinct_all))
        for *exact_fields, n_distinct, n_distinct_all in sorted(
            to_multiset(run_sql(exact_sql, data_dir))
        )
    ]


def test_cardinality_above_sketch_capacity_ignores_duplicates_and_partitioning(spark):
    attributes_df = spark.range(300_000).selectExpr(
        "string(id % 2) AS source",
        "'v' AS name",
        "string(id % 200001) AS value",
        "1 AS active",
    )
    duplicated_df = attributes_df.union(attributes_df.limit(50_000)).repartition(5)
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimates.column_cardinality(df), "est_distinct", "est_distinct_all"
        )
        for df in (attributes_df, duplicated_df)
    )
    assert (
        baseline
        == with_duplicates
        == [(approx_count(150_000), approx_count(200_001))] * 2
    )


def test_numeric_quantiles(spark, data_dir):
    exact_sql = f"""{WITH_REPORT}
    SELECT source, variable, list(number ORDER BY number) FROM typed_cells
    WHERE number IS NOT NULL
    GROUP BY ALL
    """
    values_by_column = {
        row[:2]: row[2] for row in to_multiset(run_sql(exact_sql, data_dir))
    }
    actual = profiles.approx_numeric_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in actual} == {
        key: len(values) for key, values in values_by_column.items()
    }
    for row in actual:
        sorted_values = values_by_column[row[:2]]
        tolerance = 0.01 * row.n + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )


def test_hot_cells(spark, data_dir):
    cell_keys_sql = "SELECT source, code, variable FROM attribute_changes WHERE code || variable NOTNULL"
    counts = to_multiset(run_sql(cell_keys_sql, data_dir))
    total = counts.total()
    hot_cells = {
        row[:3]: row for row in profiles.approx_hot_cells(spark, data_dir).collect()
    }
    assert {cell for cell, n in counts.items() if n >= 0.005 * total} <= set(hot_cells)
    for cell, row in hot_cells.items():
        assert counts[cell] >= 0.0025 * total and row.total_rows == total
        assert abs(row.est_rows - counts[cell]) <= 0.0025 * total


def test_detects_hot_cell_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    code = F.when(F.col("id") < 2000, "hot").when(F.col("id") % 401 == 0, "warm")
    changes_df = spark.range(400_000, numPartitions=100).select(
        F.lit("A").alias("source"),
        F.coalesce(code, F.col("id").cast("string")).alias("code"),
        F.lit("v").alias("variable"),
    )
    hot_cells = collect_sorted_rows(estimates.hot_cells(changes_df))
    assert hot_cells == [("A", "hot", "v", pytest.approx(2000, abs=1000), 400_000)]


def test_cooccurrence_is_independent_of_block_size(spark, awkward_dir):
    pairs_df = cooccurrence.variable_cooccurrence(
        read_cells(spark, awkward_dir), block=3
    )
    assert_matches_sql(pairs_df, profiles.VARIABLE_COOCCURRENCE_SQL, awkward_dir)
