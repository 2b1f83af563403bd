"""Tests that query plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formgrid.errors import LimitError
from formgrid.operators.bounded import collect_bounded, localize_if_small
from formgrid.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    mark_greatest,
    with_group_aggregates,
)
from formgrid.queries import audits, history, profiles, report, steps
from formgrid.session import overriding
from tests.support import to_multiset

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a key and a tenth of the rest are null."""
    key = F.when(F.col("id") % 3 == 0, 2).when(
        F.col("id") % 10 != 1, F.col("id") % 5000
    )
    return spark.range(N_ROWS, numPartitions=16).select(key.alias("key"))


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(40_000).selectExpr("id % 39000 * 2 AS key", "id AS found")
    assert not fits_broadcast(lookup_df)
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_salting_spreads_hot_keys_across_partitions(spark, skewed, no_broadcast):
    def get_max_partition_fraction(joined_df):
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        return partition_sizes_df.agg(F.max("count")).first()[0] / N_ROWS

    lookup_df = spark.range(50_000).toDF("key")
    assert len(find_hot_keys(skewed, ["key"])) == 2
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.38
        assert (
            get_max_partition_fraction(lookup_join(skewed, lookup_df, ["key"], "left"))
            < 0.25
        )


def test_two_phase_group_aggregates_match_window_aggregates(spark):
    df = spark.range(3000).withColumn("key", F.greatest(F.col("id") % 90, F.lit(30)))
    window = Window.partitionBy("key")
    aggregated_df = with_group_aggregates(
        df, ["key"], ["id"], n=(F.sum, F.lit(1)), least=(F.min, "id")
    )
    assert to_multiset(aggregated_df) == to_multiset(
        df.select("*", F.count("*").over(window), F.min("id").over(window))
    )


def test_mark_greatest_flags_exactly_one_tied_row_per_key(skewed):
    df = skewed.withColumn("seq", F.explode(F.array(F.lit(1), F.lit(2), F.lit(None))))
    marked_df = mark_greatest(df, ["key"], ["seq"])
    assert to_multiset(marked_df.drop("is_greatest")) == to_multiset(df)
    greatest_df = marked_df.where("is_greatest").drop("is_greatest")
    assert to_multiset(greatest_df) == to_multiset(df.where("seq = 2").distinct())


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, capsys):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        small_lookup_plan = capture_query_plan(
            lookup_join(skewed, spark.range(30_000).toDF("key"), ["key"]), capsys
        )
        large_lookup_plan = capture_query_plan(
            lookup_join(skewed, spark.range(10**5).toDF("key"), ["key"]), capsys
        )
    assert "SortMergeJoin" not in small_lookup_plan and "_salt" not in small_lookup_plan
    assert "SortMergeJoin" in large_lookup_plan and "_salt" in large_lookup_plan


def test_rejects_join_types_that_expose_salted_duplicates(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "full")


def test_bounded_collection_enforces_limit_without_dropping_rows(spark):
    assert (
        localize_if_small(spark.range(5), 4).count()
        == localize_if_small(spark.range(5), 5).count()
        == 5
    )
    with pytest.raises(LimitError, match="more than 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_active_filters_are_pushed_down_and_person_columns_are_pruned(
    spark, small_dir, capsys
):
    plan = capture_query_plan(report.last_value(spark, small_dir), capsys)
    assert len(re.findall(r"PushedFilters: .*Equal\w*\(active,1\)", plan)) == 2
    assert "email" not in plan and "partial_max" in plan


@pytest.mark.parametrize("query", [report.number_catalog, report.distinct_layout])
def test_catalog_and_layout_queries_prune_value_column(spark, small_dir, capsys, query):
    assert "value:string" not in capture_query_plan(query(spark, small_dir), capsys)


def test_first_row_lookup_shuffles_values_once(spark, small_dir, no_broadcast, capsys):
    plan = capture_query_plan(steps.first_row_lookup(spark, small_dir), capsys)
    assert len(re.findall(r"\) Exchange\nInput .*\bvalue#", plan)) == 1


@pytest.mark.parametrize("query", [profiles.column_top_values, profiles.review_sample])
def test_rank_limit_is_applied_before_shuffle(spark, small_dir, capsys, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        capture_query_plan(query(spark, small_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        report.dense_grid,
        report.value_feed,
        audits.report_reconciliation,
        profiles.cross_source_variables,
        history.late_change_restatements,
        history.report_as_of,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, no_broadcast, capsys, query
):
    plan = capture_query_plan(query(spark, small_dir), capsys)
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )
