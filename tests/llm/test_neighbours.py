from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from formgrid.llm.kdtree import KDTree
from formgrid.llm.neighbours import top_k
from formgrid.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from formgrid.llm.regions import Regions
from formgrid.operators.bounded import local_frame
from tests.llm.corpora import run_sql, with_conflicting_columns
from tests.support import to_multiset, collect_sorted_rows


def make_vectors_df(spark, rows, element_type="long"):
    return local_frame(spark, rows, f"vec_id long, embedding array<{element_type}>")


def reference_nearest_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


@pytest.mark.parametrize("width, largest", [(2, 3), (24, 1000), (3, 2**30)])
def test_top_k_matches_brute_force_with_ties_and_large_values(spark, width, largest):
    rng = random.Random(width)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(width)] for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(-900, 900), 600), vectors + vectors[:1] * 200))
    neighbours_df = top_k(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[::15]),
        7,
        50 * width,
        leaf_size=4,
    )
    assert collect_sorted_rows(neighbours_df) == reference_nearest_neighbours(
        rows, rows[::15], 7
    )


def test_bounds_and_score_threshold_prune_most_leaves():
    points = np.random.default_rng(0).normal(size=(8192, 3))
    tree = KDTree(np.arange(8192), points, leaf_size=16)
    queries = points[:20]
    query_ids = np.full(20, -1)
    ids, scores = tree.search(query_ids, queries, np.full(20, -np.inf), k=5)
    assert (ids == np.argsort(-queries @ points.T)[:, :5]).all()
    assert tree.leaves_scanned < 20 * tree.n_leaves / 10

    tree.leaves_scanned = 0
    tree.search(query_ids, queries, scores[:, 0] * 3, k=5)
    assert tree.leaves_scanned == 0


def test_clustered_queries_are_routed_to_few_shards_with_exact_results(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(16, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = (centres.repeat(256, axis=0) + rng.normal(0, 20, (4096, 8))).astype(int)
    rows = list(enumerate(points.tolist()))
    neighbours_df = top_k(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[::64]),
        5,
        8 * 100,
        leaf_size=16,
    )
    expected = reference_nearest_neighbours(rows, rows[::64], 5)
    assert collect_sorted_rows(neighbours_df) == expected

    regions = Regions(
        make_vectors_df(spark, rows), len(rows), 8, wanted=41, capacity=100
    )
    min_scores = np.array([score for _, rank, _, score in expected if rank == 5])
    n_routed = sum(
        len(routed_queries)
        for _, routed_queries in regions.within_reach(points[::64], min_scores)
    )
    assert n_routed < len(min_scores) * regions.n_shards / 3


def test_duplicate_vectors_are_distributed_across_shards(spark):
    regions = Regions(
        make_vectors_df(spark, [(n, [1, 2]) for n in range(900)]),
        900,
        2,
        9,
        capacity=100,
    )
    assert (
        np.bincount(regions.holding(np.arange(900), np.tile([1, 2], (900, 1)))).max()
        < 150
    )


def test_raises_when_score_overflows_int64(spark):
    large_vectors_df = make_vectors_df(spark, [(1, [2**32]), (2, [2**31])])
    with pytest.raises(PythonException, match="does not fit into 64 bits"):
        top_k(large_vectors_df, large_vectors_df, 1).collect()


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, -1.0])]
    ignored_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    ignored_rows += [(None, [9.0, 9.0]), valid_rows[0], (4, [7.0, 7.0])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid_rows + ignored_rows, "double")
    )
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df, 10)
    ) == reference_nearest_neighbours(valid_rows, valid_rows, 10)


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, empty_df, 3).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    result = nearest_embeddings(spark, small_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(result) == to_multiset(
        run_sql(NEAREST_EMBEDDINGS_SQL, small_dir, "embeddings")
    )
