from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from formgrid.operators.bounded import local_frame
from formgrid.operators.components import connected_components
from formgrid.operators.linkage import name_families
from formgrid.queries.models import linked_record_clusters, variable_name_families
from formgrid.session import overriding
from tests.support import to_multiset, make_input_df, collect_sorted_rows, run_sql


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def reference_name_clusters(counts: dict[str, int]) -> list[tuple]:
    def is_fuzzy_match(*names):
        a, b = (name.strip(" ").lower() for name in names)
        return a == b or (min(len(a), len(b)) >= 5 and edit_distance(a, b) == 1)

    clusters = reference_connected_components(
        counts, [pair for pair in combinations(counts, 2) if is_fuzzy_match(*pair)]
    )
    return sorted(
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    )


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, no_broadcast
):
    nodes = random.Random(1).sample(range(-(2**62), 2**62 - 1), 700)
    edges = [*pairwise(nodes[:400]), *((nodes[400], n) for n in nodes[400:600])]
    edges += pairwise(sorted(nodes[600:]))
    rows = [("s", a, b) for a, b in edges] + [("t", nodes[0], nodes[-1])]

    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        edges_df = local_frame(spark, rows, "source string, node bigint, other bigint")
        roots = collect_sorted_rows(
            connected_components(edges_df, ["source"], edges_per_task=32)
        )

    components = reference_connected_components(nodes, edges)
    expected = [
        ("s", node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert roots == [*sorted(expected), ("t", max(rows[-1][1:]), min(rows[-1][1:]))]


def test_struct_nodes_compare_field_by_field(spark):
    nodes = [(2, -5), (3, 0), (1, 7), (4, 0), (1, 4), (2, 9)]
    node_type = "struct<major: long, minor: long>"
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        edges_df = local_frame(
            spark, pairwise(nodes), f"node {node_type}, other {node_type}"
        )
        roots = collect_sorted_rows(connected_components(edges_df, edges_per_task=3))
    assert roots == [(node, (1, 4)) for node in sorted(nodes)[1:]]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_record_clusters_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    active_records_sql = (
        "SELECT source, id, code, identifier FROM case_records WHERE active = 1"
    )
    match_keys = {
        (source, record_id): {
            (key_type, key) for key_type, key in enumerate(identifiers) if key
        }
        for source, record_id, *identifiers in to_multiset(
            run_sql(active_records_sql, data_dir)
        )
    }
    persons = run_sql("SELECT source, record_id, email FROM record_persons", data_dir)
    for *record_key, email in to_multiset(persons):
        if tuple(record_key) in match_keys and "@" in (email or ""):
            match_keys[tuple(record_key)].add(("email", email.strip(" ").lower()))
    edges = [
        (a, b)
        for a, b in combinations(match_keys, 2)
        if a[0] == b[0] and match_keys[a] & match_keys[b]
    ]
    clusters = reference_connected_components(match_keys, edges)

    assert collect_sorted_rows(linked_record_clusters(spark, data_dir)) == sorted(
        (*record_key, min(cluster)[1], len(cluster))
        for record_key, cluster in clusters.items()
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_name_families_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    active_names_sql = (
        "SELECT name FROM record_attributes WHERE active = 1 AND name IS NOT NULL"
    )
    counts = Counter(run_sql(active_names_sql, data_dir)["name"].to_pylist())
    assert collect_sorted_rows(
        variable_name_families(spark, data_dir)
    ) == reference_name_clusters(counts)


def test_small_alphabet_names_link_at_edit_distance_one(spark):
    rng = random.Random(2)
    names = [
        "".join(rng.choices("aAb\U0001f600 ", k=rng.randint(3, 8))) for _ in range(250)
    ]
    attributes_df = make_input_df(
        spark, "record_attributes", [(1, "A", 1, "G", n, "", 1) for n in names]
    )
    assert collect_sorted_rows(name_families(attributes_df)) == reference_name_clusters(
        Counter(names)
    )


def test_names_are_not_truncated_at_nul_character(spark):
    names = ["ab\0cdef", "ab\0cdeg", "ab\0wxyz", "ab\0wxyy"]
    attributes_df = make_input_df(
        spark, "record_attributes", [(1, "A", 1, "G", n, "", 1) for n in names]
    )
    assert collect_sorted_rows(
        name_families(attributes_df), "variable", "family", "family_size"
    ) == [
        ("ab\0cdef", "ab\0cdef", 2),
        ("ab\0cdeg", "ab\0cdef", 2),
        ("ab\0wxyy", "ab\0wxyy", 2),
        ("ab\0wxyz", "ab\0wxyy", 2),
    ]
