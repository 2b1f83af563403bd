"""Compute connected components in a number of iterations logarithmic in path length.

Uses the large-star and small-star operations from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Before each iteration, every task contracts its local edges,
like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.operators.skew import lookup_join, with_group_aggregates
from formgrid.storage.scratch import stage, staged

EDGES_PER_TASK = 500_000


def star_edges(
    members: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Link each ``node`` to the minimum node with the same key, avoiding pairwise edges."""
    linked = with_group_aggregates(
        members, [*scope, *keys], ["node"], other=(F.min, "node")
    )
    return linked.filter(F.col("node") != F.col("other")).select(
        *scope, "node", "other"
    )


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node of the ``(node, other)`` edges to ``root``, its component's minimum node.

    Roots and isolated nodes are omitted. Nodes are matched only within the same ``scope`` and
    may be flat structs, which compare field by field. Each task contracts about
    ``edges_per_task`` edges at a time.
    """
    with ExitStack() as cleanup_stack:
        edges = cleanup_stack.enter_context(
            staged(_orient_edges(edges, scope), "edges")
        )
        # The edge count never grows, so this task count is enough for every iteration.
        n_tasks = edges.count() // edges_per_task + 1
        while True:
            stars = _contract_edges_locally(
                edges.coalesce(n_tasks), scope, edges_per_task
            )
            with staged(stars, "edges") as contracted:
                cleanup_stack.close()
                if _has_converged(contracted, scope):
                    return stage(contracted.withColumnRenamed("other", "root"), "roots")
                relinked = cleanup_stack.enter_context(
                    staged(_large_star(contracted, scope), "edges")
                )
                edges = _orient_edges(_small_star(relinked, scope), scope)


def _orient_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Direct edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(*scope, *endpoints)
        .distinct()
    )


def _with_min_neighbour(
    df: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    min_neighbours = edges.groupBy(*scope, "node").agg(F.min("other").alias("least"))
    joined = lookup_join(df, min_neighbours, [*scope, "node"], "left")
    return joined.withColumn("least", F.coalesce("least", "node"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        *scope, F.col("other").alias("node"), F.col("node").alias("other")
    )
    relinked = _with_min_neighbour(reversed_edges, edges, scope).select(
        *scope, "other", "least"
    )
    return relinked.toDF(*scope, "node", "other").distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    src_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = _with_min_neighbour(edges, edges, scope)
    return joined.select(*scope, src_node.alias("node"), F.col("least").alias("other"))


def _has_converged(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Check whether every component is a star: each node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        *scope, F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*scope, "end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def _contract_edges_locally(
    edges: DataFrame, scope: Sequence[str], chunk_size: int
) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges into stars, preserving connectivity."""

    def contract_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        sides = [chunk.select([*scope, side]) for side in ("node", "other")]
        endpoints = pa.concat_tables(
            [side.rename_columns([*scope, "node"]) for side in sides],
            promote_options="default",
        )
        node_ids = np.zeros(len(endpoints), np.uint64)
        for column in endpoints.flatten().columns:
            ranks = pc.rank(column, tiebreaker="dense").to_numpy()
            sort_keys = (
                node_ids.astype(np.uint64) * np.uint64(len(endpoints) + 1) + ranks
            )
            _, first_idx, node_ids = np.unique(
                sort_keys, return_index=True, return_inverse=True
            )
        nodes = endpoints.take(first_idx)
        left, right = np.split(node_ids, 2)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            a, b = root[left], root[right]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
        linked = nodes.append_column("other", nodes["node"].take(root))
        return linked.filter(root != np.arange(len(nodes))).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield from contract_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from contract_chunk(pa.Table.from_batches(buffer))

    return edges.sortWithinPartitions(*scope, "other").mapInArrow(
        contract_partition, edges.schema
    )
