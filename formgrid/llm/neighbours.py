"""Exact top-k inner product search, with one KD-tree per shard of vectors.

Vectors are partitioned by the top-level median splits of the space, so each shard has its own
bounding box. A query first searches its most promising shard (``home``). Its kth score there becomes
a lower bound (``floor``): the query is routed only to the other shards whose boxes can reach that
score, and they return only the vectors that do. Queries are shuffled and streamed through each tree
in serialized blocks, so neither side is broadcast or held entirely in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from formgrid.llm.batches import find_run_starts
from formgrid.llm.kdtree import NO_ID, KDTree, lowest
from formgrid.llm.regions import Regions, to_padded_matrix
from formgrid.session import get_shuffle_partitions
from formgrid.storage.scratch import stage

_QUERY_BATCH_SIZE = 4096
_BLOCKS_SCHEMA = "shard long, asking boolean, records binary"


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_cells: int = 4 << 20,
    leaf_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and an ``embedding`` array; other columns are ignored. Integer
    arrays produce exact long scores, and the job fails if a computed score overflows; other types
    produce doubles. Normalise the vectors for cosine similarity. A shard holds up to about
    ``shard_cells`` vector components.

    A query never matches its own id, ties go to the smaller id, and all candidates are returned if
    there are fewer than ``k``. Shorter vectors are zero-padded. Rows with a null id, a null vector
    or a null or non-finite component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Returns no rows if either table is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    sql_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, queries = (
        stage(_clean_vectors(df, sql_type), "vectors") for df in (vectors, queries)
    )
    n_dims = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    n_vectors = vectors.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_vectors * n_dims // shard_cells + 1, min(n_cores, n_vectors // leaf_size)
    )

    regions = Regions(
        vectors, n_vectors, n_dims, n_shards, max(shard_cells // n_dims, 1)
    )
    numpy_type = np.int64 if sql_type == "long" else np.float64
    record = np.dtype(
        [("id", np.int64), ("floor", numpy_type), ("vector", numpy_type, (n_dims,))]
    )
    vector_blocks = vectors.mapInArrow(
        partial(_partition_vectors, regions, record), _BLOCKS_SCHEMA
    )
    n_partitions = min(
        4 * regions.n_shards + 1, get_shuffle_partitions(vectors.sparkSession)
    )

    def search(query_df: DataFrame) -> DataFrame:
        return (
            vector_blocks.union(
                query_df.mapInArrow(
                    partial(_route_queries, regions, record), _BLOCKS_SCHEMA
                )
            )
            .repartition(n_partitions, "shard")
            .sortWithinPartitions("shard", "asking")
            .mapInArrow(
                partial(_search_shards, k, record, leaf_size),
                f"query_id long, vec_id long, score {sql_type}",
            )
        )

    def assign_home_shards(ids: pa.Array, embeddings: pa.Array) -> pa.Array:
        return pa.array(
            regions.most_promising(ids.to_numpy(), to_padded_matrix(embeddings, n_dims))
        )

    home_shard = F.arrow_udf(assign_home_shards, "long")("vec_id", "embedding")
    queries = stage(queries.withColumn("home", home_shard), "vectors")
    home_results = stage(search(queries), "neighbours")
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    lower_bounds = home_results.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score
    )
    bounded_queries = queries.join(lower_bounds, "vec_id", "left")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = home_results.union(search(bounded_queries)).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    min_embedding = F.min(F.col("embedding").cast(f"array<{sql_type}>")).alias(
        "embedding"
    )
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_embedding
    )


def _partition_vectors(
    regions: Regions, record: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = _records(batch, record)
        yield _serialize_blocks(
            regions.holding(records["id"], records["vector"]), False, records
        )


def _route_queries(
    regions: Regions, record: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route queries to their ``home`` shard or, given a ``floor``, to others that can reach it."""
    for batch in batches:
        for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
            rows = batch.slice(offset, _QUERY_BATCH_SIZE)
            records = _records(rows, record)
            home_shards = rows["home"].to_numpy()
            if "floor" not in rows.column_names:
                yield _serialize_blocks(home_shards, True, records)
                continue
            records["floor"] = rows["floor"].fill_null(lowest(record["floor"]))
            for shard, query_idx in regions.within_reach(
                records["vector"], records["floor"]
            ):
                if len(query_idx := query_idx[home_shards[query_idx] != shard]):
                    yield _serialize_blocks(
                        np.full(len(query_idx), shard), True, records[query_idx]
                    )


def _records(batch: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    records = np.empty(len(batch), record)
    records["id"], records["floor"] = batch["vec_id"], lowest(record["floor"])
    records["vector"] = to_padded_matrix(batch["embedding"], *record["vector"].shape)
    return records


def _serialize_blocks(
    shards: np.ndarray, is_query: bool, records: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard, with its records serialized as bytes."""
    order = np.argsort(shards, kind="stable")
    run_starts = find_run_starts(shards[order])
    payloads = [
        records[order[start:end]].tobytes()
        for start, end in pairwise([*run_starts, len(order)])
    ]
    routing_columns = {
        "shard": shards[order[run_starts]],
        "asking": np.full(len(run_starts), is_query),
    }
    return pa.record_batch(
        routing_columns | {"records": pa.array(payloads, pa.binary())}
    )


def _search_shards(
    k: int, record: np.dtype, leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and query each shard's KD-tree. A shard's vectors must precede its queries."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    tree_shard = tree = None
    for (shard, is_query), group in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        blocks = (np.frombuffer(row[2].as_py(), record) for row in group)
        if not is_query:
            records = np.concatenate(list(blocks))
            tree_shard, tree = shard, KDTree(
                records["id"], records["vector"], leaf_size
            )
        elif tree_shard == shard:
            yield from (
                _query_tree(tree, queries, k) for queries in _coalesce_blocks(blocks)
            )


def _coalesce_blocks(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Merge small blocks into larger ones, since each search step is vectorized over a block."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        if (n_buffered := n_buffered + len(block)) >= _QUERY_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _query_tree(tree: KDTree, queries: np.ndarray, k: int) -> pa.RecordBatch:
    ids, scores = tree.search(queries["id"], queries["vector"], queries["floor"], k)
    columns = {
        "query_id": np.repeat(queries["id"], k),
        "vec_id": ids.ravel(),
        "score": scores.ravel(),
    }
    return pa.record_batch(columns).filter(ids.ravel() != NO_ID)
