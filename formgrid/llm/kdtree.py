"""A KD-tree for best-first maximum inner product search over one shard of vectors."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from formgrid.llm.batches import find_run_starts

NO_ID = np.iinfo(np.int64).max

# Doubles add and multiply integers exactly below this limit.
_MAX_EXACT_DOUBLE = 2.0**53


def lowest(dtype: np.dtype) -> int | float:
    """Return the lowest possible score for ``dtype``."""
    return np.iinfo(dtype).min if np.issubdtype(dtype, np.integer) else -np.inf


class KDTree:
    """A complete binary tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    Each node is split at the median of its widest dimension and stores the minimum bounding box of
    its vectors. A leaf holds between ``leaf_size`` and ``2 * leaf_size`` vectors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.n_leaves = 1 << max((len(ids) // leaf_size).bit_length() - 1, 0)
        self._low, self._high = np.zeros((2, 2 * self.n_leaves, vectors.shape[1]))
        self._leaves = {}
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2 * self.n_leaves):
            rows = rows_by_node.pop(node)
            node_vectors = vectors[rows]
            self._low[node], self._high[node] = node_vectors.min(
                axis=0
            ), node_vectors.max(axis=0)
            if node >= self.n_leaves:
                self._leaves[node] = ids[rows], node_vectors
                continue
            split_dim = (self._high[node] - self._low[node]).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(node_vectors[:, split_dim], mid)]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows[:mid], rows[mid:]
        self.leaves_scanned = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores at or above its minimum score, best first.

        A query excludes its own id, ties go to the smaller id, and unused slots hold :data:`NO_ID`.
        Queries advance in lockstep: each expands its frontier node with the highest upper bound,
        and stops once that bound falls below its kth score.
        """
        ids = np.full((len(queries), k), NO_ID)
        scores = np.repeat(min_scores[:, None], k, axis=1)
        frontier = np.full((len(queries), 2 * self.n_leaves), -np.inf)
        frontier[:, 1] = np.inf

        float_queries = queries.astype(float)
        max_abs_scores = np.abs(float_queries) @ np.maximum(
            -self._low[1], self._high[1]
        )
        is_integer = np.issubdtype(queries.dtype, np.integer)
        needs_exact = is_integer and max_abs_scores.max(initial=0) >= _MAX_EXACT_DOUBLE
        tolerance = (
            4
            * float_queries.shape[1]
            * np.finfo(float).eps
            * max_abs_scores
            * (needs_exact or not is_integer)
        )

        active = np.arange(len(queries))
        while True:
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes] + tolerance[active]
            can_improve = (bounds > -np.inf) & (bounds >= scores[active, -1])
            active = active[can_improve]
            nodes = nodes[can_improve]
            if not len(active):
                return ids, scores
            frontier[active, nodes] = -np.inf

            is_internal = nodes < self.n_leaves
            for child in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                node_queries = float_queries[active[is_internal]]
                corners = np.where(
                    node_queries > 0, self._high[child], self._low[child]
                )
                frontier[active[is_internal], child] = (node_queries * corners).sum(
                    axis=1
                )

            by_leaf = np.flatnonzero(~is_internal)[np.argsort(nodes[~is_internal])]
            self.leaves_scanned += len(by_leaf)
            for start, end in pairwise(
                [*find_run_starts(nodes[by_leaf]), len(by_leaf)]
            ):
                rows = active[by_leaf[start:end]]
                leaf_ids, vectors = self._leaves[nodes[by_leaf[start]]]
                products = float_queries[rows] @ vectors.T.astype(float)
                products = (
                    _compute_exact_products(queries[rows], vectors, products)
                    if needs_exact
                    else products.astype(scores.dtype)
                )
                is_candidate = (products >= scores[rows, -1:]) & (
                    leaf_ids != query_ids[rows, None]
                )
                if is_candidate.any():
                    query_indices, vector_indices = np.nonzero(is_candidate)
                    ids[rows], scores[rows] = _merge_top_k(
                        ids[rows],
                        scores[rows],
                        query_indices,
                        leaf_ids[vector_indices],
                        products[is_candidate],
                    )


def _compute_exact_products(
    queries: np.ndarray, vectors: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Compute integer products too large for doubles, checking against ``estimates`` to detect overflow."""
    products = queries @ vectors.T
    if (np.abs(products - estimates) > 2.0**63).any():
        raise OverflowError(
            "a score does not fit into 64 bits; scale the vectors down or use doubles"
        )
    return products


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    row_indices: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new entries into the rows given by ``row_indices``, keeping each row's top k."""
    n_rows, k = ids.shape
    row_indices = np.append(np.repeat(np.arange(n_rows), k), row_indices)
    ids = np.append(ids, new_ids)
    scores = np.append(scores, new_scores)
    order = np.lexsort([~ids, scores, -row_indices])[::-1]
    top_k = order[find_run_starts(row_indices[order])[:, None] + np.arange(k)]
    return ids[top_k], scores[top_k]
