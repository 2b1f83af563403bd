"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before comparison, so any number of exact copies costs one row.
Duplicate groups are the connected components of the pairs found by :mod:`formgrid.llm.hamming`.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.batches import (
    map_text_batches,
    lengths_to_parent_indices,
    concat_ranges,
    split_words,
    build_translation_table,
)
from formgrid.llm.hamming import find_hamming_pairs
from formgrid.llm.rows import KEY, MAX_RANK, rank_to_doc_id, key_columns
from formgrid.operators.components import connected_components
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import stage

SEED = 42

_WORD_TABLE = build_translation_table(string.whitespace.encode())
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``, setting each bit found in over half of its shingle hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all the words of a shorter text. Repeated shingles count every time, and the
    hash is XXH64 with :data:`SEED`. A text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_text_batches(partial(_compute_fingerprints, shingle_words), "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, ignoring other columns.

    Fingerprints are connected when they differ in at most ``max_distance`` bits, and a component is
    identified by its smallest id. Null and empty texts have fingerprint 0, which matches like any
    other. ``component_id`` is null only if all ids in the component are null. Duplicate rows are
    preserved, long texts are hashed in full, and empty input produces no rows.
    """
    fingerprints = _stage_fingerprints(docs, shingle_words)
    first_docs = _first_doc_per_fingerprint(fingerprints)
    candidate_roots = first_docs.select("fingerprint", "rank").union(
        _find_duplicate_fingerprints(first_docs, max_distance, ["rank"])
    )
    components = candidate_roots.groupBy("fingerprint").agg(
        rank_to_doc_id(F.min("rank")).alias("component_id")
    )
    doc_fingerprints = fingerprints.select(
        rank_to_doc_id("rank").alias("doc_id"), "fingerprint"
    )
    return lookup_join(doc_fingerprints, components, ["fingerprint"]).select(
        *doc_fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per component of :func:`group_near_duplicates`, with its columns unchanged.

    The row with the smallest id is kept. Ties, including duplicate rows, are broken by a row hash.

    A near duplicate no longer matches its original once their shared lines have been removed. To
    handle this, pass the documents from before line removal as ``uncut``. Each row then also gets the
    fingerprint of the ``uncut`` text that has the same id and contains its first line, and is kept
    only if it ranks first in the components of both fingerprints.
    """
    if uncut is None:
        fingerprints = _stage_fingerprints(docs, shingle_words)
    else:
        fingerprints = _with_uncut_fingerprints(docs, uncut, shingle_words)
    first_docs = _first_doc_per_fingerprint(fingerprints)
    representatives = first_docs.join(
        _find_duplicate_fingerprints(first_docs, max_distance, KEY),
        "fingerprint",
        "left_anti",
    )
    duplicate_keys = (
        fingerprints.join(representatives, fingerprints.columns, "left_anti")
        .select(*KEY)
        .distinct()
    )
    representatives = representatives.join(duplicate_keys, KEY, "left_anti").select(
        *KEY
    )
    keyed_docs = docs.select(*key_columns(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    ranked_docs = keyed_docs.join(representatives, KEY, "left_semi").withColumn(
        "place", row_number
    )
    return ranked_docs.filter(F.col("place") == 1).select("row.*")


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        *key_columns(), simhash(shingle_words).alias("fingerprint")
    )
    return stage(fingerprints, "fingerprints")


def _with_uncut_fingerprints(
    docs: DataFrame, uncut: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the current and original fingerprints for each row key.

    Documents found only in ``uncut`` still connect other documents, but rank last.
    """
    fingerprint = simhash(shingle_words).alias("fingerprint")
    line_pattern = r"[^\n]+"
    first_line_hash = F.xxhash64(F.regexp_extract("text", line_pattern, 0)).alias(
        "line"
    )
    line_hashes = F.transform(
        F.array_remove(F.split("text", "\n"), ""), lambda line: F.xxhash64(line)
    )
    current = stage(
        docs.select(*key_columns(), fingerprint, first_line_hash), "fingerprints"
    )
    original = uncut.select(
        key_columns()[0], fingerprint, F.array_distinct(line_hashes).alias("lines")
    )
    original = stage(original, "fingerprints")

    original_lines = original.select(
        "rank", "fingerprint", F.explode("lines").alias("line")
    )
    matched_originals = (
        current.drop("fingerprint").distinct().join(original_lines, ["rank", "line"])
    )
    sentinel_key = dict.fromkeys(KEY, F.lit(MAX_RANK))
    connector_nodes = (
        original.select("fingerprint").distinct().withColumns(sentinel_key)
    )
    return stage(
        current.unionByName(matched_originals)
        .drop("line")
        .unionByName(connector_nodes),
        "fingerprints",
    )


def _first_doc_per_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key."""
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min(F.struct(*KEY)).alias("first")
    )
    return stage(first_docs.select("fingerprint", "first.*"), "fingerprints")


def _find_duplicate_fingerprints(
    first_docs: DataFrame, max_distance: int, order_cols: list[str]
) -> DataFrame:
    """Return each non-root ``fingerprint`` with the ``rank`` of its component's root.

    Nodes are ordered by ``order_cols``, so a component's root is its first document.
    """
    codes = first_docs.select(F.col("fingerprint").alias("code"), *order_cols)
    roots = connected_components(
        find_hamming_pairs(codes, max_distance, labels=order_cols)
    )
    return roots.select(F.col("node.code").alias("fingerprint"), "root.rank")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    data, word_offsets, text_offsets = split_words(texts, _WORD_TABLE)
    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = lengths_to_parent_indices(n_shingles)
    first_words = concat_ranges(text_offsets[:-1], n_shingles)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[
            np.minimum(first_words + shingle_words, text_offsets[text_indices + 1])
        ]
        - 1
    )

    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(data[start:end], SEED)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_words)).view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = 256 * text_indices
    histograms = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts))
        for byte_values in hash_bytes.T
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )
