"""Corpus-wide deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at every line break where
that hash is a local minimum. Boundaries therefore depend only on a few neighbouring lines, so the
interior of a repeated sequence splits into the same chunks wherever it appears. Chunks are counted
by hash, and only candidate duplicates are shuffled with their bytes for an exact comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formgrid.llm import spans
from formgrid.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from formgrid.llm.rows import (
    KEY,
    join_results,
    key_columns,
    temp_column_name,
    stage_with_shuffle_cleanup,
    text_bytes,
)
from formgrid.operators.skew import lookup_join
from formgrid.storage.scratch import staged

_CHUNKS_SCHEMA = "array<struct<start: long, end: long, hash: long>>"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def line_chunks(min_lines: int = 2, max_lines: int = 8) -> Column:
    """Split ``text`` into chunks, returning the UTF-8 byte span and hash of each.

    A chunk has at least ``min_lines`` lines, and ``2 * min_lines - 1`` on average. Where the hash
    yields no boundary (e.g. among identical lines), one is forced every ``max_lines`` lines unless
    that would leave too short a chunk. Lines are split on line feeds, and spans exclude the trailing
    one. Texts with fewer than ``min_lines`` lines and whitespace-only chunks are skipped.
    """
    if not 2 <= min_lines <= max_lines:
        raise ValueError("min_lines must be at least 2, and at most max_lines")
    return map_text_batches(
        partial(_split_into_chunks, min_lines, max_lines), _CHUNKS_SCHEMA
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, max_lines: int = 8
) -> DataFrame:
    """Remove exact duplicate chunks (see :func:`line_chunks`) from ``text``.

    Keeps the first occurrence, ordered by ``doc_id`` and then position. Adds ``removed``, the
    removed byte spans of the original text. The remaining lines keep their order and line breaks.

    Null, empty and single-line texts are unchanged, and a text whose lines are all removed becomes
    empty. Different texts with the same id are ordered by hash; duplicate rows count as one
    document. See :mod:`formgrid.llm` for the handling of null ids, long texts, column name
    collisions and empty tables.
    """
    size = F.octet_length("text").alias("size")
    chunked_docs = docs.select(
        *key_columns(), size, line_chunks(min_lines, max_lines).alias("chunks")
    )
    with staged(chunked_docs, "chunks") as staged_docs:
        chunks = staged_docs.select(*KEY, "size", F.inline("chunks"))
        duplicates = stage_with_shuffle_cleanup(
            find_duplicate_chunks(docs, chunks), "chunks"
        )

    result_col = temp_column_name()
    removed_spans = F.col(result_col)["spans"]
    deduped_text = spans.remove_spans(F.col("text").cast("binary"), removed_spans).cast(
        "string"
    )
    outputs = {"text": deduped_text, "removed": spans.spans_or_empty(removed_spans)}
    return (
        join_results(docs, duplicates, result_col).withColumns(outputs).drop(result_col)
    )


def find_duplicate_chunks(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return, per document, the ``spans`` of chunks that are byte-identical to an earlier chunk."""
    hash_counts = chunks.groupBy("hash").count()
    duplicate_hashes = hash_counts.filter(F.col("count") > 1).select("hash")
    candidates = lookup_join(chunks, duplicate_hashes, ["hash"], "left_semi")
    candidate_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    candidates_by_doc = candidates.groupBy(*KEY).agg(
        F.max("size").alias("size"), candidate_spans
    )

    texts = docs.select(*key_columns(), text_bytes().alias("text")).join(
        candidates_by_doc, KEY
    )
    chunk_bytes = F.arrow_udf(_read_spans, "array<binary>")("text", "spans").alias(
        "bytes"
    )
    exploded = texts.select(*KEY, "spans", chunk_bytes).select(
        *KEY, F.inline(F.arrays_zip("spans", "bytes"))
    )
    first_seen = exploded.groupBy("bytes").agg(
        F.min(F.struct(*KEY, "spans")).alias("first")
    )
    retained = (
        first_seen.select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_list("spans").alias("staying"))
    )

    duplicate_spans = F.array_except("spans", spans.spans_or_empty(F.col("staying")))
    affected_docs = candidates_by_doc.join(retained, KEY, "left").filter(
        F.size(duplicate_spans) > 0
    )
    return affected_docs.select(
        *KEY, _include_line_feeds(duplicate_spans, F.col("size")).alias("spans")
    )


def _include_line_feeds(chunks: Column, text_size: Column) -> Column:
    """Merge adjacent chunks and add the trailing line feed, or the leading one at end of text."""

    def fit_to_text(span: Column) -> Column:
        start = F.greatest(
            span["start"] - (span["end"] > text_size).cast("long"), F.lit(0)
        )
        return F.struct(
            start.alias("start"), F.least(span["end"], text_size).alias("end")
        )

    extended = F.transform(
        chunks, lambda chunk: chunk.withField("end", chunk["end"] + 1)
    )
    return F.transform(spans.merge_spans(extended), fit_to_text)


def _read_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), span_lists.to_pylist())
    span_bytes = [
        [text[span["start"] : span["end"]] for span in doc_spans]
        for text, doc_spans in rows
    ]
    return pa.array(span_bytes, pa.list_(pa.binary()))


def _split_into_chunks(min_lines: int, max_lines: int, texts: list[bytes]) -> pa.Array:
    lines_by_doc = [text.removesuffix(b"\n").split(b"\n") for text in texts]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    n_lines = np.array(list(map(len, lines_by_doc)))
    line_to_doc = lengths_to_parent_indices(n_lines)
    doc_starts = lengths_to_offsets(n_lines)
    line_numbers = np.arange(len(lines)) - doc_starts[line_to_doc]
    fits_min_chunk = n_lines[line_to_doc] - line_numbers >= min_lines

    # Each rolling hash covers a line and its predecessor, so it identifies the break between them.
    line_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)
    )
    rolling = np.roll(line_hashes, 1) * _HASH_BASE + line_hashes
    is_local_min = line_numbers >= min_lines
    for shift in range(1, min_lines):
        is_local_min &= (rolling < np.roll(rolling, shift)) & (
            rolling <= np.roll(rolling, -shift)
        )

    def get_end_lines(start_lines: np.ndarray) -> np.ndarray:
        return np.minimum(
            np.append(start_lines, len(lines))[1:],
            doc_starts[line_to_doc[start_lines] + 1],
        )

    start_lines = np.flatnonzero(fits_min_chunk & (is_local_min | (line_numbers == 0)))
    n_parts = (get_end_lines(start_lines) - start_lines - min_lines) // max_lines + 1
    start_lines = np.repeat(start_lines, n_parts) + max_lines * concat_ranges(
        np.zeros_like(start_lines), n_parts
    )
    doc_idx = line_to_doc[start_lines]
    end_lines = get_end_lines(start_lines)
    offsets = lengths_to_offsets([len(line) + 1 for line in lines])
    starts = offsets[start_lines] - offsets[doc_starts[doc_idx]]
    ends = offsets[end_lines] - offsets[doc_starts[doc_idx]] - 1
    chunk_bytes = [
        texts[i][start:end]
        for i, start, end in zip(doc_idx.tolist(), starts.tolist(), ends.tolist())
    ]
    chunk_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunk_bytes), np.uint64, len(chunk_bytes)
    )
    has_content = ~np.fromiter(map(bytes.isspace, chunk_bytes), bool, len(chunk_bytes))
    chunks = to_struct_array(
        start=starts, end=ends, hash=chunk_hashes.view(np.int64)
    ).filter(has_content)
    return to_list_array(chunks, doc_idx[has_content], len(texts))
