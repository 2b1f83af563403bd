"""Utilities for text spans, where ``start`` is zero-based and ``end`` is exclusive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from formgrid.llm.batches import to_list_array, to_struct_array

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Larger than any offset within a text.
_OWNER_STRIDE = 1 << 32


def build_span_lists(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_lists: int
) -> pa.Array:
    """Build a sorted span list for each parent index, merging overlapping and adjacent spans."""
    shift = parent_indices.astype(np.int64) * _OWNER_STRIDE
    starts = np.sort(starts + shift)
    ends = np.sort(ends + shift)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.concatenate([starts[:1], starts[gaps + 1]])
    ends = np.concatenate([ends[gaps], ends[-1:]])
    return to_list_array(
        to_struct_array(start=starts % _OWNER_STRIDE, end=ends % _OWNER_STRIDE),
        starts // _OWNER_STRIDE,
        n_lists,
    )


def merge_spans(spans: Column) -> Column:
    """Merge the overlapping and adjacent spans in an array and return them in sorted order."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        return build_span_lists(
            pc.list_parent_indices(span_lists).to_numpy(), starts, ends, len(span_lists)
        )

    return F.arrow_udf(merge_batch, SPANS_TYPE)(spans)


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from binary data. Data with null spans stays in the JVM."""

    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), None]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                remove_from_text(text, text_spans) if text_spans else None
                for text, text_spans in rows
            ],
            pa.binary(),
        )

    return F.coalesce(
        F.arrow_udf(remove_from_batch, "binary")(
            F.when(spans.isNotNull(), data), spans
        ),
        data,
    )
