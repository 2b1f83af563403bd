from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from formgrid.llm.lines import find_duplicate_chunks, line_chunks, remove_repeated_lines
from formgrid.llm.queries import read, repeated_line_chunks
from formgrid.llm.rows import key_columns
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows


def generate_lines(rng: random.Random, n_lines: int) -> list[str]:
    return [generate_text(rng, 4) for _ in range(n_lines)]


def collect_chunks(docs, min_lines: int = 2) -> list[tuple]:
    rows = collect_sorted_rows(docs.select("doc_id", "text", line_chunks(min_lines)))
    return [
        (doc_id, text, [text.encode()[start:end].decode() for start, end, _ in chunks])
        for doc_id, text, chunks in sort_by_id(rows)
    ]


def reference_chunks(text: str, min_lines: int = 2, max_lines: int = 8) -> list[str]:
    lines = text.removesuffix("\n").split("\n")
    hashes = [xxhash.xxh3_64_intdigest(line.encode()) for line in lines]
    rolling_hashes = [
        None,
        *((a * 0x9E3779B97F4A7C15 + b) % 2**64 for a, b in pairwise(hashes)),
    ]
    boundaries = [
        i
        for i in range(min_lines, len(lines) - min_lines + 1)
        if i
        == min(range(i - min_lines + 1, i + min_lines), key=rolling_hashes.__getitem__)
    ]
    content_defined_spans = pairwise([0, *boundaries, len(lines)])
    chunk_starts = [
        i
        for start, end in content_defined_spans
        for i in range(start, end - min_lines + 1, max_lines)
    ]
    chunks = (
        "\n".join(lines[start:end])
        for start, end in pairwise([*chunk_starts, len(lines)])
    )
    return [chunk for chunk in chunks if not chunk.isspace()]


def reference_deduplicated_docs(docs) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sort_by_id(collect_sorted_rows(docs, "doc_id", "text")):
        chunks = reference_chunks(text)
        unseen_chunks = [chunk for chunk in dict.fromkeys(chunks) if chunk not in seen]
        seen.update(unseen_chunks)
        results.append(
            (doc_id, "\n".join(unseen_chunks) if unseen_chunks != chunks else text)
        )
    return results


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_text_and_are_shift_resistant(spark, min_lines):
    rng = random.Random(7)
    body = generate_lines(rng, 80)
    texts = [
        "\n".join(generate_lines(rng, n) + body + generate_lines(rng, 9 - n))
        for n in range(9)
    ]
    chunked_docs = collect_chunks(documents(spark, texts).coalesce(2), min_lines)
    for _, text, chunks in chunked_docs:
        assert "\n".join(chunks) == text and chunks == reference_chunks(text, min_lines)
        assert min(chunk.count("\n") + 1 for chunk in chunks) >= min_lines
    shared_chunks = set.intersection(*(set(chunks) for *_, chunks in chunked_docs))
    assert sum(chunk.count("\n") + 1 for chunk in shared_chunks) >= 80 - 8 * min_lines


def test_keeps_only_first_occurrence_of_duplicate_chunks(spark, no_broadcast):
    rng = random.Random(8)
    blocks = [generate_lines(rng, n) for n in (2, 9, 15, 30)]
    texts = [
        "\n".join(
            line
            for _ in range(3)
            for line in rng.choice([*blocks, generate_lines(rng, 3)])
        )
        for _ in range(60)
    ]
    docs = documents(
        spark, list(zip(rng.sample(range(99), 90), texts + texts[:1] * 30))
    )
    result = collect_sorted_rows(remove_repeated_lines(docs), "doc_id", "text")
    assert result == reference_deduplicated_docs(docs)
    assert {line for _, text in result for line in text.splitlines()} == {
        line for text in texts for line in text.splitlines()
    }


def test_shortens_run_of_identical_lines(spark):
    docs = documents(spark, ["\n".join(["Hello", *["buy now"] * 1000, "Bye"])])
    ((_, text),) = result = collect_sorted_rows(
        remove_repeated_lines(docs), "doc_id", "text"
    )
    assert result == reference_deduplicated_docs(docs) and text.count("buy now") < 3 * 8
    assert text.startswith("Hello\nbuy now") and text.endswith("Bye")


def test_deduplicates_chunks_across_different_texts_with_same_id(spark):
    rng = random.Random(10)
    shared_lines = generate_lines(rng, 30)
    texts = ["\n".join(generate_lines(rng, 4) + shared_lines) for _ in range(2)]
    result = collect_sorted_rows(
        remove_repeated_lines(documents(spark, [(1, text) for text in texts])), "text"
    )
    outcomes = {(text in texts, shared_lines[15] in text) for (text,) in result}
    assert outcomes == {(False, False), (True, True)}


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs = documents(spark, ["a\nb", "c\nd", "c\nd"])
    chunk_columns = {
        "size": F.lit(3),
        "start": F.lit(0),
        "end": F.lit(3),
        "hash": F.lit(7),
    }
    chunks = docs.select(
        *key_columns(),
        *(column.cast("long").alias(name) for name, column in chunk_columns.items()),
    )
    assert collect_sorted_rows(
        find_duplicate_chunks(docs, chunks), "rank", "spans"
    ) == [(2, ((0, 3),))]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_lines(random.Random(9), 20_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "one line"),
        (4, "one line"),
        (5, "\n \n\n"),
        (6, "\n \n\n"),
    ]
    unchanged_rows += [(7, "é\nb\n"), (7, "é\nb\n"), (8, "é\nB"), (9, long_text)]
    duplicate_rows = [(None, "é\nb"), (10, "é\nb\n"), (10, "é\nb\n"), (11, long_text)]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, unchanged_rows + duplicate_rows))
    )
    emptied_rows = [(doc_id, "") for doc_id, _ in duplicate_rows]
    assert to_multiset(result.select("doc_id", "text")) == Counter(
        unchanged_rows + emptied_rows
    )
    assert_columns_preserved(result, "removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_retained_and_removed_bytes_sum_to_input_size(spark, small_dir):
    docs = read(spark, small_dir)
    result = collect_sorted_rows(repeated_line_chunks(spark, small_dir))
    assert [row[:2] for row in result] == reference_deduplicated_docs(docs)
    sizes = [
        (doc_id, len(text.encode()) + n_removed)
        for doc_id, text, n_removed, _ in result
    ]
    assert sizes == collect_sorted_rows(docs.select("doc_id", F.octet_length("text")))
    assert any(n_spans for *_, n_spans in result)
