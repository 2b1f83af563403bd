from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from formgrid.llm import passages
from formgrid.llm.passages import remove_repeated_passages
from formgrid.llm.queries import read, repeated_passages
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows


def reference_passage_results(rows: list[tuple], length: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sort_by_id(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + length], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        removed_spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, text, removed_spans, retained_bytes))
    return results


def generate_overlapping_docs() -> list[tuple]:
    rng = random.Random(3)
    shared_passages = [generate_text(rng, n_words) for n_words in (5, 7, 8, 20, 90)]
    texts = [
        "".join(
            rng.choice([*shared_passages, generate_text(rng, 6)])[rng.randrange(9) :]
            for _ in range(4)
        )
        for _ in range(80)
    ]
    texts += [shared_passages[-1]] * 40 + [
        "a" * 700,
        "b" + "a" * 60,
        "\0" * 90,
        "\0" * 55,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "length, shard_bytes, crowd",
    [(50, 1 << 22, 8192), (50, 3000, 8192), (50, 3000, 4), (3, 9000, 50)],
)
def test_matches_brute_force_regardless_of_sharding(
    spark, no_broadcast, length, shard_bytes, crowd
):
    rows = generate_overlapping_docs()
    result = remove_repeated_passages(
        documents(spark, rows), length, shard_bytes, crowd
    )
    assert to_multiset(result) == Counter(reference_passage_results(rows, length))


def test_two_hop_anchor_routing_matches_brute_force(spark):
    rows = generate_overlapping_docs()
    result = remove_repeated_passages(
        documents(spark, rows), shard_bytes=1500, crowd=4, fan_out=4
    )
    assert to_multiset(result) == Counter(reference_passage_results(rows, 50))


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    def hash_first_byte(data, length):
        return np.frombuffer(data, np.uint8).astype(np.uint64) % 3

    monkeypatch.setattr(passages, "_least_hashes", hash_first_byte)
    rows = generate_overlapping_docs()[::4]
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=4000)
    assert to_multiset(result) == Counter(reference_passage_results(rows, 50))


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    passage = "0123456789" * 5
    other_text = generate_text(rng, 30)
    long_text = generate_text(rng, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, passage[:25]),
        (4, passage[25:]),
        (5, passage + "-" + passage),
    ]
    rows += [
        (6, passage[:49]),
        (7, f"é{passage}é"),
        (7, f"é{passage}é"),
        (None, other_text),
    ]
    rows += [
        (8, other_text),
        (8, other_text + "!"),
        (9, long_text),
        (10, "new " + long_text[1000:]),
    ]
    result = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))

    actual = to_multiset(result.select("doc_id", "text", "removed", "kept"))
    assert actual == Counter(reference_passage_results(rows, 50))
    assert {row[0] for row in actual if row[2]} == {7, 10, None}
    assert_columns_preserved(result, "removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_digests_match_brute_force(spark, small_dir):
    expected = []
    for doc_id, text, removed_spans, retained_bytes in reference_passage_results(
        collect_sorted_rows(read(spark, small_dir), "doc_id", "text"), 50
    ):
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, size, size - len(retained_bytes), len(removed_spans), digest)
        )
    assert collect_sorted_rows(repeated_passages(spark, small_dir)) == expected
