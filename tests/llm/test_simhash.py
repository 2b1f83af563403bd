from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from formgrid.llm.hamming import (
    allocate_thresholds,
    partition_correlated_bits,
    find_hamming_pairs,
)
from formgrid.llm.queries import near_duplicate_groups, read
from formgrid.llm.simhash import drop_near_duplicates, group_near_duplicates
from formgrid.operators.bounded import local_frame
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {n: {n} for n in range(len(rows))}
    for a, b in combinations(groups, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    min_doc_ids = [
        min({rows[m][0] for m in groups[n]} - {None}, default=None) for n in groups
    ]
    return [
        (row[0], code, group_id)
        for row, code, group_id in zip(rows, fingerprints, min_doc_ids)
    ]


@pytest.mark.parametrize(
    "distance, bucket_pairs", [(0, 10**6), (2, 10**6), (2, 3000), (4, 10**6)]
)
def test_hamming_pairs_match_brute_force(spark, no_broadcast, distance, bucket_pairs):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    codes = {rng.getrandbits(11) << 53 | 12345 for _ in range(300)}
    for centre in centres + centres[2:3] * 40:
        bit_flips = (rng.sample(range(64), rng.randint(0, 4)) for _ in range(12))
        codes.update(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips)

    codes_df = local_frame(spark, [(signed(code),) for code in codes], "code long")
    matching_pairs = (
        pair
        for pair in combinations(codes, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = {
        tuple(sorted(map(signed, pair), reverse=True)) for pair in matching_pairs
    }
    assert (
        set(to_multiset(find_hamming_pairs(codes_df, distance, bucket_pairs)))
        == expected
    )


def test_bucket_splitting_preserves_code_labels(spark):
    rng = random.Random(5)
    labelled_codes = [
        (rng.randrange(9), code << 56) for code in rng.sample(range(128), 60)
    ]
    codes_df = local_frame(spark, labelled_codes, "rank long, code long")
    pairs = combinations(sorted(labelled_codes, reverse=True), 2)
    expected = {(a, b) for a, b in pairs if (a[1] ^ b[1]).bit_count() <= 2}
    assert (
        set(
            to_multiset(
                find_hamming_pairs(codes_df, 2, bucket_pairs=3000, labels=["rank"])
            )
        )
        == expected
    )


def test_thresholds_minimise_cost_without_missing_pairs():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 0).all() and thresholds.min() == -1
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for code, code_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(4), allocation, code].sum() for allocation in valid_allocations
        )
        assert costs[range(4), code_thresholds + 1, code].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2000, 65))
    correlated_bits = list(range(2, 64, 4))
    bits[:, correlated_bits], bits[:, 64] = bits[:, [2]], 1
    partitions = partition_correlated_bits(bits.T @ bits, 3)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert set(correlated_bits) <= set(partitions[0])


def test_handles_edge_case_rows(spark, no_broadcast):
    rng = random.Random(6)
    long_text = generate_text(rng, 20_000)
    text = generate_text(rng, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one\x0b"),
        (6, "É b"),
        (7, "é b"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, text),
        (10, text),
        (10, generate_text(rng, 50)),
    ]
    rows += [
        (None, text),
        (None, "alone with no id"),
        *((n, "a b\nc d") for n in range(20, 60)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    expected = [
        (doc_id, signed(code), group_id)
        for doc_id, code, group_id in reference_duplicate_groups(rows)
    ]
    assert to_multiset(group_near_duplicates(docs)) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        4,
        6,
        7,
        8,
        10,
        10,
        20,
    ]
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    groups = reference_duplicate_groups(
        collect_sorted_rows(read(spark, small_dir), "doc_id", "text")
    )
    assert any(doc_id != group_id for doc_id, _, group_id in groups)
    assert collect_sorted_rows(near_duplicate_groups(spark, small_dir)) == [
        (doc_id, f"{code:016x}", group_id) for doc_id, code, group_id in groups
    ]
