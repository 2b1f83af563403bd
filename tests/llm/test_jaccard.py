from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from formgrid.llm import jaccard
from formgrid.llm.jaccard import count_similar, group_similar, join_similar
from formgrid.llm.queries import read, similar_document_groups
from formgrid.llm.shingles import ShinglingConfig, choose_min_matches
from tests.llm.corpora import (
    documents,
    sort_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(b" ".join(words[i : i + width]) for i in starts)


def reference_similar_pairs(sets: list[frozenset], threshold: Fraction) -> list[tuple]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    candidates = (
        (a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n
    )
    return [pair for pair in candidates if pair[2] >= threshold * pair[3]]


def reference_duplicate_groups(
    rows: list[tuple], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> Counter:
    rows = sort_by_id(rows)
    sets, roots = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for a, b, *_ in reference_similar_pairs(sets, threshold):
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    return Counter(
        (row[0], len(s), rows[root][0]) for row, s, root in zip(rows, sets, roots)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2), "a b"
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int, n_texts: int) -> list[str]:
    """Generate texts by chaining random edits, so many pairs fall close to any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(rng, n) for n in (3, 9, 30, 60, 60, 150)]
    while len(texts) < n_texts:
        texts.append(edited(rng, rng.choice(texts), rng.randint(0, 3)))
    return rng.sample(texts, n_texts)


@pytest.mark.parametrize(
    "shingling",
    [
        ShinglingConfig(),
        ShinglingConfig(2, 0.5, max_matches=3, block_bytes=9000, fan_out=4),
    ],
    ids=["standard", "loose-and-relayed"],
)
def test_links_and_groups_match_brute_force(
    spark, no_broadcast, monkeypatch, shingling
):
    monkeypatch.setattr(jaccard, "TILE", 7)
    texts = generate_near_duplicates(1, 260)
    docs = documents(spark, texts)
    sets = [shingles(text, shingling.shingle_words) for text in texts]
    expected = reference_duplicate_groups(
        list(enumerate(texts)), shingling.shingle_words, shingling.share
    )
    assert to_multiset(group_similar(docs, shingling)) == expected

    links, members = join_similar(docs, shingling)
    representatives = [sets.index(s) if s else i for i, s in enumerate(sets)]
    assert collect_sorted_rows(members, "doc_id", "representative_id") == list(
        enumerate(representatives)
    )
    all_links = reference_similar_pairs(sets, shingling.share)
    assert collect_sorted_rows(links) == [
        link for link in all_links if set(link[:2]) <= set(representatives)
    ]


def test_link_counts_match_brute_force(spark, no_broadcast):
    texts = generate_near_duplicates(4, 80)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (90, None),
        (91, ""),
        (92, ""),
    ]
    rows = sort_by_id([*rows, (93, "on its own"), (94, "twice"), (94, "twice")])
    links = reference_similar_pairs(
        [shingles(text, 5) for _, text in rows], Fraction(4, 5)
    )
    n_links = Counter(node for link in links for node in link[:2])

    result = count_similar(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(result.drop("n_links")) == reference_duplicate_groups(rows)
    expected = Counter((doc_id, n_links[i]) for i, (doc_id, _) in enumerate(rows))
    assert to_multiset(result.select("doc_id", "n_links")) == expected


def test_prefix_extends_over_rare_tokens_and_stops_at_frequent_tokens():
    rare_freqs = np.full(100, 3)
    shingling = ShinglingConfig(max_matches=8)
    assert choose_min_matches(rare_freqs, 100, shingling) == 8
    assert (
        choose_min_matches(np.append(rare_freqs[:15], [5000] * 85), 100, shingling) == 4
    )
    assert choose_min_matches(rare_freqs[:89], 100, shingling) == 1


def test_large_cluster_and_near_misses_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    original_verified = jaccard._verified
    n_matches = []

    def verified_spy(matches, *args):
        n_matches.append(matches.count())
        return original_verified(matches, *args)

    monkeypatch.setattr(jaccard, "_verified", verified_spy)
    base = generate_text(rng, 104)
    tail = generate_text(rng, 50).split()
    texts = [edited(rng, base, 1) for _ in range(1500)] + [base] * 500
    # The longer text is below the threshold and joins the cluster transitively via the shorter one.
    texts += [" ".join([base, *tail[:n]]) for n in (20, 45)]
    near_misses = [
        " ".join(
            f"own{n}" if i % 30 == 20 else word for i, word in enumerate(base.split())
        )
        for n in range(500)
    ]
    sizes = to_multiset(
        group_similar(documents(spark, texts + near_misses)).select("component_id")
    )
    assert sizes.pop((0,)) == len(texts) and set(sizes.values()) == {1}
    assert sum(n_matches) < 100 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 60_000)
    words = "a b c d e f g h i".split()
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "One"),
        (None, "oNE\t"),
        (5, "É"),
        (6, "é"),
    ]
    rows += [
        (7, " ".join(words)),
        (8, " ".join(words[:8])),
        (9, " ".join(words[:7])),
        (None, "x y"),
    ]
    rows += [(10, long_text), (11, f"{long_text} more"), (11, "other text")]
    rows += [(12, "a a a a a a"), (13, "a a a a a")]
    result = to_multiset(
        group_similar(with_conflicting_columns(documents(spark, rows)))
    )
    assert result == reference_duplicate_groups(rows)
    assert {(8, 4, 7), (9, 3, 9), (2, 0, 2), (None, 1, 4), (None, 1, None)} <= set(
        result
    )


def test_empty_input_returns_no_rows(spark):
    result = group_similar(documents(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id"] and result.isEmpty()
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_sorted_rows(read(spark, medium_dir), "doc_id", "text")
    assert to_multiset(
        similar_document_groups(spark, medium_dir)
    ) == reference_duplicate_groups(rows)
