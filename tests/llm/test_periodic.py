from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from formgrid.llm.periodic import collapse_periodic_runs
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_sorted_rows


def reference_periodic_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> tuple:
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, n + period), period)
            start += n
    return tuple(
        sorted(
            ((*span, min_period) for span, min_period in period_by_span.items()),
            key=lambda run: run[::2],
        )
    )


def reference_retained_words(words: list, runs: tuple) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(rng, 0)
    return (
        generate_nested_repeats(rng, 0)
        + (unit * 6)[: int(len(unit) * rng.uniform(3.5, 5.5))]
    )


@pytest.mark.parametrize("limits", [(4, 6), (5, 20)])
def test_periodic_runs_match_brute_force(spark, limits):
    rng, fibonacci = random.Random(4), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        generate_nested_repeats(rng, rng.randint(1, 3))
        + generate_nested_repeats(rng, 2)
        for _ in range(150)
    ]
    texts += [list(fibonacci[-1]), list(fibonacci[9] * 5), rng.choices("ab", k=2000)]
    # Runs of exactly four repeats and one word short, for periods on both sides of each scale boundary.
    for period in [*range(1, 70), 127, 128, 129, 255, 256, 257]:
        for unit in (generate_text(rng, period).split(), ["a"] * (period - 1) + ["b"]):
            padding = generate_text(rng, rng.choice([0, 1, 40])).split()
            texts += [padding + unit * 4 + padding, padding + (unit * 4)[:-1]]

    result = collapse_periodic_runs(
        documents(spark, list(map(" ".join, texts))), *limits
    )
    for words, (_, text, runs) in zip(texts, collect_sorted_rows(result), strict=True):
        assert runs == reference_periodic_runs(words, *limits)
        assert text.split() == reference_retained_words(words, runs)


def test_handles_edge_case_rows(spark):
    unit = " ".join(f"w{n}" for n in range(30_000))
    cases = [
        (1, None, None, ()),
        (2, "", "", ()),
        (3, "a a a", "a a a", ()),
        (3, "a a a", "a a a", ()),
        (3, "a a a A a a a", "a a a A a a a", ()),
        (None, " Hi,\n\né\té é  é é é\nbye ", " Hi,\n\né\nbye ", ((1, 6, 1),)),
        (4, f"{unit} " * 4 + "w0 end", f"{unit} end", ((0, 120_001, 30_000),)),
        (5, "ha " * 300_000, "ha ", ((0, 300_000, 1),)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]).coalesce(1)
    )
    result = collapse_periodic_runs(docs.withColumn("runs", docs.rank))
    assert to_multiset(result.select("doc_id", "text", "runs")) == Counter(
        (c[0], *c[2:]) for c in cases
    )
    assert_columns_preserved(result, "runs")


def test_empty_input_and_null_text_have_no_runs(spark):
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    assert collect_sorted_rows(collapse_periodic_runs(documents(spark, [None]))) == [
        (0, None, ())
    ]


def test_raises_when_min_repeats_is_too_small(spark):
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_periodic_runs(documents(spark, []), min_repeats=3)
