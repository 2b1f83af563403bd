from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest

from formgrid.llm.suffixes import (
    SuffixArraySearch,
    permuted_lcp_array,
    sort_by_doubling,
    sort_by_inducing,
)


def generate_byte_strings() -> list[bytes]:
    rng = random.Random(0)
    fibonacci = [b"b", b"a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    alphabets = [b"ab", b"\0\xff", b"abc\0", bytes(range(256))]
    sizes = [*range(12), 100, 700, 4000]
    random_strings = [
        bytes(rng.choices(alphabet, k=size)) for alphabet in alphabets for size in sizes
    ]
    return [
        *random_strings,
        *fibonacci,
        b"a" * 500,
        b"ab" * 300,
        b"a" * 200 + b"b" + b"a" * 200,
    ]


@pytest.mark.parametrize("sort", [sort_by_inducing, sort_by_doubling])
def test_suffix_array_matches_naive_sort(sort):
    for text in generate_byte_strings():
        expected = sorted(range(len(text)), key=lambda start: text[start:])
        assert sort(np.frombuffer(text, np.uint8)).tolist() == expected


def test_lcp_array_matches_brute_force():
    for text in generate_byte_strings():
        data = np.frombuffer(text, np.uint8)
        suffixes = sort_by_inducing(data)
        pairs = zip([len(text), *suffixes], suffixes)
        expected = [len(commonprefix([text[a:], text[b:]])) for a, b in pairs]
        assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


def test_search_finds_the_longest_prefix_and_every_occurrence():
    rng = random.Random(1)
    for text in generate_byte_strings():
        patterns = text[len(text) // 2 :][:40] + bytes(rng.choices(b"ab\0", k=20))
        data = np.frombuffer(text, np.uint8)
        search = SuffixArraySearch(
            data, sort_by_doubling(data), np.frombuffer(patterns, np.uint8)
        )
        starts = np.arange(len(patterns))
        match_lengths = search.longest(starts, len(patterns) - starts)
        for start, length, low, high in zip(
            starts, match_lengths, *search.interval(starts, match_lengths)
        ):
            match, extended_match = (
                patterns[start:][:length],
                patterns[start:][: length + 1],
            )
            assert extended_match == match or extended_match not in text
            offsets = [
                offset for offset in range(len(text)) if text.startswith(match, offset)
            ]
            assert match in text and sorted(search.suffixes[low:high]) == offsets
