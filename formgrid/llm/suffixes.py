"""Suffix array construction, longest common prefix (LCP) arrays and search for a single shard."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formgrid.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# Number of symbols compared per step, and number of patterns searched per batch.
_STRIDE = 16
_PATTERN_BATCH_SIZE = 1 << 16

# Sentinel for a slot the current pass has yet to fill, and the scan size too small to vectorize.
_PENDING = -1
_SMALL_SCAN_THRESHOLD = 48


def sort_by_inducing(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array in linear time.

    This is SA-IS, from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
    Induced-Sorting" (2009).
    """
    return _build_terminated_suffix_array(
        np.append(data.astype(np.int32) + 1, np.int32(0))
    )[1:]


def _build_terminated_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    order = np.cumsum(is_lms)[partially_sorted[is_lms[partially_sorted]]] - 1
    names = _name_substrings(text, lms_positions, order)
    if names.max() + 1 < len(lms_positions):
        order = _build_terminated_suffix_array(names)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix). The last suffix is S-type."""
    run_starts = find_run_starts(text)
    run_is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], True)
    return np.repeat(run_is_s_type, np.diff(run_starts, append=len(text)))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes.

    A forward pass places the L-type suffixes, then a backward pass places the S-type suffixes.
    """
    # Within each symbol's bucket, L-type suffixes come before S-type suffixes.
    counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
    bucket_bounds = lengths_to_offsets(counts)[::2]
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    lms_symbols = text[lms_positions]
    cumulative_lms_counts = np.cumsum(np.bincount(lms_symbols))

    # Unused slots hold suffix 0, which has no predecessor and so induces nothing.
    suffixes = np.where(is_s_slot, 0, _PENDING)
    suffixes[
        bucket_bounds[lms_symbols + 1]
        - cumulative_lms_counts[lms_symbols]
        + np.arange(len(lms_positions))
    ] = lms_positions
    _induction_pass(
        suffixes, np.roll(text * ~is_s_type, 1), bucket_bounds[:-1].copy(), step=1
    )
    suffixes[1:][is_s_slot[1:]] = _PENDING
    _induction_pass(
        suffixes, np.roll(text * is_s_type, 1), bucket_bounds[1:] - 1, step=-1
    )
    return suffixes


def _induction_pass(
    suffixes: np.ndarray,
    predecessor_buckets: np.ndarray,
    next_free: np.ndarray,
    step: int,
) -> None:
    """Scan the array, writing each suffix's predecessor to the next free slot of its bucket.

    Predecessors with bucket 0 are skipped in this pass. All slots up to the next pending one are
    processed as a vectorized batch. Small batches, such as within a run of one symbol, fall back to
    a scalar loop.
    """
    suffixes_view, buckets_view, next_free_view = map(
        memoryview, (suffixes, predecessor_buckets, next_free)
    )
    scan_view = suffixes[::step]
    offset = 0
    batch_size = _SMALL_SCAN_THRESHOLD
    while offset < len(scan_view):
        lookahead = scan_view[offset : offset + 4 * batch_size]
        min_index = lookahead.argmin()
        batch_size = max(
            min_index if lookahead[min_index] == _PENDING else len(lookahead),
            _SMALL_SCAN_THRESHOLD,
        )
        if batch_size == _SMALL_SCAN_THRESHOLD:
            for suffix in memoryview(lookahead[:batch_size]):
                if bucket := buckets_view[suffix]:
                    suffixes_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += step
        else:
            buckets = predecessor_buckets.take(lookahead[:batch_size])
            (active,) = buckets.nonzero()
            keys = np.sort(buckets.take(active).astype(np.int64) << 32 | active)
            buckets = keys >> 32
            targets = next_free[buckets] + step * (
                np.arange(len(keys)) - buckets.searchsorted(buckets)
            )
            suffixes[targets] = lookahead[keys & 0xFFFFFFFF] - 1
            next_free[buckets] = targets + step
        offset += batch_size


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign each LMS substring its dense rank (its SA-IS name), given their sorted order."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    left, right = (
        text[concat_ranges(starts[same_length + side], lengths[same_length])]
        for side in (0, 1)
    )
    differs[same_length] = np.logical_or.reduceat(
        left != right, lengths_to_offsets(lengths[same_length])[:-1]
    )
    names = np.empty(len(lms_positions), np.int32)
    names[order] = lengths_to_offsets(differs)
    return names


def permuted_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position, so only the other pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(text))
    previous = np.empty_like(positions)
    previous[suffixes] = np.append(len(text), suffixes)[:-1]
    at_boundary = (positions == 0) | (previous == 0) | (previous == len(text))
    irreducible = np.flatnonzero(
        at_boundary | (text[positions - 1] != text[previous - 1])
    )
    windows = _sliding_windows(text)
    max_lengths = len(text) - np.maximum(irreducible, previous[irreducible])
    ends = np.zeros_like(positions)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        windows, irreducible, windows, previous[irreducible], max_lengths
    )
    return np.maximum.accumulate(ends) - positions


def sort_by_doubling(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols from a large alphabet, such as word ids.

    Uses prefix doubling: each round doubles the compared prefix length and sorts only the suffixes
    that are still tied. In natural language, few ties remain after four words.
    """
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = np.append(text.astype(np.int64) + 1, 0)
    base = max(ranks.max(), len(text)) + 1
    prefix_length = 1
    while len(tied):
        tied_suffixes = suffixes[tied]
        keys = ranks[tied_suffixes] * base + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = tied_suffixes[order]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[tied_suffixes] = np.repeat(tied[run_starts] + 1, run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        prefix_length = 2 * prefix_length
    return suffixes


class SuffixArraySearch:
    """Vectorized binary search of a text's suffix array for many substrings of another text.

    The optional ``initial_bounds`` argument has two rows: each search's lower and upper bound.
    """

    def __init__(self, text: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray):
        self.suffixes = suffixes
        self._text = _sliding_windows(text)
        self._patterns = _sliding_windows(patterns)

    def longest(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_bounds: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix that occurs in the text."""
        return self._bisect(starts, lengths, initial_bounds, past_matches=False)[1]

    def interval(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_bounds: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that contains each pattern's occurrences."""
        low, high = (
            self._bisect(starts, lengths, initial_bounds, past_matches)[0]
            for past_matches in (False, True)
        )
        return low, high

    def _bisect(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        initial_bounds: np.ndarray | None,
        past_matches: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Row 0 tracks the lower bound of each pattern's range, and row 1 the upper bound.
        bounds, bound_lcps = np.zeros((2, 2, len(starts)), np.int64)
        size = len(self.suffixes)
        bounds[:] = [[0], [size]] if initial_bounds is None else initial_bounds
        for batch_start in range(0, len(starts), _PATTERN_BATCH_SIZE):
            active = np.arange(
                batch_start, min(batch_start + _PATTERN_BATCH_SIZE, len(starts))
            )
            while len(active := active[bounds[0, active] < bounds[1, active]]):
                middle = bounds[:, active].sum(axis=0) // 2
                known_lcp = bound_lcps[:, active].min(axis=0)
                text_pos = self.suffixes[middle] + known_lcp
                pattern_pos = starts[active] + known_lcp
                max_lengths = np.minimum(lengths[active] - known_lcp, size - text_pos)
                extra_lcp = _common_prefix_lengths(
                    self._text, text_pos, self._patterns, pattern_pos, max_lengths
                )
                is_greater = (
                    self._text[text_pos + extra_lcp, 0]
                    > self._patterns[pattern_pos + extra_lcp, 0]
                )
                is_full_match = known_lcp + extra_lcp == lengths[active]
                side = np.where(
                    is_full_match,
                    not past_matches,
                    is_greater & (text_pos + extra_lcp < size),
                ).astype(int)
                bounds[side, active], bound_lcps[side, active] = (
                    middle + 1 - side,
                    known_lcp + extra_lcp,
                )
        return bounds[0], bound_lcps.max(axis=0)


def _sliding_windows(text: np.ndarray) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, _STRIDE)), _STRIDE)


def _common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the LCP of two :func:`_sliding_windows` views at each pair of starts, up to ``max_lengths``."""
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active):
        is_equal = (
            left[left_starts[active] + offset] == right[right_starts[active] + offset]
        )
        first_mismatch = is_equal.argmin(axis=1)
        is_full_match = is_equal[:, 0] & (first_mismatch == 0)
        lengths[active] += np.where(is_full_match, _STRIDE, first_mismatch)
        offset += _STRIDE
        active = active[is_full_match & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
