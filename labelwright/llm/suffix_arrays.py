"""Suffix and longest common prefix (LCP) arrays of suffixes that start with a repeat, for a task-local text batch."""

from typing import NamedTuple

import numpy as np

from labelwright.llm.arrays import is_group_start


class SortedSuffixes(NamedTuple):
    """Suffix start positions (``starts``) and each suffix's LCP length with the previous suffix (``common``)."""

    starts: np.ndarray
    common: np.ndarray


def find_repeated_suffixes(symbols: np.ndarray, min_lcp: int) -> SortedSuffixes:
    """Return the suffixes that share a prefix of at least ``min_lcp`` symbols with another suffix.

    Shorter LCP values are reported as 0. ``symbols`` must end with a unique sentinel.
    """
    starts, is_first = _sort_by_doubling(symbols, min_lcp)
    lcp = _compute_lcp_array(symbols, starts, is_first)
    lcp[lcp < min_lcp] = 0
    is_repeated = (lcp > 0) | (np.roll(lcp, -1) > 0)
    return SortedSuffixes(starts[is_repeated], lcp[is_repeated])


def _sort_by_doubling(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, skipping those whose rank is already unique (Larsson and Sadakane, 2007).

    Return the sorted suffixes that were still tied at the last depth not exceeding ``min_lcp``, and a mask marking
    the first suffix of each tied group.
    """
    ranks = np.zeros(len(symbols), int)
    tied = np.arange(len(symbols))
    keys = symbols
    depth = 1
    candidates = candidate_ranks = np.empty(0, int)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_first = is_group_start(keys[order])
        ranks[tied] += _group_start_indices(is_first) - _group_start_indices(
            is_group_start(ranks[tied])
        )
        tied = tied[~(is_first & np.roll(is_first, -1))]
        if depth <= min_lcp:
            candidates, candidate_ranks = tied, ranks[tied]
        keys = ranks[tied] * len(symbols) + ranks[tied + depth]
        depth = 2 * depth
    return candidates[np.argsort(ranks[candidates])], is_group_start(candidate_ranks)


def _group_start_indices(is_first: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(is_first * np.arange(len(is_first)))


def _compute_lcp_array(
    symbols: np.ndarray, starts: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Karkkainen et al., 2009).

    If adjacent suffixes follow equal symbols, their LCP is one less than that of the pair one text position earlier.
    """
    prev_starts = np.roll(starts, 1)
    lcp = np.zeros(len(starts), int)
    is_irreducible = ~is_first & (symbols[starts - 1] != symbols[prev_starts - 1])
    active, width = np.flatnonzero(is_irreducible), 1
    while len(active):
        offsets = lcp[active, None] + np.arange(width)
        current, previous = (
            symbols.take(positions[active, None] + offsets, mode="clip")
            for positions in (starts, prev_starts)
        )
        match_lengths = np.logical_and.accumulate(current == previous, axis=1).sum(
            axis=1
        )
        lcp[active] += match_lengths
        active, width = active[match_lengths == width], 2 * width
    text_order = np.argsort(starts)
    ends = (starts + lcp)[text_order]
    lcp[text_order] = (
        ends[_group_start_indices((is_first | is_irreducible)[text_order])]
        - starts[text_order]
    )
    return lcp
