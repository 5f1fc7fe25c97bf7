"""Find the overlapping maximal pairs of a text with a bottom-up traversal of its LCP-interval tree.

Two occurrences of a string form a maximal pair if both their following and their preceding symbols differ.
They are right-maximal exactly when they fall under different children of the string's interval, and left-maximal
when grouping the interval's occurrences by left symbol puts them in different lists (Abouelhoda et al., 2004). The
lists are sorted by position, so only pairs within the distance limit are examined (Brodal et al., 1999).
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np

from labelwright.llm.arrays import is_group_start
from labelwright.llm.suffix_arrays import find_repeated_suffixes


class _Occurrences:
    """The positions in one LCP interval, grouped into classes by left symbol.

    Each class is stored as a few sorted runs, each less than half as long as the previous one, so adding
    positions does not copy the entire class every time.
    """

    __slots__ = ("classes", "size")

    def __init__(self, position: int, left: int) -> None:
        self.classes, self.size = {left: [[position]]}, 1

    def pairs_with(
        self, smaller: "_Occurrences", max_distance: int, left_symbols: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield position pairs, one from each set, with different left symbols and at most ``max_distance`` apart."""
        if len(self.classes) == 1 and self.classes.keys() == smaller.classes.keys():
            return
        for left, runs in smaller.classes.items():
            for position in (position for positions in runs for position in positions):
                low = max(position - max_distance, 0)
                high = position + max_distance
                candidates = (
                    self.classes
                    if len(self.classes) <= max_distance
                    else set(left_symbols[low : high + 1].tolist())
                )
                for run in (
                    run
                    for symbol in candidates
                    if symbol != left
                    for run in self.classes.get(symbol, ())
                ):
                    for other_position in run[
                        bisect_left(run, low) : bisect_right(run, high)
                    ]:
                        yield min(position, other_position), max(
                            position, other_position
                        )

    def absorb(self, smaller: "_Occurrences") -> None:
        self.size += smaller.size
        for left, runs in smaller.classes.items():
            target_runs = self.classes.setdefault(left, [])
            for positions in runs:
                while target_runs and len(target_runs[-1]) <= 2 * len(positions):
                    positions = sorted(target_runs.pop() + positions)
                target_runs.append(positions)


def find_nearby_maximal_pairs(
    symbols: np.ndarray, min_length: int, min_overlaps: int
) -> Iterator[tuple[int, int, int]]:
    """Yield both starts and the length of maximal pairs with ``length >= max(min_length, min_overlaps * distance)``.

    ``distance`` is the difference between the two starts. ``symbols`` must end with a unique sentinel.
    """
    left_symbols = np.roll(symbols, 1)
    starts, lcp = find_repeated_suffixes(symbols, min_length)
    # Only subtrees that reach the minimum depth and contain more than one left symbol can yield pairs.
    subtree_ids = np.cumsum(lcp == 0)
    is_left_diverse = np.isin(
        subtree_ids, subtree_ids[(lcp > 0) & is_group_start(left_symbols[starts])]
    )
    leaves = (
        values[is_left_diverse].tolist()
        for values in (starts, left_symbols[starts], np.roll(lcp, -1))
    )

    open_intervals: list[tuple[int, _Occurrences]] = []
    for start, left, next_lcp in zip(*leaves):
        child = _Occurrences(start, left)
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            length, siblings = open_intervals.pop()
            child, smaller = (
                (child, siblings) if child.size > siblings.size else (siblings, child)
            )
            for first, second in child.pairs_with(
                smaller, length // min_overlaps, left_symbols
            ):
                yield first, second, length
            child.absorb(smaller)
        if next_lcp:
            open_intervals.append((next_lcp, child))
