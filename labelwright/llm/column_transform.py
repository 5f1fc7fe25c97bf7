"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a collection of strings.

Implements the algorithm of Bauer, Cox and Rosone (2011; LCP extension, 2012). Each iteration prepends one symbol
to every string's current suffix, from the last column to the first. The new suffixes are ordered by a stable sort
on those symbols, and each LCP value is one plus the minimum of the previous values between two equal symbols.
Suffixes are never compared directly, and only the current iteration's state is kept in memory.

The strings are aligned so that matching substrings occupy the same columns, and a symbol is a (byte, column) pair
(as in Durbin, 2014). Each iteration therefore produces a contiguous range of the BWT, so the two output files are
append-only and do not need to be rewritten on every iteration.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# Padding byte for columns outside a string. It never occurs in UTF-8 and matches nothing, including itself.
GAP = 0xFF


def write_transform(
    columns: np.ndarray, bwt_file: BinaryIO, lcp_file: BinaryIO
) -> None:
    """Write the BWT and LCP array for ``columns``, a byte matrix indexed by (column, string).

    Each iteration appends the symbols preceding the current suffixes to ``bwt_file``, in suffix order. It then
    appends the LCP length of each extended suffix and its predecessor to ``lcp_file``.
    """
    count = columns.shape[1]
    order = np.arange(count)
    lcp = np.zeros(count + 1, np.uint16)
    for column in columns[::-1]:
        symbols = column.take(order)
        bwt_file.write(symbols.tobytes())
        sort_idx = np.argsort(symbols, kind="stable")
        order = order.take(sort_idx)
        sorted_symbols = symbols.take(sort_idx)
        matches_previous = (sorted_symbols[1:] == sorted_symbols[:-1]) & (
            sorted_symbols[1:] != GAP
        )
        lcp[1:count] = (
            np.minimum.reduceat(lcp, sort_idx + 1)[:-1] + 1
        ) * matches_previous
        lcp_file.write(lcp[:count].tobytes())


def read_suffixes(
    bwt_file: BinaryIO, lcp_file: BinaryIO, num_columns: int, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the BWT once, yielding each column's index, suffix array segment (as string indices) and LCP values."""
    order = np.arange(count)
    for column in reversed(range(num_columns)):
        order = order.take(
            np.argsort(np.frombuffer(bwt_file.read(count), np.uint8), kind="stable")
        )
        yield column, order, np.frombuffer(lcp_file.read(2 * count), np.uint16)
