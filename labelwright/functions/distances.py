"""Vectorised string metrics that Spark does not provide, computed over batches of key pairs.

Each metric takes two equal-length NumPy object arrays of ASCII keys. The work is vectorised across
the pairs, so Python only loops over the characters of the shorter keys.
"""

from collections.abc import Callable
from functools import wraps

import numpy as np

CELLS_PER_STEP = 1 << 17
WINKLER_THRESHOLD = 0.7
WINKLER_SCALE = 0.1
WINKLER_PREFIX = 4


def key_lengths(keys: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, keys), np.int32, len(keys))


def to_char_matrix(keys: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one column of character codes per key, zero-padded to ``width`` rows."""
    return keys.astype(f"S{width}").view(np.uint8).reshape(-1, width).T.copy()


def _symmetric_kernel(
    kernel: Callable,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Wrap ``kernel`` to run on padded (shorter, longer) key pairs, bucketed by length to limit padding."""

    @wraps(kernel)
    def wrapper(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_len = key_lengths(left)
        right_len = key_lengths(right)
        swap = left_len > right_len
        short = np.where(swap, right, left)
        long = np.where(swap, left, right)
        short_len = np.minimum(left_len, right_len)
        long_len = np.maximum(left_len, right_len)
        widths = 48 << np.ceil(np.log2(np.maximum(long_len, 48) / 48)).astype(int)
        result = np.zeros(len(left))
        for width in np.unique(widths):
            pair_idx = np.flatnonzero(widths == width)
            pair_idx = pair_idx[np.argsort(long_len[pair_idx], kind="stable")]
            batch_size = max(CELLS_PER_STEP // width, 1)
            for start in range(0, len(pair_idx), batch_size):
                batch_idx = pair_idx[start : start + batch_size]
                a = to_char_matrix(short[batch_idx], max(short_len[batch_idx].max(), 1))
                b = to_char_matrix(long[batch_idx], max(long_len[batch_idx].max(), 1))
                a[a == 0] = 255
                result[batch_idx] = kernel(
                    a, b, short_len[batch_idx], long_len[batch_idx]
                )
        return result

    return wrapper


@_symmetric_kernel
def jaro_winkler(a, b, a_len, b_len):
    """Compute the Jaro-Winkler similarity (Winkler 1990); half-transpositions are rounded down."""
    match_window = np.maximum(b_len // 2 - 1, 0)
    pair_idx = np.arange(len(a_len))
    positions = np.arange(len(b), dtype=np.int32)[:, None]
    a_matched = np.zeros(a.shape, bool)
    b_unmatched = b.copy()
    in_window = (
        np.abs(np.arange(-len(a), len(b), dtype=np.int32))[:, None] <= match_window
    )
    offset_from_end = (len(b) - positions).astype(np.min_scalar_type(len(b)))
    for i, char in enumerate(a):
        first_match = (
            ((b_unmatched == char) & in_window[len(a) - i :][: len(b)])
            * offset_from_end
        ).max(axis=0)
        found = a_matched[i] = first_match > 0
        b_unmatched[len(b) - first_match[found], pair_idx[found]] = 0
    matches = a_matched.sum(axis=0)
    out_of_order = a.T[a_matched.T] != b.T[(b_unmatched != b).T]
    transpositions = (
        np.bincount(np.repeat(pair_idx, matches)[out_of_order], minlength=len(pair_idx))
        // 2
    )
    with np.errstate(invalid="ignore"):
        jaro = np.nan_to_num(
            (matches / a_len + matches / b_len + (matches - transpositions) / matches)
            / 3
        )
    a_prefix = a[:WINKLER_PREFIX]
    prefix_len = np.logical_and.accumulate(a_prefix == b[: len(a_prefix)]).sum(axis=0)
    return np.where(
        jaro > WINKLER_THRESHOLD, jaro + WINKLER_SCALE * prefix_len * (1 - jaro), jaro
    )


def _cumulative_min(rows: np.ndarray) -> np.ndarray:
    """Compute the cumulative minimum along axis 0 in place; much faster than ``minimum.accumulate``."""
    shift = 1
    while shift < len(rows):
        rows[shift:] = np.minimum(rows[shift:], rows[:-shift])
        shift *= 2
    return rows


@_symmetric_kernel
def damerau_distance(a, b, a_len, b_len):
    """Compute the unrestricted Damerau-Levenshtein distance in linear space (Zhao and Sahni 2019).

    Row ``j`` holds the distance to the first ``j`` characters of ``b``, minus ``j``, which turns
    insertions into a cumulative minimum. A transposition only lowers the cost when the two characters
    are adjacent in at least one of the keys, so only those two cases are tracked.
    """
    dtype = np.min_scalar_type(-4 * len(b) - 4)
    infinity = dtype.type(2 * len(b) + 1)
    prev_row = np.zeros((len(b) + 1, len(a_len)), dtype)
    prev2_row = prev_row
    prev_equal = np.zeros(b.shape, bool)
    pending_swap = np.full(b[1:].shape, len(b), dtype)
    distance = b_len.copy()
    for i, char in enumerate(a, 1):
        equal = b == char
        row = prev_row + 1
        np.minimum(row[1:], prev_row[:-1] - equal, out=row[1:])
        penalty = ~equal * infinity
        swap_in_b = pending_swap + penalty[:-1] + i
        swap_in_a = (
            np.minimum(_cumulative_min(prev2_row[:-2] + penalty[:-1]), i + 1)
            + ~prev_equal[1:] * infinity
            - 1
        )
        np.minimum(row[2:], np.minimum(swap_in_a, swap_in_b), out=row[2:])
        np.minimum(
            pending_swap, prev_row[:-2] + penalty[1:] - (i + 2), out=pending_swap
        )
        prev2_row = prev_row
        prev_row = _cumulative_min(row)
        prev_equal = equal
        finished_idx = np.flatnonzero(a_len == i)
        distance[finished_idx] += prev_row[b_len[finished_idx], finished_idx]
    return distance


@_symmetric_kernel
def common_substring_length(a, b, a_len, b_len):
    """Compute the length of the longest common substring of each key pair."""
    run_lengths = np.zeros((len(b) + 1, len(a_len)), np.min_scalar_type(len(a) + 1))
    longest = run_lengths.copy()
    for char in a:
        run_lengths[1:] = (run_lengths[:-1] + 1) * (b == char)
        np.maximum(longest, run_lengths, out=longest)
    return longest.max(axis=0)
