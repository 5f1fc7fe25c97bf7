"""Top-k similarity search over dictionary keys for one tile of input keys, scoring as few pairs as possible.

Every measure has an upper bound (``ceiling``), computed for the whole tile in a few array operations,
and an exact ``score``. Entries with the highest upper bounds are scored first, and an entry is pruned
as soon as its upper bound falls below the current k-th best score. The result is exact.
"""

import string
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from labelwright.functions import distances

# Names of the measures, as they appear in result tables.
JARO_WINKLER = "JaroWinkler"
DAMERAU = "DamerauLevenshtein"
JACCARD = "Jaccard"
COSINE = "Cosine"
COMMON_SUBSTRING = "LongestCommonSubstr"
EDIT_RATIO = "EditRatio"

# Scores that are equal when rounded to this many decimals are treated as ties.
SCORE_DECIMALS = 9

KEY_ALPHABET = np.frombuffer((string.digits + string.ascii_letters).encode(), np.uint8)
TRACKED_REPEATS = 3
TRACKED_POSITIONS = 32
TRIGRAM_BUCKETS = 251

# Upper bounds are single-precision floats, so they may underestimate the true bound by this much.
UPPER_BOUND_TOLERANCE = 1e-4

SCORING_BATCH_SIZE = 1 << 13
CACHE_BLOCK_PAIRS = 1 << 15


class Keys:
    """A batch of keys, with the character statistics needed to compute upper bounds."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.length = distances.key_lengths(text)
        self.per_character = (1 / np.maximum(self.length, 1)).astype(np.float32)
        self.places = distances.to_char_matrix(text, TRACKED_POSITIONS)
        self.counts = self._tally(self._characters, 128)[:, KEY_ALPHABET]

    @cached_property
    def _characters(self) -> np.ndarray:
        return np.frombuffer("".join(self.text).encode(), np.uint8).astype(int)

    def _tally(self, codes: np.ndarray, size: int) -> np.ndarray:
        flat_idx = size * np.repeat(np.arange(len(self.text)), self.length) + codes
        return (
            np.bincount(flat_idx, minlength=size * len(self.text))
            .reshape(-1, size)
            .astype(np.float32)
        )

    @cached_property
    def repeats(self) -> np.ndarray:
        """Indicators of whether each character occurs at least once, at least twice, and so on."""
        return np.hstack(
            [self.counts > threshold for threshold in range(TRACKED_REPEATS)]
        ).astype(np.float32)

    @cached_property
    def squares(self) -> np.ndarray:
        return np.maximum(np.square(self.counts, dtype=float).sum(axis=1), 1)

    @cached_property
    def trigrams(self) -> np.ndarray:
        """Counts of hashed trigrams. Trigrams that cross a key boundary only loosen the upper bound."""
        hashes = sum(
            np.roll(self._characters, -offset) * 31**offset for offset in range(3)
        )
        return self._tally(hashes % TRIGRAM_BUCKETS, TRIGRAM_BUCKETS)

    @cached_property
    def character_places(self) -> np.ndarray:
        """For each character and key, a bitmask of the tracked positions where the character occurs."""
        position_masks = np.zeros((128, len(self.text)), np.uint32)
        position, key_idx = self.places.nonzero()
        flat_idx = self.places[position, key_idx].astype(int) * len(self.text) + key_idx
        np.add.at(
            position_masks.reshape(-1), flat_idx, (1 << position).astype(np.uint32)
        )
        return position_masks

    @cached_property
    def _parts(self) -> dict[tuple[int, int], "Keys"]:
        return {}

    def part(self, rows: slice) -> "Keys":
        """Return a slice of the keys as its own batch, cached to avoid recomputing its statistics."""
        if (rows.start, rows.stop) not in self._parts:
            part = self._parts[rows.start, rows.stop] = Keys.__new__(Keys)
            part.text, part.length, part.per_character = (
                self.text[rows],
                self.length[rows],
                self.per_character[rows],
            )
            part.places, part.counts = self.places[:, rows], self.counts[rows]
        return self._parts[rows.start, rows.stop]


def _normalize_by_max_length(a: Keys, b: Keys, char_counts: np.ndarray) -> np.ndarray:
    return char_counts * np.minimum.outer(a.per_character, b.per_character)


def _shared_chars_upper_bound(a: Keys, b: Keys) -> np.ndarray:
    """Return an upper bound on the number of characters two keys share, counting repeats."""
    untracked = (
        keys.length.astype(np.float32) - keys.repeats.sum(axis=1) for keys in (a, b)
    )
    return a.repeats @ b.repeats.T + np.minimum.outer(*untracked)


def _common_subsequence_upper_bound(a: Keys, b: Keys) -> np.ndarray:
    """Return an upper bound on the longest common subsequence length, using bit vectors (Hyyro 2004).

    Characters beyond the tracked positions are all assumed to match.
    """
    position_masks = a.character_places
    lcs_len = np.empty((len(b.text), len(a.text)), np.uint8)
    for block_idx in np.array_split(
        np.argsort(b.length), -(-lcs_len.size // CACHE_BLOCK_PAIRS)
    ):
        unmatched = ~np.zeros((len(block_idx), len(a.text)), np.uint32)
        for chars in b.places[: b.length[block_idx].max(initial=0), block_idx]:
            matches = position_masks.take(chars, axis=0) & unmatched
            unmatched = (unmatched + matches) | (unmatched ^ matches)
        lcs_len[block_idx] = np.bitwise_count(~unmatched)
    untracked = (
        np.maximum(keys.length - TRACKED_POSITIONS, 0).astype(np.float32)
        for keys in (a, b)
    )
    return lcs_len.T + np.add.outer(*untracked)


def _count_aligned_matches(a: Keys, b: Keys) -> np.ndarray:
    """Count matching characters in a greedy alignment of each ``b`` key to each ``a`` key; 0 if ``b``'s is longer.

    Each tracked character in turn takes the smallest extra right shift that gives a match, within the length difference.
    """
    position_masks = a.character_places
    match_counts = np.zeros((len(b.text), len(a.text)), np.uint8)
    for block_idx in np.array_split(
        np.argsort(b.length), -(-match_counts.size // CACHE_BLOCK_PAIRS)
    ):
        shift_mask = (
            (
                1
                << (a.length - b.length[block_idx, None] + 1).clip(
                    0, TRACKED_POSITIONS - 2
                )
            )
            - 1
        ).astype(np.uint32)
        count = np.zeros(shift_mask.shape, np.uint8)
        for position, chars in enumerate(
            b.places[: b.length[block_idx].max(initial=0), block_idx]
        ):
            matches = position_masks.take(chars, axis=0) >> position & shift_mask
            has_match = matches > 0
            count += has_match
            shift_mask &= matches | -matches | has_match - np.uint32(1)
        match_counts[block_idx] = count
    return match_counts.T


def _jaro_winkler_upper_bound(a, b):
    jaro = (
        _shared_chars_upper_bound(a, b) * np.add.outer(a.per_character, b.per_character)
        + 1
    ) / 3
    prefix_len = np.zeros(jaro.shape, np.uint8)
    for position in reversed(range(distances.WINKLER_PREFIX)):
        prefix_len = (prefix_len + 1) * np.equal.outer(
            a.places[position], b.places[position]
        )
    return jaro + prefix_len * np.float32(distances.WINKLER_SCALE) * (1 - jaro)


def _damerau_upper_bound(a, b):
    """Bound the similarity: each edit, even a transposition, shortens the common subsequence by at most one."""
    return _normalize_by_max_length(
        a,
        b,
        np.minimum(
            _common_subsequence_upper_bound(a, b), _shared_chars_upper_bound(a, b)
        ),
    )


def _common_substring_upper_bound(a, b):
    return _normalize_by_max_length(
        a,
        b,
        np.minimum(
            _common_subsequence_upper_bound(a, b),
            a.trigrams @ np.sign(b.trigrams).T + 2,
        ),
    )


def _jaccard_upper_bound(a, b):
    left, right = np.sign(a.counts), np.sign(b.counts)
    intersection = left @ right.T
    return intersection / np.maximum(
        np.add.outer(left.sum(axis=1), right.sum(axis=1)) - intersection, 1
    )


def _cosine_upper_bound(a, b):
    left, right = (
        keys.counts / np.sqrt(keys.squares, dtype=np.float32)[:, None]
        for keys in (a, b)
    )
    return left @ right.T


def _edit_ratio_upper_bound(a, b):
    """Bound the edit ratio: each character of the longer key needs at most one edit, and aligned matches need none."""
    return 1 - _normalize_by_max_length(
        a, b, np.maximum(_count_aligned_matches(a, b), _count_aligned_matches(b, a).T)
    )


def _jaro_winkler(a, b, i, j):
    return distances.jaro_winkler(a.text[i], b.text[j])


def _edit_ratio(a, b, i, j):
    max_len = np.maximum(a.length[i], b.length[j])
    return np.where(
        max_len > 0,
        distances.damerau_distance(a.text[i], b.text[j]) / np.maximum(max_len, 1),
        1.0,
    )


def _damerau(a, b, i, j):
    return 1 - _edit_ratio(a, b, i, j)


def _jaccard(a, b, i, j):
    left, right = a.counts[i] > 0, b.counts[j] > 0
    return (left & right).sum(axis=1) / np.maximum((left | right).sum(axis=1), 1)


def _cosine(a, b, i, j):
    return np.multiply(a.counts[i], b.counts[j], dtype=float).sum(axis=1) / np.sqrt(
        a.squares[i] * b.squares[j]
    )


def _common_substring(a, b, i, j):
    return distances.common_substring_length(a.text[i], b.text[j]) / np.maximum(
        a.length[i], b.length[j]
    ).clip(1)


class SimilarityMeasure(NamedTuple):
    """``ceiling(a, b)`` upper-bounds all pairs of two batches; ``score(a, b, i, j)`` scores the given index pairs."""

    ceiling: Callable[[Keys, Keys], np.ndarray]
    score: Callable[[Keys, Keys, np.ndarray, np.ndarray], np.ndarray]


MEASURES = {
    JARO_WINKLER: SimilarityMeasure(_jaro_winkler_upper_bound, _jaro_winkler),
    DAMERAU: SimilarityMeasure(_damerau_upper_bound, _damerau),
    JACCARD: SimilarityMeasure(_jaccard_upper_bound, _jaccard),
    COSINE: SimilarityMeasure(_cosine_upper_bound, _cosine),
    COMMON_SUBSTRING: SimilarityMeasure(
        _common_substring_upper_bound, _common_substring
    ),
    EDIT_RATIO: SimilarityMeasure(_edit_ratio_upper_bound, _edit_ratio),
}


def _pop_top_candidates(bounds: np.ndarray, count: int) -> np.ndarray:
    """Return the entry indexes of each key's ``count`` highest upper bounds, and set those bounds to -1 in place."""
    all_key_idx = np.arange(len(bounds))
    top_idx = np.empty((len(bounds), count), int)
    for entry_idx in top_idx.T:
        entry_idx[:] = bounds.argmax(axis=1)
        bounds[all_key_idx, entry_idx] = -1
    return top_idx


def _filter_candidate_pairs(
    bounds: np.ndarray, thresholds: np.ndarray, key_slice: slice, entry_slice: slice
) -> tuple[np.ndarray, ...]:
    """Return the key index, entry index and upper bound of each pair in a tile that could reach its key's threshold."""
    candidates = np.flatnonzero(
        bounds
        >= (thresholds[key_slice, None] - UPPER_BOUND_TOLERANCE).astype(bounds.dtype)
    )
    key_idx, entry_idx = np.divmod(candidates, bounds.shape[1])
    return (
        key_slice.start + key_idx,
        entry_slice.start + entry_idx,
        bounds.take(candidates),
    )


def find_top_matches(
    measure: SimilarityMeasure,
    keys: Keys,
    entries: Keys,
    count: int,
    tiles: Sequence[tuple[slice, slice]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and scores of each key's top ``count`` entries, one row per key; lower indexes win ties.

    ``tiles`` splits the keys into consecutive slices, each paired with its slice of candidate entries. All tiles are
    scored together, which is much cheaper for small tiles. ``count`` is capped at the smallest entry count of any tile.
    """
    tiles = tiles or [(slice(0, len(keys.text)), slice(0, len(entries.text)))]
    tile_bounds = [
        measure.ceiling(keys.part(key_slice), entries.part(entry_slice))
        for key_slice, entry_slice in tiles
    ]
    all_key_idx, count = np.arange(len(keys.text)), min(
        count, *(bounds.shape[1] for bounds in tile_bounds)
    )
    top_idx = np.concatenate(
        [
            entry_slice.start + _pop_top_candidates(bounds, count)
            for bounds, (_, entry_slice) in zip(tile_bounds, tiles)
        ]
    )
    top_key_idx = np.repeat(all_key_idx, count)
    top_scores = measure.score(keys, entries, top_key_idx, top_idx.ravel()).reshape(
        top_idx.shape
    )

    thresholds = top_scores.min(axis=1)
    candidates = (
        _filter_candidate_pairs(bounds, thresholds, *tile)
        for bounds, tile in zip(tile_bounds, tiles)
    )
    key_idx, entry_idx, upper_bound = map(np.concatenate, zip(*candidates))
    is_scored = np.zeros(len(key_idx), bool)
    while True:
        thresholds = top_scores.min(axis=1)
        # A perfect score can only be tied, and ties go to the lower entry index.
        entry_limit = np.where(thresholds < 1, len(entries.text), top_idx.max(axis=1))
        is_viable = (
            ~is_scored
            & (upper_bound >= (thresholds - UPPER_BOUND_TOLERANCE)[key_idx])
            & (entry_idx < entry_limit[key_idx])
        )
        if not is_viable.any():
            order = np.lexsort((top_idx, -top_scores.round(SCORE_DECIMALS)))
            return np.take_along_axis(top_idx, order, axis=1), np.take_along_axis(
                top_scores, order, axis=1
            )
        key_idx = key_idx[is_viable]
        entry_idx = entry_idx[is_viable]
        upper_bound = upper_bound[is_viable]

        # With many candidates, score the upper half of the bound range first to raise the pruning threshold.
        max_bound = np.zeros(len(top_idx), upper_bound.dtype)
        np.maximum.at(max_bound, key_idx, upper_bound)
        cutoff = np.minimum((max_bound + thresholds) / 2, max_bound)
        is_scored = (upper_bound >= cutoff[key_idx]) | (
            len(key_idx) <= SCORING_BATCH_SIZE
        )
        i = np.append(top_key_idx, key_idx[is_scored])
        j = np.append(top_idx, entry_idx[is_scored])
        scores = np.append(
            top_scores,
            measure.score(keys, entries, key_idx[is_scored], entry_idx[is_scored]),
        )
        order = np.flatnonzero(scores >= thresholds[i] - UPPER_BOUND_TOLERANCE)
        order = order[
            np.lexsort((j[order], -scores[order].round(SCORE_DECIMALS), i[order]))
        ]
        selected = order[
            np.searchsorted(i[order], all_key_idx)[:, None] + np.arange(count)
        ]
        top_idx = j[selected]
        top_scores = scores[selected]
