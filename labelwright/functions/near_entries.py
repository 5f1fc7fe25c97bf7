"""Fuzzy-match each key to its nearest entry within one bounded tile, inside a task, without comparing all pairs.

An entry that allows ``k`` edits is split into ``k // 2 + 1`` segments separated by one character, so no edit affects
two segments. Some segment ``i`` then has at most one edit, with at least ``2 * i`` before it. This bounds its position
in the key, where both sides match after deleting one character each. No pair within the edit threshold is missed.
"""

from collections.abc import Iterator

import numpy as np

from labelwright.functions.distances import (
    to_char_matrix,
    damerau_distance,
    key_lengths,
)

CHARACTERS_PER_EDIT = 5

# Longer entries have too many possible edit thresholds to segment for each, so they are segmented once for the largest.
MAX_REPARTITIONED_ENTRY_LENGTH = 40

# Limits memory use per batch. Does not affect results.
HITS_PER_STEP = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_nearest_entries(
    keys: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key index, nearest entry index and edit distance for each matched key. Lower indexes win ties."""
    key_len = key_lengths(keys)
    entry_len = key_lengths(entries)
    best_ratio = np.ones(len(keys))
    best_entry = np.full(len(keys), -1)
    best_distance = np.zeros(len(keys), int)
    for key_idx, entry_idx in _rebatch_distinct_pairs(
        _candidates(keys, entries, key_len, entry_len), len(entries)
    ):
        distance = damerau_distance(keys[key_idx], entries[entry_idx])
        max_len = np.maximum(key_len[key_idx], entry_len[entry_idx])
        ratio = distance / max_len
        is_better = (ratio < best_ratio[key_idx]) | (
            (ratio == best_ratio[key_idx]) & (entry_idx < best_entry[key_idx])
        )
        better = np.flatnonzero(
            is_better & (distance <= max_len // CHARACTERS_PER_EDIT)
        )
        better = better[np.lexsort((entry_idx[better], ratio[better]))]
        improved, first = np.unique(key_idx[better], return_index=True)
        best = better[first]
        best_ratio[improved], best_entry[improved], best_distance[improved] = (
            ratio[best],
            entry_idx[best],
            distance[best],
        )
    matched = np.flatnonzero(best_entry >= 0)
    return matched, best_entry[matched], best_distance[matched]


def _rebatch_distinct_pairs(
    batches: Iterator[tuple], entries: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup pairs into full batches and deduplicate each batch, since long strings match on many segments."""
    buffer, size = [np.zeros(0, int)], 0
    for key_idx, entry_idx in batches:
        if size >= HITS_PER_STEP:
            yield np.divmod(np.unique(np.concatenate(buffer)), entries)
            buffer, size = [], 0
        buffer.append(key_idx * entries + entry_idx)
        size += len(key_idx)
    yield np.divmod(np.unique(np.concatenate(buffer)), entries)


def _candidates(
    keys, entries, key_len, entry_len
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate key and entry indexes that include every pair within the edit threshold."""
    for length in np.unique(entry_len).tolist():
        allowed_edits = np.maximum(key_len, length) // CHARACTERS_PER_EDIT
        in_length_range = abs(key_len - length) <= allowed_edits
        entry_group = np.flatnonzero(entry_len == length)
        if length > MAX_REPARTITIONED_ENTRY_LENGTH:
            allowed_edits[:] = allowed_edits[in_length_range].max(initial=0)
        for max_edits in np.unique(allowed_edits[in_length_range]).tolist():
            key_group = np.flatnonzero(in_length_range & (allowed_edits == max_edits))
            char_matrices = to_char_matrix(
                keys[key_group], length + max_edits
            ), to_char_matrix(entries[entry_group], length)
            for key_idx, entry_idx in _filter_candidate_pairs(
                *char_matrices, key_len[key_group] - length, max_edits
            ):
                yield key_group[key_idx], entry_group[entry_idx]


def _filter_candidate_pairs(
    keys: np.ndarray, entries: np.ndarray, length_diff: np.ndarray, max_edits: int
) -> Iterator[tuple]:
    """Yield the candidates that pass two count filters: an edit removes at most one character and two bigrams."""
    (key_unigrams, key_bigrams), (entry_unigrams, entry_bigrams) = _compute_bitmasks(
        keys
    ), _compute_bitmasks(entries)
    max_key_only = max_edits + np.minimum(length_diff, 0)
    max_entry_only = max_edits - np.maximum(length_diff, 0)
    for key_idx, entry_idx in _generate_candidate_pairs(
        keys, entries, length_diff, max_edits
    ):
        key_mask = key_unigrams.take(key_idx)
        entry_mask = entry_unigrams.take(entry_idx)
        is_viable = (
            _count_missing_bits(key_mask, entry_mask) <= max_key_only.take(key_idx)
        ) & (_count_missing_bits(entry_mask, key_mask) <= max_entry_only.take(key_idx))
        key_idx = key_idx[is_viable]
        entry_idx = entry_idx[is_viable]
        key_mask = key_bigrams.take(key_idx)
        entry_mask = entry_bigrams.take(entry_idx)
        is_viable = (
            np.maximum(
                _count_missing_bits(key_mask, entry_mask),
                _count_missing_bits(entry_mask, key_mask),
            )
            <= 2 * max_edits
        )
        yield key_idx[is_viable], entry_idx[is_viable]


def _generate_candidate_pairs(
    keys: np.ndarray, entries: np.ndarray, length_diff: np.ndarray, max_edits: int
) -> Iterator[tuple]:
    """Yield pairs that match on a segment. Each column is one string; ``length_diff`` is key minus entry length."""
    num_segments = max_edits // 2 + 1
    for segment_idx in range(num_segments):
        start, end = (
            (len(entries) + 1) * boundary // num_segments
            for boundary in (segment_idx, segment_idx + 1)
        )
        positions = np.arange(start, end - 1)[:, None]
        remaining_edits = max_edits - 2 * segment_idx
        index = _SignatureIndex(
            _compute_signatures(entries[start : end - 1], remaining_edits > 0)
        )
        # Edits before the segment cause the shift; the remaining edits must cover the rest of the length difference.
        shifts = (
            np.arange(-max_edits, max_edits + 1) if segment_idx else np.zeros(1, int)
        )
        batch_size = HITS_PER_STEP // (len(shifts) * len(positions)) + 1
        for batch_start in range(0, len(length_diff), batch_size):
            residual = abs(
                length_diff[batch_start : batch_start + batch_size, None] - shifts
            )
            key_idx, shift_idx = np.nonzero(
                residual <= np.minimum(remaining_edits, max_edits - abs(shifts))
            )
            key_idx += batch_start
            for probe_idx, entry_idx in index.find(
                _compute_signatures(
                    keys[positions + shifts[shift_idx], key_idx], remaining_edits > 0
                )
            ):
                yield key_idx.take(probe_idx), entry_idx


class _SignatureIndex:
    """A hash index over the rows of a signature matrix, bucketed by each signature's high bits."""

    def __init__(self, signatures: np.ndarray):
        order = signatures.argsort(axis=None)
        self.bits = signatures.size.bit_length()
        self.signatures = signatures.take(order)
        self.rows = order // signatures.shape[1]
        self.starts = np.append(
            0, np.bincount(self._bucket(signatures), minlength=1 << self.bits)
        ).cumsum()

    def find(self, signatures: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (row of ``signatures``, indexed row) pairs that share a signature."""
        bucket = self._bucket(signatures)
        ends = self.starts.take(bucket + 1)
        counts = ends - self.starts.take(bucket)
        non_empty = np.flatnonzero(counts)
        for batch in np.split(
            non_empty,
            np.flatnonzero(np.diff(counts[non_empty].cumsum() // HITS_PER_STEP)) + 1,
        ):
            probe_idx = batch.repeat(counts[batch])
            position = (ends[batch] - counts[batch].cumsum()).repeat(
                counts[batch]
            ) + np.arange(len(probe_idx))
            matches = np.flatnonzero(
                self.signatures.take(position) == signatures.take(probe_idx)
            )
            yield probe_idx.take(matches) // signatures.shape[1], self.rows.take(
                position.take(matches)
            )

    def _bucket(self, signatures: np.ndarray) -> np.ndarray:
        return (signatures.ravel() >> np.uint64(64 - self.bits)).view(np.int64)


def _compute_signatures(segment: np.ndarray, allow_edit: bool) -> np.ndarray:
    """Return one row per column of ``segment``: its hash or, if ``allow_edit``, one hash per single deletion."""
    packed = np.zeros((segment.shape[1], 1), np.uint64)
    for chars in segment:
        packed = packed << np.uint64(7) | chars[:, None]
    if allow_edit:
        suffix_masks = (
            np.uint64(1) << 7 * np.arange(len(segment), dtype=np.uint64)
        ) - np.uint64(1)
        packed = packed >> np.uint64(7) & ~suffix_masks | packed & suffix_masks
    return packed * _HASH_MULTIPLIER


def _compute_bitmasks(char_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each column's set of characters and set of unordered bigrams into 64-bit masks."""
    codes = np.arange(128, dtype=np.uint64)
    hashes = codes * _HASH_MULTIPLIER >> np.uint64(32)
    unigram_bit = (codes > 0) << codes % np.uint64(64)
    bigram_bit = (np.outer(codes, codes) > 0) << (
        np.outer(hashes, hashes) * _HASH_MULTIPLIER >> np.uint64(58)
    )
    unigrams = unigram_bit[char_matrix[0]]
    bigrams = np.zeros(char_matrix.shape[1], np.uint64)
    for prev_chars, chars in zip(char_matrix, char_matrix[1:]):
        unigrams |= unigram_bit[chars]
        bigrams |= bigram_bit[prev_chars, chars]
    return unigrams, bigrams


def _count_missing_bits(mask: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask & ~other)
