"""Find common substrings in a bounded batch of keys using array operations instead of pairwise comparisons."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PARTNERS_AT_ONCE = 2048

_BYTE_LIMITS = 256 ** np.arange(8, dtype=np.uint64)


def mined_tokens(
    keys: list[str], min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key index, offset and length of each longest common substring between a key and some other key.

    Each key scans its repeats, longest first and then by offset, and selects those that occur in a key
    not covered by an earlier repeat. Each round is vectorised across all keys, using bitsets of keys.
    """
    repeat_id, key_idx, offset, length = _find_maximal_repeats(keys, min_length)
    order = np.lexsort((offset, -length, key_idx))
    rank = np.arange(len(order)) - key_idx[order].searchsorted(key_idx[order])
    rounds = np.split(
        order[np.argsort(rank, kind="stable")], np.cumsum(np.bincount(rank))[:-1]
    )
    is_mined = np.zeros(len(key_idx), bool)
    all_key_idx = np.arange(len(keys))
    for batch_start in range(0, len(keys), PARTNERS_AT_ONCE):
        batch = range(batch_start, len(keys))[:PARTNERS_AT_ONCE]
        keys_by_repeat = _build_bitsets(repeat_id, key_idx, batch)
        uncovered = ~_build_bitsets(all_key_idx, all_key_idx, batch)
        occurs_in_batch = keys_by_repeat.any(axis=1)[repeat_id]
        for rows in (rows[occurs_in_batch[rows]] for rows in rounds):
            newly_covered = keys_by_repeat.take(repeat_id[rows], axis=0)
            remaining = uncovered.take(key_idx[rows], axis=0)
            newly_covered &= remaining
            remaining ^= newly_covered
            uncovered[key_idx[rows]] = remaining
            is_mined[rows] |= newly_covered.any(axis=1)
    return key_idx[is_mined], offset[is_mined], length[is_mined]


def find_candidate_tokens(keys: list[str], min_length: int, first_stretch: int) -> dict:
    """Return one row per distinct occurrence of each ``token`` passing a cheap prefilter; ``holders`` is their count.

    An occurrence is a ``key`` index with the characters ``before`` and ``after`` the token ('' at a key boundary). Its
    cover is the key's longer repeat with the most occurrences. A repeat is pruned if all its occurrences share a cover.
    """
    repeat_id, key_idx, offset, length = _find_maximal_repeats(
        keys, min_length, first_stretch
    )
    text = "\0".join(["", *keys, ""])
    chars = np.frombuffer(text.encode(), np.uint8)
    position = np.flatnonzero(chars == 0)[key_idx] + 1 + offset
    repeat_id = repeat_id - 1
    before = chars[position - 1]
    after = chars[position + length]
    _, rows = np.unique(
        (repeat_id * len(keys) + key_idx << 7 | before) << 7 | after, return_index=True
    )
    counts = np.bincount(repeat_id[rows])
    first_rows = rows[counts.cumsum() - counts]
    spans = zip(position[first_rows].tolist(), length[first_rows].tolist())
    tokens = pa.array(
        [text[start : start + size] for start, size in spans], pa.string()
    )
    rank = np.lexsort((pc.rank(tokens).to_numpy(), counts)).argsort()

    rows = rows[np.lexsort((-length[rows], key_idx[rows]))]
    repeat_id = repeat_id[rows]
    key_base = key_idx[rows] * len(tokens)
    is_group_start = (
        np.diff(key_base, prepend=-1) | np.diff(length[rows], prepend=-1) != 0
    )
    running_max = np.maximum.accumulate(np.append(-1, key_base + rank[repeat_id]))
    cover = (
        running_max[np.flatnonzero(is_group_start)[is_group_start.cumsum() - 1]]
        - key_base
    )
    reference_cover = np.zeros(len(tokens), int)
    reference_cover[repeat_id] = cover
    is_candidate = np.isin(
        repeat_id, repeat_id[(cover < 0) | (cover != reference_cover[repeat_id])]
    )
    rows = rows[is_candidate]
    repeat_id = repeat_id[is_candidate]
    char_lookup = pa.array(["", *map(chr, range(1, 128))])
    context = {
        "before": char_lookup.take(before[rows]),
        "after": char_lookup.take(after[rows]),
    }
    return {
        "token": tokens.take(repeat_id),
        "key": key_idx[rows],
        **context,
        "holders": counts[repeat_id],
    }


def _build_bitsets(set_idx: np.ndarray, member: np.ndarray, among: range) -> np.ndarray:
    bitsets = np.zeros((set_idx.max(initial=0) + 1, -(-len(among) // 64)), np.int64)
    in_range = (member >= among.start) & (member < among.stop)
    bit_idx = member[in_range] - among.start
    np.bitwise_or.at(bitsets, (set_idx[in_range], bit_idx >> 6), 1 << (bit_idx & 63))
    return bitsets


def _find_maximal_repeats(
    keys: list[str], min_length: int, first_stretch: int | None = None
) -> np.ndarray:
    """Return the repeat id, key index, first offset and length for each maximal repeat and each key containing it.

    Positions are grouped by n-gram. Each iteration extends every group by the characters common to all its
    positions, up to eight at a time. Groups that then diverge are reported and split.

    With ``first_stretch``, every offset is reported, matching suffix ranking by prefix doubling. This includes
    repeats within a single key, up to the end of the doubling interval in which the last other key stopped matching.
    """
    text = "\0".join(["", *keys, "\0" * 8]).encode()
    chars = np.frombuffer(text, np.uint8)
    byte_windows = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    separators = np.flatnonzero(chars == 0)
    key_by_position = np.cumsum(chars == 0) - 1
    # The character preceding each position; the start of each key gets a unique sentinel.
    prev_char = np.roll(np.where(chars == 0, ~key_by_position, chars), 1)
    position = np.flatnonzero(chars)
    position = position[
        position + min_length <= separators[key_by_position[position] + 1]
    ]
    group_key = byte_windows[position] >> (64 - 8 * min_length)
    length = np.full(len(position), min_length)
    results, num_repeats = [np.empty((4, 0), int)], 0
    while len(position):
        order = np.argsort(group_key, kind="stable")
        position = position[order]
        length = length[order]
        group_key = group_key[order]
        is_group_start = np.append(True, group_key[1:] != group_key[:-1])
        key_idx = key_by_position[position]
        starts = np.flatnonzero(is_group_start)
        group_idx = np.cumsum(is_group_start) - 1
        common_len = 8 - _BYTE_LIMITS.searchsorted(
            _differing_bits(byte_windows[position + length], starts), "right"
        )
        extension = np.minimum(
            common_len,
            np.minimum.reduceat(separators[key_idx + 1] - position - length, starts),
        )
        is_active = _differing_bits(key_idx, starts) != 0
        is_reported = is_group_start | (key_idx != np.roll(key_idx, 1))
        if first_stretch:
            interval_ends = first_stretch << np.arange(32)
            old_interval, new_interval = interval_ends.searchsorted(
                [length[starts] - 1, length[starts] + extension], "right"
            )
            is_active = is_active | (old_interval == new_interval)
            is_reported = True
        is_repeat = is_active & (_differing_bits(prev_char[position], starts) != 0)
        length = length + extension[group_idx]
        is_branching = (is_repeat & (extension < 8))[group_idx]

        rows = np.flatnonzero(is_branching & is_reported)
        repeat_ids = num_repeats + np.cumsum(is_group_start[rows])
        results.append(
            [
                repeat_ids,
                key_idx[rows],
                position[rows] - separators[key_idx[rows]] - 1,
                length[rows],
            ]
        )
        num_repeats = repeat_ids.max(initial=num_repeats)

        next_char = chars[position + length] * is_branching
        can_extend = is_repeat[group_idx] & (~is_branching | (next_char != 0))
        position = position[can_extend]
        length = (length + is_branching)[can_extend]
        group_key = (256 * group_idx + next_char)[can_extend]
    return np.concatenate(results, axis=1)


def _differing_bits(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return, for each group, a mask of the bits that differ among its values."""
    return np.bitwise_or.reduceat(values, starts) ^ np.bitwise_and.reduceat(
        values, starts
    )
