"""Find string pairs at edit distance one by dynamic programming over a sorted list.

Each query scans its list and maintains one edit-distance matrix, with a row for each character of the current entry.
With a maximum distance of one, each row is a band of three cells. Rows for the prefix shared with the previous entry
are reused. Once every cell in a row exceeds one edit, all entries with that prefix are pruned. The scan is
vectorized across a task's queries, which each advance one row per array operation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelwright.llm.arrays import counts_to_offsets

_DISTANCE_CAP = 2
_NO_CHARACTER = -1


class SortedLists:
    """Concatenated lists of distinct, sorted ``strings``; ``is_list_start`` marks the first string of each list.

    Each string has one *cell* per prefix length, beginning at its offset in ``starts``. For each cell,
    ``characters`` holds the prefix's last code point and ``beyond`` holds the index of the next string without that
    prefix. ``common`` is the length of each string's longest common prefix with the previous string.
    """

    def __init__(self, strings: pa.Array, is_list_start: np.ndarray) -> None:
        self.lengths = pc.utf8_length(strings).to_numpy().astype(int)
        self.starts = counts_to_offsets(self.lengths + 3)[:-1]
        padded = "".join(f" {string}  " for string in strings.to_pylist())
        self.characters = np.frombuffer(padded.encode("utf-32-le"), "<i4").copy()
        for pad_offset in (0, self.lengths + 1, self.lengths + 2):
            self.characters[self.starts + pad_offset] = _NO_CHARACTER
        bounds = np.append(np.flatnonzero(is_list_start), len(strings))
        list_ids = np.cumsum(is_list_start) - 1
        self.firsts = bounds[list_ids]
        self.ends = bounds[list_ids + 1]

        self.common, self.beyond = np.zeros(len(strings) + 1, int), np.zeros(
            len(self.characters), np.int32
        )
        active, depth = np.arange(len(strings)), 1
        while len(active := active[self.lengths[active] >= depth]):
            cells = self.starts[active] + depth
            prev_cells = self.starts[active - 1] + depth
            shares_prefix = self.characters[cells] == self.characters.take(
                prev_cells, mode="clip"
            )
            shares_prefix &= (self.common[active] == depth - 1) & ~is_list_start[active]
            self.common[active[shares_prefix]] = depth
            self.beyond[cells] = (active[~np.roll(shares_prefix, -1)] + 1)[
                np.cumsum(~shares_prefix) - 1
            ]
            depth += 1
        self.rows_computed = 0

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, entry) indices one edit apart, where the entry is in the same list and no shorter."""
        # The row for an entry prefix of length d holds its distances to query prefixes of length d - 1, d and d + 1.
        lower_diag, main_diag, upper_diag = np.empty((3, len(self.characters)), np.int8)
        lower_diag[self.starts], main_diag[self.starts], upper_diag[self.starts] = (
            _DISTANCE_CAP,
            0,
            1,
        )
        entries = self.firsts[queries]
        depths = np.zeros(len(queries), int)
        entries += self.lengths[entries] == 0
        while len(active := np.flatnonzero(entries < self.ends[queries])):
            queries = queries[active]
            entries = entries[active]
            depths = depths[active]
            self.rows_computed += len(queries)
            prev_rows, cells = (
                self.starts[queries] + depths,
                self.starts[entries] + depths + 1,
            )
            characters, prev_main, prev_upper = (
                self.characters[cells],
                main_diag[prev_rows],
                upper_diag[prev_rows],
            )
            mismatches = [
                characters != self.characters[step:].take(prev_rows, mode="clip")
                for step in range(3)
            ]
            lower = np.minimum(lower_diag[prev_rows] + mismatches[0], prev_main + 1)
            main = np.minimum(
                prev_main + mismatches[1], np.minimum(prev_upper, lower) + 1
            )
            upper = np.minimum(prev_upper + mismatches[2], main + 1)
            (
                lower_diag[1:][prev_rows],
                main_diag[1:][prev_rows],
                upper_diag[1:][prev_rows],
            ) = (lower, main, upper)

            depths += 1
            length_diff = depths - self.lengths[queries]
            is_entry_end = depths == self.lengths[entries]
            matches = np.flatnonzero(
                is_entry_end
                & ((length_diff == 0) & (main == 1) | (length_diff == 1) & (lower == 1))
            )
            yield queries[matches], entries[matches]

            should_prune = (
                np.minimum(np.minimum(lower, main), upper) >= _DISTANCE_CAP
            ) | (length_diff > 0)
            entries = np.where(should_prune, self.beyond[cells], entries + is_entry_end)
            depths = np.where(should_prune | is_entry_end, self.common[entries], depths)
