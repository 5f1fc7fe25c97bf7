"""Train and evaluate a bounded batch of decision trees within a single task.

A *test* is a binary split condition: first one per sparse flag, then one per threshold of each
numeric feature. A node is a bitset of the examples that reach it. All trees in a batch are processed
breadth-first and stored in level order in one integer array: a non-negative entry is the index of a
node's test, and ``~v`` is a leaf that votes ``v`` out of ``VOTE_SCALE`` for class 1.
Votes are integers, so their sum is order-independent. A tree's random choices depend only on the seed
and its tree number, so the result does not depend on how trees are batched.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np

VOTE_SCALE = 1 << 12
TREES_PER_SEED = 50

# Row counts for both classes are packed into one number: count_0 + count_1 * CLASS_ONE_MULTIPLIER.
CLASS_ONE_MULTIPLIER = 1 << 26

# Memory limits for a batch's split count cache and for one processing step. They do not affect the trained trees.
TALLY_CELLS = 1 << 22
CELLS_PER_STEP = 1 << 16

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class Examples:
    """Example features, encoded as one bitset per test.

    Example ``example_ids[i]`` has flag ``flag_ids[i]``, with ``flag_ids`` sorted ascending.
    ``numbers`` has one row per numeric feature.
    """

    def __init__(
        self,
        flag_ids: np.ndarray,
        example_ids: np.ndarray,
        flag_count: int,
        numbers: np.ndarray,
        cuts: list,
    ):
        self.size = numbers.shape[1]
        self.flag_count = flag_count
        self.flag = flag_ids
        self.holder = example_ids
        self.bins = np.array(
            [
                np.searchsorted(thresholds, values)
                for values, thresholds in zip(numbers, cuts)
            ]
        )
        self.test_count = np.array(
            [1] * flag_count + [len(thresholds) for thresholds in cuts]
        )
        self.tests = np.zeros(
            (self.test_count.sum(), 8 * -(-self.size // 64)), np.uint8
        )
        np.bitwise_or.at(
            self.tests, (flag_ids, example_ids >> 3), bit_in_byte(example_ids)
        )
        all_ids = np.arange(self.size)
        for bins, offset, thresholds in zip(
            self.bins, _start_offsets(self.test_count)[flag_count:], cuts
        ):
            threshold_bitsets = self.tests[offset : offset + len(thresholds)]
            np.bitwise_or.at(
                threshold_bitsets, (bins, all_ids >> 3), bit_in_byte(all_ids)
            )
            np.bitwise_or.accumulate(threshold_bitsets, out=threshold_bitsets)

    def varying_features(self) -> np.ndarray:
        """Return the indices of the non-constant features, which are the candidates for splitting."""
        examples_per_flag = np.bincount(self.flag, minlength=self.flag_count)
        return np.flatnonzero(
            np.r_[examples_per_flag < self.size, np.ptp(self.bins, axis=1) > 0]
        )

    def children(
        self, nodes: np.ndarray, split: np.ndarray, test_ids: np.ndarray
    ) -> np.ndarray:
        """Apply each ``split`` node's test and return the child bitsets: all passing children, then all failing."""
        parents = take_unchecked(nodes, split, 0)
        passing = parents & take_unchecked(self.tests, test_ids, 0)
        return np.concatenate([passing, parents ^ passing])


class _SplitCounts:
    """Cache of passing row counts per open node and binary feature, so evaluating a candidate split is one lookup.

    Most splits are highly unbalanced, so only the smaller child is counted. The larger child reuses its parent's
    cache ``slot``, with the smaller child's counts subtracted. When the cache is full, a node gets slot 0 and its
    counts are computed by scanning the examples that have the feature.
    """

    def __init__(self, examples: Examples, bag: np.ndarray):
        self.bag = bag
        self.width = len(examples.test_count)
        self.covers = examples.test_count <= 2
        numeric_ids, passing_ids = np.nonzero(
            (examples.bins == 0) & self.covers[examples.flag_count :, None]
        )
        feature_ids = np.r_[examples.flag, examples.flag_count + numeric_ids]
        self.holder = np.r_[examples.holder, passing_ids]
        self.holders, self.held = _GroupOffsets(feature_ids, self.width), _GroupOffsets(
            self.holder, examples.size
        )
        self.held_feature, self.holder_bit = feature_ids[
            self.holder.argsort(kind="stable")
        ], bit_in_byte(self.holder)
        self.rows = np.empty((1 + min(TALLY_CELLS // self.width, bag.size), self.width))
        self.rows[0], self.slot = 0, self._free_slots(np.zeros(0, int), len(bag))
        starts = np.flatnonzero(_is_run_start(feature_ids))
        step = CELLS_PER_STEP // (len(feature_ids) + 1) + 1
        root_counts = self.rows[1 : len(bag) + 1]
        for offset in range(0, len(root_counts), step):
            counts = take_unchecked(
                bag[: len(root_counts)][offset : offset + step], self.holder, 1
            )
            root_counts[offset : offset + step, feature_ids[starts]] = np.add.reduceat(
                counts, starts, axis=1
            )

    def passing_rows(
        self, nodes: np.ndarray, tree_ids: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the passing row counts for each node's candidate features; 0 for non-binary features."""
        counts = take_unchecked(
            self.rows, candidates + (self.slot * self.width)[:, None]
        )
        uncached = np.flatnonzero(self.slot == 0)
        if len(uncached):
            candidate_idx, entry_idx = self.holders.entries(
                candidates[uncached].ravel()
            )
            node_ids = uncached.repeat(candidates.shape[1])
            example_ids = take_unchecked(self.holder, entry_idx)
            bits = take_unchecked(
                nodes,
                take_unchecked(node_ids * nodes.shape[1], candidate_idx)
                + (example_ids >> 3),
            ) & take_unchecked(self.holder_bit, entry_idx)
            in_node = np.flatnonzero(bits != 0)
            candidate_idx = take_unchecked(candidate_idx, in_node)
            sample_counts = take_unchecked(
                self.bag,
                take_unchecked(tree_ids[node_ids] * self.bag.shape[1], candidate_idx)
                + take_unchecked(example_ids, in_node),
            )
            counts[uncached] = np.bincount(
                candidate_idx, sample_counts, len(node_ids)
            ).reshape(len(uncached), -1)
        return counts

    def split(
        self,
        node: np.ndarray,
        children: np.ndarray,
        tree_ids: np.ndarray,
        sizes: np.ndarray,
        is_open: np.ndarray,
    ):
        """Update the cache to track the open ``children`` of each split ``node``."""
        positions = np.arange(len(node))
        swap_offset = len(node) * (sizes[: len(node)] > sizes[len(node) :])
        smaller = positions + swap_offset
        larger = positions + len(node) - swap_offset
        larger_slots = self.slot[node] * is_open[larger]
        needs_slot = np.flatnonzero(is_open[smaller])
        slots = np.zeros(len(children), int)
        slots[larger], slots[smaller[needs_slot]] = larger_slots, self._free_slots(
            larger_slots, len(needs_slot)
        )
        self.slot, smaller_slots = slots[is_open], slots[smaller]

        cached = np.flatnonzero(smaller_slots)
        to_update = np.concatenate(
            [cached, np.flatnonzero((smaller_slots == 0) & (larger_slots > 0))]
        )
        child_idx, example_ids = _members(
            take_unchecked(children, smaller[to_update], 0)
        )
        counts = take_unchecked(
            self.bag,
            take_unchecked(tree_ids[to_update] * self.bag.shape[1], child_idx)
            + example_ids,
        )
        member_idx, entry_idx = self.held.entries(example_ids)
        feature_ids = take_unchecked(self.held_feature, entry_idx)
        counts = take_unchecked(counts, member_idx)
        flat_cache = self.rows.reshape(-1)
        np.subtract.at(
            flat_cache,
            take_unchecked(
                take_unchecked(larger_slots[to_update] * self.width, child_idx),
                member_idx,
            )
            + feature_ids,
            counts,
        )
        end = member_idx.searchsorted(child_idx.searchsorted(len(cached)))
        np.add.at(
            flat_cache,
            take_unchecked(
                take_unchecked(smaller_slots[to_update] * self.width, child_idx),
                member_idx[:end],
            )
            + feature_ids[:end],
            counts[:end],
        )

    def _free_slots(self, used_slots: np.ndarray, count: int) -> np.ndarray:
        is_free = np.ones(
            min(len(self.rows), used_slots.max(initial=0) + count + 1), bool
        )
        is_free[used_slots] = is_free[0] = False
        free_slots = np.flatnonzero(is_free)[:count]
        self.rows[free_slots] = 0
        return np.concatenate([free_slots, np.zeros(count - len(free_slots), int)])


class _GroupOffsets:
    """Offsets of each group's entries in an array sorted by group ID."""

    def __init__(self, group_ids: np.ndarray, num_groups: int):
        self.counts = np.bincount(group_ids, minlength=num_groups)
        self.ends = self.counts.cumsum()

    def entries(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry of the given groups, return its group's index in ``group_ids`` and its array position."""
        counts = take_unchecked(self.counts, group_ids)
        group_idx = np.arange(len(group_ids)).repeat(counts)
        positions = take_unchecked(
            take_unchecked(self.ends, group_ids) - counts.cumsum(), group_idx
        )
        positions += np.arange(len(group_idx))
        return group_idx, positions


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` in wrap mode, by far NumPy's fastest. The caller must ensure ``indices`` are in bounds."""
    return values.take(indices, axis, mode="wrap")


def bit_in_byte(example_ids: np.ndarray) -> np.ndarray:
    return (1 << (example_ids & 7)).astype(np.uint8)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return values != np.concatenate([[-1], values[:-1]])


def _pack_bitsets(members: np.ndarray) -> np.ndarray:
    """Pack each boolean row into bytes, padded to a multiple of 64 bits."""
    packed = np.packbits(members, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))


def _members(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each set bit. For sparse input, only non-zero bytes are unpacked."""
    if 3 * np.count_nonzero(bitsets) > bitsets.size:
        bit_idx = np.flatnonzero(np.unpackbits(bitsets, bitorder="little").view(bool))
        row_idx = bit_idx // (8 * bitsets.shape[1])
        bit_idx -= row_idx * (8 * bitsets.shape[1])
        return row_idx, bit_idx
    nonzero_idx = np.flatnonzero(bitsets != 0)
    bit_idx = np.flatnonzero(
        np.unpackbits(take_unchecked(bitsets, nonzero_idx), bitorder="little").view(
            bool
        )
    )
    row_idx = nonzero_idx // bitsets.shape[1]
    byte_idx = bit_idx >> 3
    return (
        take_unchecked(row_idx, byte_idx),
        take_unchecked(
            8
            * (nonzero_idx - row_idx * bitsets.shape[1] - np.arange(len(nonzero_idx))),
            byte_idx,
        )
        + bit_idx,
    )


def _unpack_class_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positives = np.floor(rows * (1 / CLASS_ONE_MULTIPLIER))
    return rows - positives * CLASS_ONE_MULTIPLIER, positives


def _weighted_count(
    class_counts: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Sum the weighted class counts. Avoids a matrix product, whose rounding depends on a node's batch position."""
    return weights[0] * class_counts[0] + weights[1] * class_counts[1]


def _gini_gain(rows: np.ndarray, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the Gini gain of splitting ``rows`` from ``totals``, up to a constant factor per node."""
    passing = _unpack_class_counts(rows)
    failing = _unpack_class_counts(totals - rows)
    denominator = np.maximum(
        _weighted_count(passing, weights) * _weighted_count(failing, weights), 1e-12
    )
    return (passing[0] * failing[1] - passing[1] * failing[0]) ** 2 / denominator


def _find_best_thresholds(
    examples: Examples, bag, nodes, tree_ids, totals, weights, candidates
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the gain, passing row counts and index of each node's best threshold, per column of numeric candidates."""
    node_ids, example_ids = _members(nodes)
    sample_counts = take_unchecked(
        bag, take_unchecked(tree_ids * examples.size, node_ids) + example_ids
    )
    for feature_ids in candidates.T:
        num_bins = examples.test_count[feature_ids]
        bin_offsets = _start_offsets(num_bins)
        feature_offsets = (feature_ids - examples.flag_count) * examples.size
        bin_idx = take_unchecked(bin_offsets, node_ids) + take_unchecked(
            examples.bins, take_unchecked(feature_offsets, node_ids) + example_ids
        )
        # Deep nodes have sparse histograms, for which sorting is cheaper than scanning every bin.
        if num_bins.sum() > 16 * len(bin_idx):
            nonempty_bins, bin_idx = np.unique(bin_idx, return_inverse=True)
            counts = np.bincount(bin_idx, sample_counts)
        else:
            counts = np.bincount(bin_idx, sample_counts)
            nonempty_bins = np.flatnonzero(counts > 0)
            counts = take_unchecked(counts, nonempty_bins)
        starts = nonempty_bins.searchsorted(bin_offsets)
        bins_per_node = np.append(starts[1:], len(nonempty_bins)) - starts
        # A node's bins sum to its total, so subtracting it resets the cumulative sum at the next node.
        counts[starts[1:]] -= totals[:-1]
        counts = counts.cumsum()
        gain = _gini_gain(counts, totals.repeat(bins_per_node), weights)
        max_gain = np.maximum.reduceat(gain, starts)
        best_idx = np.flatnonzero(gain == max_gain.repeat(bins_per_node))
        best_idx = best_idx[best_idx.searchsorted(starts)]
        yield max_gain, counts[best_idx], nonempty_bins[best_idx] - bin_offsets


def _evaluate_splits(
    examples: Examples,
    split_counts: _SplitCounts | None,
    bag,
    nodes,
    tree_ids,
    totals,
    weights,
    candidates,
) -> tuple:
    """Return the gain, passing row counts and threshold index of the best test per node and candidate feature."""
    gain = np.zeros(candidates.shape)
    threshold_idx = np.zeros(candidates.shape, int)
    if split_counts is None:
        counts = np.zeros(candidates.shape)
        chunk_ids = _count_set_bits(nodes).cumsum() // CELLS_PER_STEP
        for chunk in starmap(
            slice, pairwise([*np.flatnonzero(_is_run_start(chunk_ids)), len(nodes)])
        ):
            results = _find_best_thresholds(
                examples,
                bag,
                nodes[chunk],
                tree_ids[chunk],
                totals[chunk],
                weights,
                candidates[chunk],
            )
            for candidate_idx, best in enumerate(results):
                (
                    gain[chunk, candidate_idx],
                    counts[chunk, candidate_idx],
                    threshold_idx[chunk, candidate_idx],
                ) = best
        return gain, counts, threshold_idx
    counts = split_counts.passing_rows(nodes, tree_ids, candidates)
    candidate_idx = np.flatnonzero(counts > 0)
    gain.ravel()[candidate_idx] = _gini_gain(
        take_unchecked(counts, candidate_idx),
        take_unchecked(totals, candidate_idx // candidates.shape[1]),
        weights,
    )
    candidate_idx = np.flatnonzero(take_unchecked(~split_counts.covers, candidates))
    if len(candidate_idx):
        node_ids = candidate_idx // candidates.shape[1]
        feature_ids = take_unchecked(candidates, candidate_idx)[:, None]
        (results,) = _find_best_thresholds(
            examples,
            bag,
            nodes[node_ids],
            tree_ids[node_ids],
            totals[node_ids],
            weights,
            feature_ids,
        )
        (
            gain.ravel()[candidate_idx],
            counts.ravel()[candidate_idx],
            threshold_idx.ravel()[candidate_idx],
        ) = results
    return gain, counts, threshold_idx


def _count_set_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", np.bitwise_count(bitsets.view(np.uint64)), dtype=int)


def _encode_leaves(
    class_counts: tuple[np.ndarray, np.ndarray], weights: np.ndarray
) -> np.ndarray:
    return ~np.rint(
        VOTE_SCALE
        * weights[1]
        * class_counts[1]
        / _weighted_count(class_counts, weights)
    ).astype(np.int32)


def draw_bootstrap_samples(
    class_counts: np.ndarray, numbers: range, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's bootstrap counts and the seed used to sample features at its root."""
    bags, root_seeds = [], []
    for first_tree in numbers[::TREES_PER_SEED]:
        rng = np.random.default_rng([seed, 1, first_tree])
        num_trees = min(TREES_PER_SEED, numbers.stop - first_tree)
        root_seeds.append(rng.bit_generator.random_raw(num_trees))
        negatives, positives = rng.poisson(
            class_counts[:, None], (2, num_trees, class_counts.shape[1])
        )
        bags.append(negatives + positives * CLASS_ONE_MULTIPLIER)
    bag = np.concatenate(bags, dtype=float)
    bag[~bag.any(axis=1)] = class_counts[0] + class_counts[1] * CLASS_ONE_MULTIPLIER
    return bag, np.concatenate(root_seeds)


def grow(
    examples: Examples,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    numbers: range,
    max_depth: int | None,
    seed: int,
    bootstrap_samples: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Train random forest trees (Breiman 2001) and return them with each test's total Gini gain.

    ``class_counts[c, e]`` is the number of class ``c`` rows represented by example ``e``. Each tree uses a
    Poisson bootstrap of those rows, and each node evaluates a random sample of sqrt(n) of the n features.
    The tree ``numbers`` must start at a multiple of ``TREES_PER_SEED``. Pass ``bootstrap_samples`` to reuse
    the output of ``draw_bootstrap_samples``.
    """
    features = examples.varying_features()
    num_candidates = round(len(features) ** 0.5)
    child_multipliers, candidate_multipliers = np.split(
        np.random.default_rng(seed).bit_generator.random_raw(2 + num_candidates) | 1,
        [2],
    )
    bag, node_seeds = bootstrap_samples or draw_bootstrap_samples(
        class_counts, numbers, seed
    )
    nodes = _pack_bitsets(bag > 0)
    tree_ids = np.arange(len(numbers))
    totals = bag.sum(axis=1)
    split_counts = _SplitCounts(examples, bag) if examples.flag_count else None
    test_offsets = _start_offsets(examples.test_count)
    levels = [_encode_leaves(_unpack_class_counts(totals), class_weights)]
    positions = tree_ids
    total_gains = np.zeros(len(examples.tests))
    # Track only open nodes (both classes present, at least two examples). `positions` indexes them within their level.
    while len(nodes) and num_candidates and len(levels) - 1 != max_depth:
        candidates = take_unchecked(
            features,
            (
                (node_seeds[:, None] * candidate_multipliers >> 32) * len(features)
                >> 32
            ).view(np.int64),
        )
        gain, counts, threshold_idx = _evaluate_splits(
            examples,
            split_counts,
            bag,
            nodes,
            tree_ids,
            totals,
            class_weights,
            candidates,
        )
        best_idx = gain.argmax(axis=1) + np.arange(0, gain.size, num_candidates)
        split = np.flatnonzero(take_unchecked(gain, best_idx) > 0)
        best_idx, totals = best_idx[split], totals[split]
        test_ids = test_offsets[take_unchecked(candidates, best_idx)] + take_unchecked(
            threshold_idx, best_idx
        )
        counts = take_unchecked(counts, best_idx)
        levels[-1][positions[split]] = test_ids
        np.add.at(
            total_gains,
            test_ids,
            take_unchecked(gain, best_idx)
            / _weighted_count(_unpack_class_counts(totals), class_weights),
        )

        nodes = examples.children(nodes, split, test_ids)
        tree_ids = np.concatenate([tree_ids[split]] * 2)
        totals = np.concatenate([counts, totals - counts])
        sizes = _count_set_bits(nodes)
        class_totals = _unpack_class_counts(totals)
        levels.append(_encode_leaves(class_totals, class_weights))
        is_open = (class_totals[0] * class_totals[1] > 0) & (sizes > 1)
        if split_counts:
            split_counts.split(split, nodes, tree_ids, sizes, is_open)
        positions = np.flatnonzero(is_open)
        nodes = take_unchecked(nodes, positions, 0)
        tree_ids = tree_ids[positions]
        totals = totals[positions]
        node_seeds = take_unchecked(
            child_multipliers[:, None] * node_seeds[split], positions
        )
        node_seeds ^= node_seeds >> 32
    return np.concatenate(levels), total_gains


def vote(examples: Examples, forest: np.ndarray, trees: int) -> np.ndarray:
    """Sum the leaf votes across all trees for each example."""
    return sum_votes_by_group(examples, forest, np.zeros(trees, int), 1)[0]


def sum_votes_by_group(
    examples: Examples, forest: np.ndarray, group: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum each example's votes per group of trees; tree ``t`` contributes to output row ``group[t]``.

    Leaf votes are accumulated per bitset byte and expanded into per-example sums at the end.
    """
    width = examples.tests.shape[1]
    votes_by_byte = np.zeros(num_groups * width * 256)
    for nodes, entries, node_group in _traverse_levels(examples, forest, group):
        voting_idx = np.flatnonzero(entries < ~0)
        leaves = take_unchecked(nodes, voting_idx, 0)
        nonzero_idx = np.flatnonzero(leaves != 0)
        leaf_idx = nonzero_idx // width
        byte_idx = nonzero_idx + take_unchecked(
            (take_unchecked(node_group, voting_idx) - np.arange(len(voting_idx)))
            * width,
            leaf_idx,
        )
        np.add.at(
            votes_by_byte,
            (byte_idx << 8) + take_unchecked(leaves, nonzero_idx),
            take_unchecked(
                (~take_unchecked(entries, voting_idx)).astype(float), leaf_idx
            ),
        )
    return (
        (votes_by_byte.reshape(-1, 256) @ _BITS_OF_BYTE)
        .astype(np.int64)
        .reshape(num_groups, -1)[:, : examples.size]
    )


def _traverse_levels(
    examples: Examples, forest: np.ndarray, group: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bitset, forest entry and group of every node, level by level. Small levels are batched together."""
    nodes = np.repeat(
        _pack_bitsets(np.ones((1, examples.size), bool)), len(group), axis=0
    )
    levels = []
    buffered_bytes = 0
    while len(nodes):
        level = forest[: len(nodes)]
        forest = forest[len(nodes) :]
        levels.append((nodes, level, group))
        (split,), buffered_bytes = (level >= 0).nonzero(), buffered_bytes + nodes.size
        if buffered_bytes >= CELLS_PER_STEP or not len(split):
            yield (
                levels[0]
                if len(levels) == 1
                else tuple(map(np.concatenate, zip(*levels)))
            )
            levels, buffered_bytes = [], 0
        nodes = examples.children(nodes, split, take_unchecked(level, split))
        group = np.concatenate([take_unchecked(group, split)] * 2)
