"""Test that tree training optimizations keep per-node cost low without changing the trained trees."""

import zlib

import numpy as np
import pytest

from labelwright.functions import trees


def train_trees(num_flags, numeric_cardinalities):
    """Train 50 trees on 300 random examples with noisy class labels."""
    rng = np.random.default_rng(0)
    flag_indices, example_indices = np.nonzero(rng.random((num_flags, 300)) < 0.03)
    numeric_features = np.array(
        [rng.integers(cardinality, size=300) for cardinality in numeric_cardinalities],
        float,
    )
    examples = trees.Examples(
        flag_indices,
        example_indices,
        num_flags,
        numeric_features,
        [np.unique(values) for values in numeric_features],
    )
    positive_counts = rng.poisson(0.3, 300)
    return trees.grow(
        examples,
        np.array([rng.poisson(1, 300) + (positive_counts == 0), positive_counts]),
        np.ones(2),
        range(50),
        None,
        1,
    )[0]


def record_result_lengths(monkeypatch, target, attr_name):
    """Patch a function and return a list that records the length of the first array returned by each call."""
    lengths = []
    original_func = getattr(target, attr_name)

    def record_length(*args):
        result = original_func(*args)
        lengths.append(len(result[0]))
        return result

    monkeypatch.setattr(target, attr_name, record_length)
    return lengths


@pytest.mark.parametrize("cells", [0, 10_000, 40_000, 1 << 22])
def test_count_cache_size_does_not_change_trees(monkeypatch, cells):
    monkeypatch.setattr(trees, "TALLY_CELLS", cells)
    assert zlib.crc32(train_trees(400, [30, 2, 1])) == 525194619


def test_count_cache_avoids_most_sparse_feature_reads(monkeypatch):
    read_counts = record_result_lengths(monkeypatch, trees._GroupOffsets, "entries")
    train_trees(400, [30, 2, 1])
    reads_with_cache = sum(read_counts)
    monkeypatch.setattr(trees, "TALLY_CELLS", 0)
    train_trees(400, [30, 2, 1])
    assert reads_with_cache < (sum(read_counts) - reads_with_cache) / 3


@pytest.mark.parametrize("cells", [500, 1 << 30])
def test_batch_size_does_not_change_trees_with_numeric_features(monkeypatch, cells):
    monkeypatch.setattr(trees, "CELLS_PER_STEP", cells)
    assert zlib.crc32(train_trees(0, [20, 30, 100, 2, 2, 2, 5000])) == 4084924307


def test_node_examples_are_listed_once_for_all_numeric_split_candidates(monkeypatch):
    example_counts = record_result_lengths(monkeypatch, trees, "_members")
    train_trees(0, [20, 30, 100, 2, 2, 2, 5000])
    assert example_counts[0] <= 50 * 300
