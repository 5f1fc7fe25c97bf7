"""Tests that the node storage format is smaller than the legacy format and that legacy models still load."""

import zlib

import numpy as np
import pytest

from labelwright.functions import trees
from labelwright.operators import forest


def compress_as_single_stream(nodes):
    byte_planes = nodes.astype("<i4").view(np.uint8).reshape(len(nodes), -1).T.copy()
    byte_planes[2:] ^= (byte_planes[1].view(np.int8) >> 7).view(np.uint8)
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        forest.COMPRESSED_MARKER + compressor.compress(byte_planes) + compressor.flush()
    )


def test_separating_splits_and_leaves_reduces_size_and_both_formats_load():
    rng = np.random.default_rng(0)
    empty = np.zeros(0, int)
    numeric_features = rng.integers(30, size=(4, 200)).astype(float)
    examples = trees.Examples(
        empty,
        empty,
        0,
        numeric_features,
        [np.unique(values) for values in numeric_features],
    )
    nodes, _ = trees.grow(
        examples, rng.poisson(0.7, (2, 200)), np.ones(2), range(300), None, 1
    )
    legacy_packed = compress_as_single_stream(nodes)
    packed = forest.pack_nodes(nodes)
    assert len(packed) < 0.9 * len(legacy_packed)
    assert np.array_equal(forest.unpack_nodes(legacy_packed), nodes) and np.array_equal(
        forest.unpack_nodes(packed), nodes
    )


@pytest.mark.parametrize("vote", [0, 17, trees.VOTE_SCALE])
def test_leaf_only_trees_round_trip(vote):
    assert (
        forest.unpack_nodes(forest.pack_nodes(np.full(3, ~vote))).tolist()
        == [~vote] * 3
    )
