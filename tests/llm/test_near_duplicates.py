"""Test SimHash fingerprints, vantage-point tree search and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from labelwright.llm.components import find_connected_components
from labelwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from labelwright.llm.vantage_trees import (
    find_near_duplicate_edges,
    find_near_pairs,
    build_blocking_masks,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import collect_row_counts

ORIGINAL = generate_text(600, 1)
EDITED_TEXTS = [
    f"{ORIGINAL} {generate_text(n_words, 2)}" for n_words in range(0, 200, 5)
]
ROWS = (
    make_document_rows(
        [
            *EDITED_TEXTS,
            *[ORIGINAL.replace(" a", "\nA")] * 30,
            "one",
            "a b",
            "a  B",
            "É",
            "é",
        ]
    )
    + EDGE_CASE_ROWS
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_random_walk_fingerprints(n_walks, n_steps):
    """Generate fingerprints by random walks with step sizes around the Hamming radius, so most edges are bridges."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(n_walks):
        fingerprint = rng.getrandbits(64)
        for _ in range(n_steps):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(3, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    return sorted(fingerprints)


def test_tree_search_yields_each_pair_within_radius_once():
    fingerprints = np.array(generate_random_walk_fingerprints(40, 20))
    indices = np.arange(len(fingerprints))
    leaves = find_near_pairs(fingerprints.view(np.uint64), indices, indices, 4)
    actual = [pair for a, b in leaves for pair in zip(fingerprints[a], fingerprints[b])]
    assert sorted(actual) == find_pairs_within_radius(fingerprints.tolist(), 4)


@pytest.mark.parametrize(("bits", "count"), [(1, 5), (20, 15), (27, 35)])
def test_every_four_bit_difference_has_a_disjoint_blocking_mask(bits, count):
    masks = build_blocking_masks(4, bits)
    assert len(masks) == count and min(mask.bit_count() for mask in masks) >= bits
    differences = np.array(
        list(map(sum, combinations([1 << bit for bit in range(64)], 4))), np.uint64
    )
    assert np.logical_or.reduce(
        [differences & np.uint64(mask) == 0 for mask in masks]
    ).all()


def test_overlapping_shards_preserve_connectivity_with_dense_cluster(spark):
    dense_cluster = [
        1 << a | 1 << b | 1 << c for a in range(12) for b in range(a) for c in range(b)
    ]
    fingerprints = generate_random_walk_fingerprints(40, 15) + dense_cluster
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint long"
        ).coalesce(2),
        4,
        100,
    )
    assert connected(fingerprints, edges_df.collect()) == connected(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )


@pytest.mark.parametrize("links_per_task", [150, 1000])
def test_finds_connected_components_in_chain_and_star_graphs(spark, links_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:380]),
        nodes[380:382],
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    ).coalesce(2)
    expected = [
        (node, min(component))
        for node, component in connected(nodes, edges).items()
        if node != min(component)
    ]
    assert collect_row_counts(
        find_connected_components(edges_df, links_per_task)
    ) == Counter(expected)


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    fingerprints = [reference_simhash(text) for _, text, _ in ROWS]
    components = connected(fingerprints, find_pairs_within_radius(fingerprints, 4))
    docs_df = documents(spark, ROWS)
    member_ids = [
        [row[0] for row, other in zip(ROWS, fingerprints) if other in components[value]]
        for value in fingerprints
    ]
    component_ids = [
        min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for doc_ids in member_ids
    ]
    actual = find_near_duplicate_groups(docs_df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(zip((row[0] for row in ROWS), fingerprints, component_ids))
    expected_rows = {
        row for row, component_id in zip(ROWS, component_ids) if row[0] == component_id
    }
    assert collect_row_counts(drop_near_duplicates(docs_df)) == collect_row_counts(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
