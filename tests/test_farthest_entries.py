"""Test that the farthest-entry search is exact and prunes the pairs it scores."""

import random

import numpy as np

from labelwright.functions.measures import (
    UPPER_BOUND_TOLERANCE,
    EDIT_RATIO,
    MEASURES,
    Keys,
    find_top_matches,
)

MEASURE = MEASURES[EDIT_RATIO]


def generate_random_keys(seed, alphabet, lengths):
    rng = random.Random(seed)
    return Keys(
        np.array(
            ["".join(rng.choices(alphabet, k=length)) for length in lengths], object
        )
    )


def compute_edit_ratio_matrix(keys, entries):
    shape = len(keys.text), len(entries.text)
    return MEASURE.score(keys, entries, *np.indices(shape).reshape(2, -1)).reshape(
        shape
    )


def test_edit_ratio_never_exceeds_upper_bound():
    for alphabet in ("A", "AB", "ABCDEFGHIJKL"):
        keys, entries = (
            generate_random_keys(seed, alphabet, [*range(40), 64, 70])
            for seed in (1, 2)
        )
        assert (
            compute_edit_ratio_matrix(keys, entries)
            <= MEASURE.ceiling(keys, entries) + UPPER_BOUND_TOLERANCE
        ).all()


def test_search_prunes_pairs_when_keys_are_similar_to_all_entries():
    keys = generate_random_keys(1, "ABCDEF", [24] * 50)
    entries = generate_random_keys(2, "ABCDEF", [*range(4, 14)] * 10)
    pair_counts = []
    spy_measure = MEASURE._replace(
        score=lambda *args: pair_counts.append(len(args[2])) or MEASURE.score(*args)
    )
    farthest, _ = find_top_matches(spy_measure, keys, entries, 1)
    assert np.array_equal(
        farthest.ravel(), compute_edit_ratio_matrix(keys, entries).argmax(axis=1)
    )
    assert sum(pair_counts) < 0.8 * 50 * 100
