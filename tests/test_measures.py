"""Tests comparing vectorized string measures with their reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelwright.functions import distances, measures
from labelwright.functions.measures import MEASURES, Keys, find_top_matches
from tests import plain

KEYS = st.one_of(
    st.text("ABC", max_size=8),
    st.text("ABab01", max_size=20),
    st.text("AB", min_size=30, max_size=70),
)


def to_object_array(keys):
    return np.array(keys, object)


@pytest.mark.parametrize(
    ("a", "b", "similarity", "distance"),
    [
        ("MARTHA", "MARHTA", 0.961111, 1),
        ("DIXON", "DICKSONX", 0.813333, 4),
        ("CA", "ABC", 0.0, 2),
        ("ABCDEFGH", "ABXXXXXX", 0.5, 6),
        ("ABCDEF", "BCADEF", 0.944444, 2),
        ("abc", "ABC", 0.0, 3),
        ("", "", 0.0, 0),
        ("", "AB", 0.0, 2),
        ("A", "A", 1.0, 0),
    ],
)
def test_known_values(a, b, similarity, distance):
    assert distances.jaro_winkler(to_object_array([a]), to_object_array([b]))[
        0
    ] == pytest.approx(similarity, abs=1e-6)
    assert (
        distances.damerau_distance(to_object_array([a]), to_object_array([b]))[0]
        == distance
    )


@settings(deadline=None)
@given(st.lists(st.tuples(KEYS, KEYS), max_size=12))
def test_vectorized_measures_match_reference(pairs):
    left = to_object_array([a for a, _ in pairs])
    right = to_object_array([b for _, b in pairs])
    assert list(distances.jaro_winkler(left, right)) == [
        plain.jaro_winkler(*pair) for pair in pairs
    ]
    assert list(distances.damerau_distance(left, right)) == [
        plain.edit_distance(*pair) for pair in pairs
    ]
    substrings = [plain.longest_common_substring(*pair) for pair in pairs]
    assert list(distances.common_substring_length(left, right)) == list(
        map(len, substrings)
    )


@pytest.mark.parametrize("length", [31, 32, 127, 128, 255, 256, 9000])
def test_counters_do_not_overflow(length):
    left = to_object_array(["A" * length] * 2)
    right = to_object_array(["A" * length, "B" * length])
    assert list(distances.jaro_winkler(left, right)) == [1, 0]
    assert list(distances.damerau_distance(left, right)) == [0, length]
    assert list(distances.common_substring_length(left, right)) == [length, 0]


@pytest.mark.parametrize("name", MEASURES)
@settings(deadline=None, max_examples=60)
@given(
    keys=st.lists(KEYS, min_size=1, max_size=5),
    entries=st.lists(KEYS, min_size=1, max_size=8),
    count=st.integers(1, 3),
)
def test_pruning_preserves_top_matches(name, keys, entries, count):
    upper_bounds = MEASURES[name].ceiling(
        Keys(to_object_array(keys)), Keys(to_object_array(entries))
    )
    expected_scores = np.array(
        [[plain.SCORERS[name](key, entry) for entry in entries] for key in keys]
    )
    assert (upper_bounds + measures.UPPER_BOUND_TOLERANCE / 2 >= expected_scores).all()

    top_indices, scores = find_top_matches(
        MEASURES[name],
        Keys(to_object_array(keys)),
        Keys(to_object_array(entries)),
        count,
    )
    assert top_indices.tolist() == [
        plain.get_top_match_indices(name, key, entries, count) for key in keys
    ]
    assert scores == pytest.approx(
        np.take_along_axis(expected_scores, top_indices, axis=1)
    )


@pytest.mark.parametrize("name", MEASURES)
def test_large_tile_search_is_exact_and_prunes_most_pairs(name):
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 14))) for _ in range(1000)]
    typos = [
        plain.misspell(word, rng.randint(0, 12), rng, letters) for word in words[:300]
    ]
    keys = Keys(to_object_array(typos))
    entries = Keys(to_object_array(words))
    pair_counts = []

    def score_spy(left, right, left_indices, right_indices):
        pair_counts.append(len(left_indices))
        return MEASURES[name].score(left, right, left_indices, right_indices)

    top_indices, _ = find_top_matches(
        MEASURES[name]._replace(score=score_spy), keys, entries, 2
    )
    all_scores = (
        MEASURES[name]
        .score(keys, entries, *np.divmod(np.arange(300_000), 1000))
        .reshape(300, 1000)
    )
    assert (
        top_indices == np.argsort(-all_scores.round(9), axis=1, kind="stable")[:, :2]
    ).all()
    assert sum(pair_counts) < all_scores.size / 2
