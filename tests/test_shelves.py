"""Tests comparing top matches from a dictionary sorted into buckets (shelves) with a full single-tile search."""

import random

import pytest

from labelwright.operators import matching, shelves
from labelwright.operators.labels import distinct_keys
from labelwright.operators.scaling import materialize
from tests import plain
from tests.support import make_dictionary_df, make_labels_df, collect_row_counts

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(0)
    entries = [
        "".join(rng.choices(LETTERS, k=rng.randint(1, 30))) for _ in range(3000)
    ] + ["", "A-B", "AB"]
    labels = [
        plain.misspell(entry, rng.randrange(3), rng, LETTERS)
        for entry in rng.sample(entries, 300)
    ]
    labels_df = make_labels_df(spark, [*labels, None, "0123", "AB", "Z" * 90]).union(
        make_labels_df(spark, labels[:9], 2)
    )
    dictionary_df = make_dictionary_df(spark, entries).union(
        make_dictionary_df(spark, entries[:20], 2)
    )
    return materialize(distinct_keys(labels_df)), materialize(dictionary_df)


@pytest.mark.parametrize("measure", shelves.SCORE_UPPER_BOUNDS)
def test_pruning_skips_most_buckets_and_preserves_top_matches(
    tables, monkeypatch, measure
):
    visit_dfs, original_visits = [], shelves.visits

    def visits_spy(*args):
        visit_dfs.append(materialize(original_visits(*args)))
        return visit_dfs[0]

    monkeypatch.setattr(shelves, "visits", visits_spy)
    matches_df = matching.find_top_entries(*tables, [measure], entries_per_tile=320)
    assert collect_row_counts(matches_df) == collect_row_counts(
        matching.find_top_entries(*tables, [measure])
    )
    assert visit_dfs[0].count() < 0.4 * 300 * 150
