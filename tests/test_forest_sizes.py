"""Tests that gate models of different sizes share trees and score the same as independently trained models."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from labelwright.operators import forest, gate
from labelwright.operators.forest import ForestSettings
from tests.support import make_labels_df, collect_row_counts


def test_smaller_forests_reuse_first_trees_of_largest_forest(spark, monkeypatch):
    rng = random.Random(0)
    words = ["AQUA", "PURA", "MIXED", "STILL", "LEMON"]
    tree_counts = [150, 230, 20, 50]
    labels = [
        (f"{' '.join(rng.sample(words, 2))} {i}", rng.choice(["AQUA", "ALL OTHER"]))
        for i in range(60)
    ]
    labels_df = make_labels_df(spark, labels)
    fit_calls = []
    original_fit = gate.GateData.fit
    monkeypatch.setattr(forest, "BOOTSTRAP_CELLS_PER_TASK", 3500)
    monkeypatch.setattr(
        gate.GateData,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    sweep_df = gate.compare_forest_sizes(labels_df, labels_df, tree_counts)
    assert sorted(settings.trees for _, settings in fit_calls) == [20, 230]

    (gate_data, _), expected = fit_calls[0], Counter()
    for tree_count in tree_counts:
        scored_df = original_fit(
            gate_data, ForestSettings(tree_count, balanced=True)
        ).score_vectors(gate_data.to_score)
        expected += collect_row_counts(
            scored_df, lit(tree_count), "input_label", "catch_all_prob"
        )
    assert (
        len(expected) == 240
        and collect_row_counts(sweep_df, "tree_count", "input_label", "catch_all_prob")
        == expected
    )
