"""Tests that jobs fitting multiple matchers prepare their candidates only once."""

from labelwright.operators import matcher
from labelwright.plans import matchers
from tests.support import collect_row_counts, write_tables


def run_with_count_tracking(spark, data_dir, monkeypatch, job):
    """Run the job on a single-entry dictionary and return its result and the number of `count_candidates` calls."""
    calls = []
    original_count = matcher.count_candidates
    monkeypatch.setattr(
        matcher,
        "count_candidates",
        lambda *args: calls.append(args) or original_count(*args),
    )
    labels = [(row_id, 1, f"AQUA {row_id}", "", "AQUA") for row_id in range(20)]
    return job(
        spark,
        write_tables(
            data_dir, {"input_labels": labels, "target_labels": [(0, 1, "AQUA")]}
        ),
    ), len(calls)


def test_matchers_with_and_without_score_count_candidates_once(
    spark, tmp_path, monkeypatch
):
    scored_df, call_count = run_with_count_tracking(
        spark, tmp_path, monkeypatch, matchers.matcher_with_score
    )
    assert call_count == 1 and collect_row_counts(
        scored_df, "prob_without_score", "prob_with_score"
    ) == {(1.0, 1.0): 60}


def test_feature_selection_and_training_count_candidates_once(
    spark, tmp_path, monkeypatch
):
    scored_df, call_count = run_with_count_tracking(
        spark, tmp_path, monkeypatch, matchers.matcher_on_selected_features
    )
    assert call_count == 1 and collect_row_counts(scored_df, "match_prob") == {
        (1.0,): 60
    }
