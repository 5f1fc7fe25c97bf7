"""Test that counting candidates does not shuffle a copy of the manual label for each candidate."""

from pyspark.sql.functions import concat, lit, sha2

from labelwright.operators import matcher
from labelwright.operators.scaling import materialize
from tests.support import (
    make_dictionary_df,
    make_labels_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)


def test_manual_labels_are_resolved_before_candidate_fan_out(spark):
    manual_label = concat(
        *(sha2(concat("input_label", lit(salt)), 512) for salt in "abcdefgh")
    )
    labels_df = materialize(
        make_labels_df(spark, [f"AQUA {size}" for size in range(500)]).withColumn(
            "manual_label", manual_label
        )
    )
    dictionary_df = materialize(make_dictionary_df(spark, ["AQUA", "AQ UA"]))
    nominations_df = matcher.build_nomination_features(labels_df, dictionary_df)
    with without_broadcasts(spark), spark_work(spark) as metrics:
        counts = collect_row_counts(
            matcher.count_candidates(labels_df, nominations_df, dictionary_df),
            "candidates",
            "matches",
        )
    assert counts == {(2, 0): 1500} and 0 < metrics["shuffled_bytes"] < 3 * 1024 * 500
