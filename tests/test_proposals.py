"""Tests for dictionary entry proposals, including greedy set cover against a sequential reference."""

import random
import string

import pytest
from pyspark.sql.functions import col

from labelwright.operators.proposals import greedy_cover, propose_targets
from tests.support import (
    make_dictionary_df,
    make_labels_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)


def reference_set_cover(keys_by_token):
    assignments = {}
    while candidates := {
        token: uncovered
        for token, keys in keys_by_token.items()
        if len(uncovered := keys - assignments.keys()) >= 2
    }:
        best_token = min(
            candidates, key=lambda token: (-len(token) * len(candidates[token]), token)
        )
        assignments |= dict.fromkeys(candidates[best_token], best_token)
    return assignments


@pytest.mark.parametrize("pairs_per_task", [0, 150, 10**6])
def test_parallel_greedy_cover_matches_sequential_reference(spark, pairs_per_task):
    rng = random.Random(0)
    tokens = sorted(
        {"".join(rng.choices("AB", k=rng.randint(4, 7))) for _ in range(120)}
    )
    keys_by_token = {
        token: {str(key) for key in rng.sample(range(150), rng.randint(1, 6))}
        for token in tokens
    }
    rows = [
        (1, key, token) for token, keys in keys_by_token.items() for key in keys
    ] + [(2, key, "BOTH") for key in "xy"]
    assignments_df = greedy_cover(
        spark.createDataFrame(rows, "scope_id long, input_key string, token string"),
        pairs_per_task,
    )
    assert collect_row_counts(assignments_df) == dict.fromkeys(
        [
            *((1, *pair) for pair in reference_set_cover(keys_by_token).items()),
            *rows[-2:],
        ],
        1,
    )


def test_proposes_only_unseen_tokens_from_unmatched_arrivals(spark):
    labels = [
        "NOVA FIZZ 1L",
        "NOVA-FIZZ 1L",
        "NOVA FIZZ 2L",
        "ZING 500ML",
        "ZING CAN",
        "OTHER 500ML",
        None,
        None,
    ]
    arrivals_df = make_labels_df(spark, [*labels, "7UP ZING", "AQUA ZING"]).withColumn(
        "arrival_id", col("row_id")
    )
    known_df = make_labels_df(spark, ["AQUA 500ML"])
    dictionary_df = make_dictionary_df(spark, ["AQUA", "7-UP", "", "?"])
    assert set(
        collect_row_counts(propose_targets(arrivals_df, known_df, dictionary_df))
    ) == {
        (1, "NOVAFIZZ", 1, 2, 3, "NOVA FIZZ 1L"),
        (1, "ZING", 2, 2, 2, "ZING 500ML"),
    }


def test_known_label_search_does_not_shuffle_a_row_per_ngram(spark):
    rng = random.Random(0)
    known_df = make_labels_df(
        spark,
        ["".join(rng.choices(string.ascii_lowercase, k=1000)) for _ in range(100)],
    )
    arrivals_df = make_labels_df(
        spark, ["NOVABRAND 1", "NOVABRAND 2"]
    ).withColumnRenamed("row_id", "arrival_id")
    with without_broadcasts(spark), spark_work(spark) as metrics:
        proposals = collect_row_counts(
            propose_targets(arrivals_df, known_df, make_dictionary_df(spark, ["AQUA"])),
            "token",
        )
    assert (
        proposals == {("NOVABRAND",): 1} and metrics["shuffled_bytes"] < 5 * 100 * 1000
    )
