"""Tests that vocabulary sampling is consistent across strategies and avoids shuffling suffixes for small scopes."""

import random

from pyspark.sql.functions import base64, col, left, lit, sha2, unhex

from labelwright.operators import mining, witnesses
from labelwright.operators.scaling import materialize
from tests.support import (
    make_labels_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)


def test_per_task_occurrences_match_suffix_ranking(spark):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("ABC", k=length))
        for length in (1, 2, 4, 5, 6, 9, 31, 32, 33, 40, 64, 70)
    ]
    shared_text = "".join(rng.choices("DEFGHIJK", k=80))
    keys_by_scope = {
        1: {"".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(40)},
        2: {"A" * 70, "AB" * 40, "AB" * 17 + "C"},
        3: {
            f"{shared_text[:50]}x{shared_text[:50]}y{shared_text}z{shared_text}",
            shared_text[:35],
        },
        4: {"ABCDEFG"},
        **{
            length: {f"{shared_text[:length]}x{shared_text[:length]}"}
            for length in (31, 32, 33)
        },
    }
    keys = [
        (scope_id, key)
        for scope_id in keys_by_scope
        for key in sorted(keys_by_scope[scope_id])
        if len(key) >= 4
    ]
    keys = [(*row, key_id) for key_id, row in enumerate(keys)]
    keys = materialize(
        spark.createDataFrame(keys, "scope_id long, input_key string, key_id long")
    )
    expected_df = witnesses.find_candidate_occurrences(keys)
    actual = collect_row_counts(
        witnesses.find_candidate_occurrences_per_task(keys), *expected_df.columns
    )
    assert len(actual) > 1000 and actual == collect_row_counts(expected_df)


def test_sampling_is_consistent_for_large_and_small_scopes(spark):
    labels = [f"STILL WATER {i * 7919 % 1000} PACK" for i in range(60)]
    labels_df = make_labels_df(spark, labels).union(
        make_labels_df(spark, labels[:9], 2)
    )
    sampled = collect_row_counts(
        mining.sample_vocabulary(
            labels_df, 10, mining.MiningLimits(characters_per_block=100)
        )
    )
    assert {scope_id for scope_id, _ in sampled} == {
        1,
        2,
    } and sampled == collect_row_counts(mining.sample_vocabulary(labels_df, 10))


def test_small_scopes_do_not_shuffle_a_row_per_suffix(spark):
    label_col = left(base64(unhex(sha2(col("id").cast("string"), 256))), lit(30))
    labels_df = materialize(
        spark.range(4000).select(
            (col("id") % 20).alias("scope_id"), label_col.alias("input_label")
        )
    )
    with without_broadcasts(spark), spark_work(spark) as metrics:
        sampled = collect_row_counts(mining.sample_vocabulary(labels_df, 10))
    assert (
        sampled
        and sampled == collect_row_counts(mining.mine_vocabulary(labels_df))
        and metrics["shuffled_bytes"] < 400 * 4000
    )
