"""Tests that keys are shuffled only once when each dictionary fits in a single tile."""

from pyspark.sql.functions import col, sha2

from labelwright.operators import matching
from labelwright.operators.scaling import materialize
from tests.support import (
    make_dictionary_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)

ENTRIES = ["abc", "abc 1", "a-b-c", "0123", "fade", ""]


def make_hashed_keys_df(spark, count):
    key_col = sha2(col("id").cast("string"), 512).alias("input_key")
    return materialize(
        spark.range(count).select((col("id") % 2).alias("scope_id"), key_col)
    )


def test_nominate_shuffles_each_key_once(spark):
    keys_df = make_hashed_keys_df(spark, 2000)
    dictionary_df = materialize(make_dictionary_df(spark, ENTRIES))
    with without_broadcasts(spark), spark_work(spark) as metrics:
        candidates = matching.nominate(keys_df, dictionary_df).collect()
    assert (
        len(candidates) == 3 * 1000 and 0 < metrics["shuffled_bytes"] < 1.6 * 128 * 2000
    )


def test_single_tile_ranking_matches_multi_tile_ranking(spark):
    keys_df = make_hashed_keys_df(spark, 30)
    dictionary_df = materialize(make_dictionary_df(spark, ENTRIES))
    args = keys_df.union(keys_df), dictionary_df, [matching.JACCARD], 3
    single_tile = collect_row_counts(matching.find_top_entries(*args, keys_per_tile=7))
    assert len(single_tile) == 45 and single_tile == collect_row_counts(
        matching.find_top_entries(keys_df, *args[1:], entries_per_tile=2)
    )
