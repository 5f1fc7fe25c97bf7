"""Test that distinct labels are matched to their tokens without a join."""

import pytest
from pyspark.sql.functions import col, sha2

from labelwright.operators import containment, gate
from labelwright.operators.scaling import materialize
from labelwright.operators.vocabulary import match_vocabulary
from tests.support import make_labels_df, spark_work, without_broadcasts


@pytest.mark.parametrize("characters", [6, 20, containment.CHARACTERS_PER_BLOCK])
def test_every_distinct_label_is_kept_with_its_tokens(spark, monkeypatch, characters):
    monkeypatch.setattr(containment, "CHARACTERS_PER_BLOCK", characters)
    labels = ["AQUA PURA", "AQUA-PURA", "PURA 1L", "AQ", "é", ""]
    labels_df = make_labels_df(spark, labels).union(make_labels_df(spark, labels, 2))
    vocabulary_df = spark.createDataFrame(
        [(1, "PURA"), (1, "AQUA"), (3, "AQUA")], "scope_id long, token string"
    )
    actual = (
        match_vocabulary(labels_df, vocabulary_df, are_distinct=True)
        .sort("scope_id", "row_id")
        .collect()
    )
    assert [row.input_label for row in actual] == labels * 2
    assert [row.tokens for row in actual] == [["AQUA", "PURA"]] * 2 + [["PURA"]] + [
        []
    ] * 9


def test_encoding_shuffles_each_label_once(spark):
    label = sha2(col("id").cast("string"), 512).alias("input_label")
    labels_df = materialize(
        spark.range(2000).select((col("id") % 4).alias("scope_id"), label)
    )
    vocabulary_df = spark.createDataFrame([(1, "abcd")], "scope_id long, token string")
    with without_broadcasts(spark), spark_work(spark) as metrics:
        encoded = gate._encode_labels(labels_df, vocabulary_df).collect()
    assert len(encoded) == 2000 and 0 < metrics["shuffled_bytes"] < 2 * 128 * 2000
