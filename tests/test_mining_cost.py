"""Tests that mining needs no extra shuffle of the keys to determine scope sizes."""

from pyspark.sql.functions import base64, col, sha2, unhex

from labelwright.operators import mining
from labelwright.operators.scaling import materialize
from tests.support import spark_work, without_broadcasts


def test_mining_shuffles_distinct_keys_once(spark):
    label_col = base64(unhex(sha2(col("id").cast("string"), 384))).alias("input_label")
    vocabulary_df = mining.mine_vocabulary(
        materialize(
            spark.range(4000).select((col("id") % 200).alias("scope_id"), label_col)
        )
    )
    with without_broadcasts(spark), spark_work(spark) as metrics:
        assert vocabulary_df.collect()
    assert 0 < metrics["shuffled_bytes"] < 2 * 64 * 4000
