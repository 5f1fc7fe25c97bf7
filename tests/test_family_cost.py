"""Test that isolated keys are skipped when merging connected components."""

from pyspark.sql.functions import col, lit, sha2

from labelwright.operators import families
from labelwright.operators.scaling import materialize
from tests.support import collect_row_counts, spark_work, without_broadcasts


def test_connected_components_shuffles_isolated_keys_once(spark):
    key = sha2(col("id").cast("string"), 512)
    nodes_df = materialize(
        spark.range(3000).withColumns(
            {"scope_id": lit(1).cast("long"), "key": key, "origin": key}
        )
    )
    min_key, mid_key, max_key = sorted(row.key for row in nodes_df.take(3))
    edges_df = spark.createDataFrame(
        [(1, max_key, mid_key), (1, max_key, min_key)],
        "scope_id long, key string, other_key string",
    )
    with without_broadcasts(spark), spark_work(spark) as metrics:
        components_df = families._find_connected_components(nodes_df, edges_df, 100)
    assert collect_row_counts(
        components_df.filter("key != origin"), "key", "origin"
    ) == {(mid_key, min_key): 1, (max_key, min_key): 1}
    assert (
        components_df.count() == 3000 and 0 < metrics["shuffled_bytes"] < 2 * 128 * 3000
    )
