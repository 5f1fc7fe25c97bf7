"""Test that a small scope trains all tree batches from one copy of its vectors and matches distributed training."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sha2

from labelwright.operators import forest
from labelwright.operators.forest import ForestSettings
from labelwright.operators.scaling import materialize
from tests.support import spark_work, without_broadcasts


def test_small_scope_is_not_replicated_per_batch(spark, monkeypatch):
    train_df = spark.range(200).withColumns(
        {"scope_id": col("id") % 2, "label": (F.hash("id") > 0).cast("long")}
    )
    train_df = materialize(
        forest.assemble_features(
            train_df, ["id"], array(sha2(col("id").cast("string"), 512))
        )
    )
    monkeypatch.setattr(forest, "BOOTSTRAP_CELLS_PER_TASK", 1)
    with without_broadcasts(spark), spark_work(spark) as metrics:
        colocated_batches = sorted(
            forest.fit_forests(train_df, "label", ForestSettings(trees=470)).collect()
        )
    assert (
        len(colocated_batches) == 20 and 0 < metrics["shuffled_bytes"] < 5 * 128 * 200
    )

    monkeypatch.setattr(forest, "VECTORS_PER_WHOLE_FOREST", 0)
    assert (
        sorted(
            forest.fit_forests(train_df, "label", ForestSettings(trees=470)).collect()
        )
        == colocated_batches
    )
