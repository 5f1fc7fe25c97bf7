"""Tests for the shuffle and storage costs of random forests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from labelwright.functions import trees
from labelwright.operators import forest
from labelwright.operators.forest import ForestSettings
from labelwright.operators.scaling import materialize
from tests.support import spark_work


def vectors(spark, count):
    name = sha2(col("id").cast("string"), 256)
    label = (F.hash("id") > 0).cast("long")
    df = spark.range(count).withColumns(
        {"scope_id": lit(1), "name": name, "label": label}
    )
    return materialize(forest.assemble_features(df, ["id"]))


def test_predict_shuffles_each_vector_once_across_tree_batches(spark, monkeypatch):
    monkeypatch.setattr(forest, "BOOTSTRAP_CELLS_PER_TASK", 1)
    forests_df = forest.fit_forests(
        vectors(spark, 8), "label", ForestSettings(trees=1000)
    )
    vectors_df = vectors(spark, 5000)
    with spark_work(spark) as metrics:
        predictions = forest.predict(forests_df, vectors_df, ["name"], "p").toArrow()
    assert (
        forests_df.count() == 20
        and len(predictions) == 5000
        and metrics["shuffled_bytes"] < 200 * 5000
    )


def test_packed_nodes_average_less_than_one_byte(spark):
    packed = (
        forest.fit_forests(vectors(spark, 200), "label", ForestSettings(trees=100))
        .first()
        .nodes
    )
    assert len(packed) < len(forest.unpack_nodes(bytes(packed)))


@pytest.mark.parametrize(
    "store", [forest.pack_nodes, lambda nodes: nodes.astype("<i4").tobytes()]
)
def test_compressed_and_uncompressed_nodes_round_trip(store):
    nodes = np.r_[np.arange(~trees.VOTE_SCALE, 70_000), 2**24, 2**31 - 1]
    assert np.array_equal(forest.unpack_nodes(store(nodes)), nodes)
