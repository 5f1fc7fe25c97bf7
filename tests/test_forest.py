"""Test the distributed random forest's accuracy and that each model depends only on its own scope's rows."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, concat_ws, lit, when

from labelwright.functions import trees
from labelwright.operators import forest, gate
from labelwright.operators.forest import ForestSettings
from labelwright.operators.scaling import materialize
from tests.support import compute_roc_auc, make_labels_df, collect_row_counts

SETTINGS = ForestSettings(trees=60)
SCHEMA = (
    "scope_id long, id long, words array<string>, size double, noise double, label long"
)


def make_samples_df(spark, count, seed, scope_id=1):
    """Generate samples where class 1 has the word 'house' or a size above 0.8, with 5% label noise."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        words = rng.sample(["house", "House", *"abcdefgh"], 2)
        size = round(rng.random(), 2)
        label = ("house" in words or size > 0.8) != (rng.random() < 0.05)
        rows.append((scope_id, row_id, words, size, round(rng.random(), 1), int(label)))
    return forest.assemble_features(
        spark.createDataFrame(rows, SCHEMA), ["size", "noise"], "words"
    )


@pytest.fixture(scope="module")
def train(spark):
    return materialize(make_samples_df(spark, 1200, seed=1))


@pytest.fixture(scope="module")
def holdout(spark):
    return materialize(make_samples_df(spark, 1000, seed=2))


@pytest.fixture(scope="module")
def fitted(train):
    return forest.fit_forests(train, "label", SETTINGS)


def compute_holdout_auc(forests_df, holdout_df):
    predictions = forest.predict(
        forests_df, holdout_df, ["id", "label"], "p"
    ).toPandas()
    assert len(predictions) == holdout_df.count() and predictions.p.between(0, 1).all()
    return compute_roc_auc(predictions.label, predictions.p)


def train_on_numeric_features(
    features, class_counts, weights=(1.0, 1.0), count=200, max_depth=None
):
    empty, features = np.zeros(0, int), np.array(features, float)
    examples = trees.Examples(
        empty, empty, 0, features, [np.unique(values) for values in features]
    )
    nodes, _ = trees.grow(
        examples, np.array(class_counts), np.array(weights), range(count), max_depth, 0
    )
    return nodes, trees.vote(examples, nodes, count) / count / trees.VOTE_SCALE


def test_stump_selects_split_with_best_gini_gain():
    nodes, probabilities = train_on_numeric_features(
        [[1, 2, 3, 4]],
        [[9000, 8000, 1000, 3000], [1000, 2000, 9000, 7000]],
        max_depth=1,
    )
    assert list(nodes[:200]) == [1] * 200 and len(nodes) == 600
    assert probabilities == pytest.approx([0.15, 0.15, 0.8, 0.8], abs=0.005)


def test_identical_features_predict_weighted_class_proportion():
    assert train_on_numeric_features([[7]], [[900], [100]])[1] == pytest.approx(
        [0.1], abs=0.01
    )
    assert train_on_numeric_features([[7]], [[900], [100]], weights=(1.0, 9.0))[
        1
    ] == pytest.approx([0.5], abs=0.01)


@pytest.mark.parametrize("label", [0, 1])
def test_single_training_row_predicts_its_class(label):
    assert list(train_on_numeric_features([[7]], [[1 - label], [label]])[1]) == [label]


def test_auc_is_comparable_to_mllib(train, holdout, fitted):
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="word_flags", binary=True
    ).fit(train)
    assembler = VectorAssembler(
        inputCols=["word_flags", "size", "noise"], outputCol="features"
    )
    train_df, holdout_df = (
        assembler.transform(vectorizer.transform(df)) for df in (train, holdout)
    )
    model = RandomForestClassifier(
        numTrees=SETTINGS.trees, maxDepth=30, featureSubsetStrategy="sqrt", seed=1
    ).fit(train_df)
    baseline = (
        model.transform(holdout_df)
        .select("label", vector_to_array("probability")[1].alias("p"))
        .toPandas()
    )
    assert compute_holdout_auc(fitted, holdout) > max(
        0.9, compute_roc_auc(baseline.label, baseline.p) - 0.02
    )


def test_predictions_are_independent_of_partitioning_and_other_scopes(
    spark, train, holdout, fitted
):
    multi_scope_df = train.union(
        make_samples_df(spark, 300, seed=3, scope_id=2)
    ).repartition(5)
    refitted_df = forest.fit_forests(multi_scope_df, "label", SETTINGS)
    actual = collect_row_counts(
        forest.predict(refitted_df, holdout.where("id < 10"), ["id"], "p")
    )
    assert actual == collect_row_counts(
        forest.predict(fitted, holdout, ["id"], "p").where("id < 10")
    )


def test_large_scope_predictions_are_independent_of_task_size(
    spark, holdout, monkeypatch
):
    large_df = materialize(make_samples_df(spark, 5000, seed=4))
    settings = replace(SETTINGS, trees=151, balanced=True)
    assert large_df.select("flags", "numbers").distinct().count() > 4096
    results = []
    for cells_per_task, batch_sizes in ((1, [1, 50, 50, 50]), (10**9, [151])):
        monkeypatch.setattr(forest, "BOOTSTRAP_CELLS_PER_TASK", cells_per_task)
        forests_df = forest.fit_forests(large_df, "label", settings)
        assert (
            sorted(row.trees for row in forests_df.select("trees").collect())
            == batch_sizes
        )
        results.append(
            collect_row_counts(forest.predict(forests_df, holdout, ["id"], "p"))
        )
    assert results[0] == results[1] and compute_holdout_auc(forests_df, holdout) > 0.9


def test_max_rows_limits_training_rows_per_task(train, holdout, monkeypatch):
    original_grow_batch = forest._grow_batch

    def check_and_grow_batch(table, settings):
        assert 0.8 < sum(table["rows"].to_pylist()) / settings.max_rows < 1.2
        return original_grow_batch(table, settings)

    monkeypatch.setattr(forest, "_grow_batch", check_and_grow_batch)
    assert (
        compute_holdout_auc(
            forest.fit_forests(train, "label", replace(SETTINGS, max_rows=400)), holdout
        )
        > 0.9
    )


def test_learns_catch_all_class_under_extreme_imbalance(spark):
    is_rare = col("id") < 26
    label = concat_ws(
        " ", when(is_rare, "ASSORTED MIX").otherwise("BRAND"), col("id") % 300
    ).alias("input_label")
    manual_label = when(is_rare, "ALL OTHER").otherwise("BRAND").alias("manual_label")
    train_df = spark.range(2_000_000).select(
        lit(1).alias("scope_id"), label, manual_label
    )
    unseen_df = make_labels_df(spark, ["ASSORTED MIX 77", "BRAND 777"]).select(
        *train_df.columns
    )
    _, scored_df = gate.fit_and_predict_gate(
        train_df, train_df.limit(400).union(unseen_df), replace(SETTINGS, balanced=True)
    )
    assert all(
        (row.catch_all_prob > 0.5) == row.input_label.startswith("ASSORTED")
        for row in scored_df.collect()
    )


def test_sampling_replicates_minority_class_and_partitions_majority_across_batches(
    spark,
):
    columns = {
        "scope_id": lit(1),
        "rows": lit(1),
        "positives": (col("id") < 30).cast("int"),
        "order": col("id"),
    }

    def select_ids(table, settings):
        return {"id": table["id"]}

    settings = ForestSettings(trees=500, max_rows=230)
    sampled_df = forest.apply_per_tree_batch(
        spark.range(2030).withColumns(columns), settings, select_ids, "id long"
    )
    assert collect_row_counts(sampled_df, "id") == {
        (row_id,): 10 if row_id < 30 else 1 for row_id in range(2030)
    }


@pytest.mark.parametrize(("balanced", "share"), [(False, 0.01), (True, 0.5)])
def test_sampling_preserves_class_weights(spark, balanced, share):
    counts_df = spark.createDataFrame(
        [(1, 1_000_000, 10_000)], "scope_id long, rows long, label long"
    )
    counts_df = forest.assemble_features(counts_df, [lit(0)])
    forests_df = forest.fit_forests(
        counts_df, "label", replace(SETTINGS, balanced=balanced, max_rows=4000), "rows"
    )
    assert forest.predict(
        forests_df, counts_df, ["rows"], "p"
    ).first().p == pytest.approx(share, rel=0.05)


def test_fits_high_cardinality_feature_exactly(spark):
    df = spark.range(2000).select(
        lit(1).alias("scope_id"), "id", (col("id") % 2).alias("label")
    )
    df = materialize(forest.assemble_features(df, [col("id") % 200]))
    predictions = forest.predict(
        forest.fit_forests(df, "label", SETTINGS), df, ["id", "label"], "p"
    ).toPandas()
    assert (
        len(predictions) == 2000 and (predictions.p.round() == predictions.label).all()
    )


def test_predictions_are_independent_of_scoring_block_size(
    holdout, fitted, monkeypatch
):
    expected = collect_row_counts(forest.predict(fitted, holdout, ["id"], "p"))
    monkeypatch.setattr(forest, "VECTORS_PER_SCORING_BLOCK", 2)
    assert collect_row_counts(forest.predict(fitted, holdout, ["id"], "p")) == expected


def test_informative_features_have_highest_importance(fitted):
    importances = dict(
        forest.feature_importances(fitted, ["size", "noise"])
        .select("feature_name", "importance")
        .collect()
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert set(sorted(importances, key=importances.get)[-2:]) == {"house", "size"}
