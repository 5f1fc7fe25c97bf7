"""Jobs that train the matcher without a gate, on rows manually mapped to a dictionary entry."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join

from labelwright.operators import matcher, pooled
from labelwright.operators.labels import filter_mapped_to_entry
from labelwright.operators.matcher import MATCHER_FEATURES, fit_matcher, predict_matcher
from labelwright.operators.sampling import holdout_split, split_by_scope
from labelwright.operators.scaling import join_lookup, materialize
from labelwright.session import run_concurrently, new_scratch_path
from labelwright.sources import bundles, tables
from labelwright.sources.stored import StoredTable

NUM_SELECTED_FEATURES = 3


class _Experiment(NamedTuple):
    """Rows with a ``split`` column, and the nominations used for matcher training and scoring."""

    rows: DataFrame
    nominations: DataFrame
    dictionary: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "_Experiment":
        rows = filter_mapped_to_entry(tables.labels(spark, data_dir))
        dictionary = materialize(tables.dictionary(spark, data_dir))
        return cls(
            holdout_split(rows),
            matcher.build_nomination_features(rows, dictionary),
            dictionary,
        )

    def training_counts(self) -> DataFrame:
        return matcher.count_candidates(
            self.rows.filter("split = 'train'"), self.nominations, self.dictionary
        )

    def stored_counts(self, *features: str) -> DataFrame:
        """Aggregate ``training_counts`` by scope and ``features``, and materialize the result for reuse across fits."""
        totals = (F.sum(name).alias(name) for name in ("candidates", "matches"))
        return materialize(
            self.training_counts().groupBy("scope_id", *features).agg(*totals)
        )

    def report(self, scored_nominations: DataFrame, *columns: str) -> DataFrame:
        candidates = matcher.build_labelled_candidates(
            self.rows, scored_nominations, self.dictionary
        )
        return candidates.select(
            "row_id",
            "measure",
            "mapped_label",
            "scope_id",
            "split",
            "is_match",
            *columns
        )


def train_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a matcher per scope to predict whether a nominated entry is correct, and score every candidate."""
    experiment = _Experiment.read(spark, data_dir)
    return experiment.report(
        predict_matcher(
            fit_matcher(experiment.training_counts()), experiment.nominations
        ),
        "match_prob",
    )


def matcher_with_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train matchers with and without the similarity score feature to measure its contribution."""
    experiment = _Experiment.read(spark, data_dir)
    variants = {
        "prob_without_score": MATCHER_FEATURES,
        "prob_with_score": (*MATCHER_FEATURES, "score"),
    }
    training_counts = experiment.stored_counts(*MATCHER_FEATURES, "score")

    def train_and_score(probability_col: str) -> DataFrame:
        model = fit_matcher(training_counts, features=variants[probability_col])
        return model.score_vectors(experiment.nominations, probability_col)

    scored = experiment.nominations
    results = run_concurrently(
        spark, *(partial(train_and_score, name) for name in variants)
    )
    for probability_col, scores in zip(variants, results):
        scored = matcher.attach_probabilities(scored, scores, probability_col)
    return experiment.report(scored, "score", *variants)


def matcher_on_selected_features(
    spark: SparkSession, data_dir: str, importance_dir: str | None = None
) -> DataFrame:
    """Save the feature importances of an initial forest, then train each scope's matcher on its top three features."""
    experiment = _Experiment.read(spark, data_dir)
    importances = StoredTable(
        spark, importance_dir or new_scratch_path(spark, "importances")
    )
    training_counts = experiment.stored_counts(*MATCHER_FEATURES)
    importances.replace(fit_matcher(training_counts).importances())
    selection = matcher.select_features(importances.read(), NUM_SELECTED_FEATURES)
    projected, features = matcher.project_selected_features(
        experiment.nominations, selection, NUM_SELECTED_FEATURES
    )
    model = fit_matcher(
        matcher.project_selected_features(
            training_counts, selection, NUM_SELECTED_FEATURES
        )[0],
        features=features,
    )
    scored = predict_matcher(model, projected).withColumn(
        "features_used", array_join("features_used", " ")
    )
    return experiment.report(scored, "features_used", "match_prob")


def train_shared_matcher(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save one matcher on 70% of the scopes to evaluate how it generalizes to unseen clients."""
    model_dir = model_dir or new_scratch_path(spark, "shared-matcher")
    experiment = _Experiment.read(spark, data_dir)
    experiment = experiment._replace(
        rows=join_lookup(
            experiment.rows.drop("split"),
            materialize(split_by_scope(experiment.nominations)),
            "scope_id",
        )
    )
    bundles.save_matcher(
        pooled.fit_pooled_matcher(experiment.training_counts()), model_dir
    )
    scored = pooled.predict_pooled_matcher(
        bundles.load_matcher(spark, model_dir), experiment.nominations
    )
    return experiment.report(scored, "match_prob")
