"""The matcher: a per-scope random forest classifier that predicts whether a nominated dictionary entry is correct."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from labelwright.functions import text
from labelwright.operators import forest
from labelwright.operators.dictionary import restore_target_labels
from labelwright.operators.forest import ForestSettings
from labelwright.operators.labels import (
    KEY_COLS,
    distinct_keys,
    filter_labelled,
    normalize_labels,
    count_ground_truth,
)
from labelwright.operators.matching import (
    NOMINATING_MEASURES,
    attach_candidates,
    nominate,
    add_overlap_features,
)
from labelwright.operators.scaling import join_lookup, materialize, top_rows

MATCHER_FOREST = ForestSettings(trees=500)
MATCHER_FEATURES = (
    "lcs_len",
    "key_len",
    "lcs_ratio",
    "is_damerau",
    "is_jaccard",
    "is_jaro_winkler",
)


@dataclass(frozen=True)
class MatcherModel:
    """Trained per-scope matchers and the names of their feature columns."""

    forests: DataFrame
    features: tuple[str, ...] = MATCHER_FEATURES

    def score_vectors(
        self, candidates: DataFrame, probability_col: str = "match_prob"
    ) -> DataFrame:
        """Return ``scope_id``, the features and the match probability for each distinct vector in ``candidates``."""
        vectors = forest.assemble_features(
            candidates.select("scope_id", *self.features).distinct(), self.features
        )
        return forest.predict(self.forests, vectors, self.features, probability_col)

    def importances(self) -> DataFrame:
        """Return ``scope_id, feature_name, importance`` for the matcher's features."""
        return forest.feature_importances(self.forests, self.features)


def encode_measure(candidates: DataFrame) -> DataFrame:
    """One-hot encode ``measure`` as an ``is_<measure>`` column for each nominating measure."""
    return candidates.withColumns(
        {
            f"is_{prefix}": (col("measure") == measure).cast("long")
            for measure, prefix in NOMINATING_MEASURES.items()
        }
    )


def label_matches(candidates: DataFrame) -> DataFrame:
    """Add ``is_match``: 1 if the candidate equals the row's manual label, ignoring spaces."""
    return candidates.withColumn(
        "is_match", text.labels_match("mapped_label", "manual_label").cast("long")
    )


def build_nomination_features(
    rows: DataFrame, dictionary: DataFrame, farthest_damerau: bool = False
) -> DataFrame:
    """Compute and materialize the nominations for the rows' distinct keys, with the matcher's features."""
    nominations = nominate(distinct_keys(rows), dictionary, farthest_damerau)
    return materialize(encode_measure(add_overlap_features(nominations)))


def build_labelled_candidates(
    rows: DataFrame, nominations: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each labelled row's candidates, with their nomination columns and ``is_match``."""
    return label_matches(
        attach_candidates(
            filter_labelled(rows), restore_target_labels(nominations, dictionary)
        )
    )


def count_candidates(
    rows: DataFrame, nominations: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count ``candidates`` and ``matches`` per nomination and manual label.

    This is the aggregated form of ``build_labelled_candidates``. Entries that share a key have the same
    features, so they are counted rather than expanded. Thousands of them, as in a dictionary in another
    script, would otherwise fan out every row in the join.
    """
    truth_expr = text.remove_spaces("target_label").alias("truth")
    key_expr = col("target_key").alias("mapped_key")
    candidate_counts = dictionary.groupBy("scope_id", key_expr).agg(
        F.count("*").alias("candidates")
    )
    # Entries that differ only in spaces share a key, so join them to the ground truth before nominations fan it out.
    match_counts = dictionary.groupBy(
        "scope_id", truth_expr, key_expr.alias("true_key")
    ).agg(F.count("*").alias("matches"))
    ground_truth = join_lookup(
        count_ground_truth(rows), match_counts, ["scope_id", "truth"], "left"
    )
    joined = join_lookup(ground_truth, nominations, KEY_COLS)
    joined = joined.withColumn(
        "matches", when(col("mapped_key") == col("true_key"), col("matches"))
    )
    count_exprs = (
        (zeroifnull(name) * col("count")).alias(name)
        for name in ("candidates", "matches")
    )
    return join_lookup(
        joined, candidate_counts, ["scope_id", "mapped_key"], "left"
    ).select(*nominations.columns, *count_exprs)


def weight_by_key_frequency(candidate_counts: DataFrame, rows: DataFrame) -> DataFrame:
    """Multiply the counts from ``count_candidates`` by the number of labelled ``rows`` with the same key."""
    joined = join_lookup(
        candidate_counts,
        normalize_labels(filter_labelled(rows)).groupBy(*KEY_COLS).count(),
        KEY_COLS,
    )
    weighted_counts = {
        name: col(name) * col("count") for name in ("candidates", "matches")
    }
    return joined.withColumns(weighted_counts).drop("count")


def fit_matcher(
    candidate_counts: DataFrame,
    settings: ForestSettings = MATCHER_FOREST,
    features: Sequence[str] = MATCHER_FEATURES,
) -> MatcherModel:
    """Train a matcher per scope on ``count_candidates`` output. A single-class scope always predicts that class."""
    vectors = forest.assemble_features(candidate_counts, features)
    return MatcherModel(
        forest.fit_forests(vectors, "matches", settings, "candidates"), tuple(features)
    )


def attach_probabilities(
    candidates: DataFrame, scores: DataFrame, probability_col: str = "match_prob"
) -> DataFrame:
    """Join the result of ``score_vectors`` back to candidates, defaulting to 0 in scopes without training data."""
    return join_lookup(
        candidates, scores, scores.drop(probability_col).columns, "left"
    ).fillna({probability_col: 0.0})


def predict_matcher(matcher: MatcherModel, candidates: DataFrame) -> DataFrame:
    """Add ``match_prob`` to candidates or nominations that have the matcher's features."""
    return attach_probabilities(candidates, matcher.score_vectors(candidates))


def select_features(importances: DataFrame, count: int) -> DataFrame:
    """Return ``scope_id, features_used``: each scope's top ``count`` feature names by descending importance."""
    top_features = top_rows(
        importances, ["scope_id"], [desc("importance"), "feature_name"], count, "place"
    )
    sorted_features = sort_array(collect_list(struct("place", "feature_name")))
    return top_features.groupBy("scope_id").agg(
        sorted_features["feature_name"].alias("features_used")
    )


def project_selected_features(
    candidates: DataFrame, selection: DataFrame, count: int
) -> tuple[DataFrame, list[str]]:
    """Copy each scope's selected features into numbered columns; return the DataFrame and those column names.

    Scopes missing from ``selection`` fall back to the first ``count`` of ``MATCHER_FEATURES``.
    """
    default_features = lit(list(MATCHER_FEATURES))
    feature_map = map_from_arrays(default_features, array(*MATCHER_FEATURES))
    joined = join_lookup(candidates, selection, "scope_id", "left")
    joined = joined.withColumn(
        "features_used", coalesce("features_used", F.slice(default_features, 1, count))
    )
    selected_cols = {
        f"selected_{i}": feature_map[col("features_used")[i]] for i in range(count)
    }
    return joined.withColumns(selected_cols), list(selected_cols)
