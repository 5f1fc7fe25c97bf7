"""The gate: a per-scope random forest classifier that predicts whether a label is catch-all.

Its features are a binary flag for each token mined from the training labels, and three shape features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from labelwright.functions import text
from labelwright.operators import forest
from labelwright.operators.containment import TOKEN_COLS, find_contained_tokens
from labelwright.operators.forest import ForestSettings
from labelwright.operators.labels import (
    KEY_COLS,
    LABEL_COLS,
    SHAPE_FEATURES,
    join_by_label,
    add_balanced_weights,
    distinct_keys,
    distinct_labels,
    fill_null_labels,
    flag_catch_all,
    filter_labelled,
    normalize_labels,
    add_shape_features,
)
from labelwright.operators.mining import mine_tokens, mine_vocabulary
from labelwright.operators.sampling import FOLDS, key_split
from labelwright.operators.scaling import (
    explode_blocks,
    join_lookup,
    materialize,
    filter_to_scopes,
)
from labelwright.operators.vocabulary import (
    attach_tokens,
    index_tokens,
    match_vocabulary,
    with_vocabulary_size,
)
from labelwright.session import run_concurrently

GATE_FOREST = ForestSettings(trees=1000, balanced=True)
CATCH_ALL_THRESHOLD = 0.5

# The gate_label values for catch-all and non-catch-all predictions, in that order.
GATE_LABELS = ("All OTHER", "Non All Other")


@dataclass(frozen=True)
class GateModel:
    """Trained per-scope gates: ``scopes`` (with ``train_rows``), their ``vocabulary`` and their ``forests``."""

    scopes: DataFrame
    vocabulary: DataFrame
    forests: DataFrame

    def score_labels(self, rows: DataFrame) -> DataFrame:
        """Return ``scope_id, input_label, catch_all_prob`` for each distinct label in scopes that have a gate."""
        labels = filter_to_scopes(distinct_labels(rows), self.scopes)
        return self.score_vectors(materialize(_encode_labels(labels, self.vocabulary)))

    def score_vectors(self, vectors: DataFrame) -> DataFrame:
        """Score labels that are already encoded, returning the same columns as ``score_labels``."""
        return forest.predict(self.forests, vectors, ["input_label"], "catch_all_prob")

    def feature_list(self) -> DataFrame:
        """Return ``scope_id, feature_index, feature_name``: tokens in code point order, then shape features."""
        token_features = index_tokens(self.vocabulary).select(
            "scope_id", "token_index", "token"
        )
        shape_features = (
            with_vocabulary_size(self.scopes.select("scope_id"), self.vocabulary)
            .select("*", posexplode(lit(list(SHAPE_FEATURES))).alias("place", "name"))
            .select("scope_id", col("vocabulary_size") + col("place"), "name")
        )
        return token_features.union(shape_features).toDF(
            "scope_id", "feature_index", "feature_name"
        )

    def importances(self) -> DataFrame:
        """Return ``scope_id, feature_name, importance`` for the token and shape features."""
        return forest.feature_importances(self.forests, SHAPE_FEATURES)


@dataclass(frozen=True)
class GateData:
    """Mined and encoded labels, reusable across fits: training ``examples`` and feature vectors ``to_score``."""

    scopes: DataFrame
    vocabulary: DataFrame
    examples: DataFrame
    to_score: DataFrame

    def fit(self, settings: ForestSettings = GATE_FOREST) -> GateModel:
        forests = forest.fit_forests(
            self.examples, "catch_all_rows", settings, "train_rows"
        )
        return GateModel(self.scopes, self.vocabulary, forests)


def check_gate_readiness(train: DataFrame) -> DataFrame:
    """Return ``has_both_classes`` for each scope with labelled rows. Training a gate requires both classes."""
    is_catch_all = text.is_catch_all("manual_label")
    has_both_classes = bool_or(is_catch_all) & ~bool_and(is_catch_all)
    return (
        filter_labelled(train)
        .groupBy("scope_id")
        .agg(has_both_classes.alias("has_both_classes"))
    )


def prepare_gate(
    train: DataFrame,
    rows: DataFrame | None = None,
    mined_only: bool = False,
    require_tokens: bool = False,
    dictionary: DataFrame | None = None,
) -> GateData:
    """Mine tokens from the labelled rows of ``train``, and encode those rows along with any ``rows`` to score.

    Scopes whose examples lack a class are excluded, as are those without an entry in ``dictionary``, if one
    is given. A token's flag is set if the key contains it. With ``mined_only``, training sets it only if the token
    was mined from that label, and skips labels that yield no tokens. A scope without any tokens is then trained
    on shape features alone, unless ``require_tokens`` is set.
    """
    labels, in_training = _count_labels(train, rows), col("train_rows") > 0
    if mined_only:
        mined_tokens = materialize(mine_tokens(labels.filter(in_training)))
        vocabulary = mined_tokens.select(*TOKEN_COLS).distinct()
        examples = with_vocabulary_size(
            attach_tokens(labels.filter(in_training), mined_tokens), vocabulary
        )
        is_shape_only = (col("vocabulary_size") == 0) & lit(not require_tokens)
        examples = materialize(
            _assemble_gate_features(
                examples.filter((F.size("tokens") > 0) | is_shape_only)
            )
        )
        scopes = _find_trainable_scopes(examples, dictionary)
        vocabulary, examples, labels = (
            filter_to_scopes(df, scopes) for df in (vocabulary, examples, labels)
        )
        to_score = materialize(_encode_labels(labels.filter("wanted"), vocabulary))
        return GateData(scopes.drop("catch_all_rows"), vocabulary, examples, to_score)
    scopes = _find_trainable_scopes(labels, dictionary)
    labels = filter_to_scopes(labels, scopes)
    return _build_gate_data(
        labels, scopes, materialize(mine_vocabulary(labels.filter(in_training)))
    )


def prepare_gate_with_vocabulary(train: DataFrame, vocabulary: DataFrame) -> GateData:
    """Encode the labelled rows of all scopes in ``train`` using the given vocabulary."""
    labels = _count_labels(train, None)
    return _build_gate_data(labels, _compute_scope_sizes(labels), vocabulary)


def fit_gate(
    train: DataFrame, settings: ForestSettings = GATE_FOREST, mined_only: bool = False
) -> GateModel:
    """Train a gate for every scope whose labelled rows in ``train`` contain both classes."""
    return prepare_gate(train, None, mined_only).fit(settings)


def predict_gate(gate: GateModel, rows: DataFrame) -> DataFrame:
    """Add ``catch_all_prob``, ``pred_catch_all`` and ``gate_label`` to the rows of scopes that have a gate."""
    return add_gate_label(join_by_label(rows, gate.score_labels(rows)))


def fit_and_predict_gate(
    train: DataFrame, rows: DataFrame, settings: ForestSettings = GATE_FOREST
) -> tuple[GateModel, DataFrame]:
    """Combine ``fit_gate`` and ``predict_gate`` so that labels present in both inputs are encoded only once."""
    data = prepare_gate(train, rows)
    gate = data.fit(settings)
    return gate, add_gate_label(join_by_label(rows, gate.score_vectors(data.to_score)))


def is_routed() -> Column:
    """Return a predicate that is true for scored rows that the gate routes to the matcher."""
    return col("catch_all_prob") <= CATCH_ALL_THRESHOLD


def route_to_matcher(scored: DataFrame) -> DataFrame:
    """Return the rows that are predicted not to be catch-all, regardless of their manual label."""
    return scored.filter(is_routed())


def add_gate_label(scored: DataFrame) -> DataFrame:
    """Threshold ``catch_all_prob`` to add the prediction ``pred_catch_all`` and its class name, ``gate_label``."""
    positive, negative = GATE_LABELS
    return scored.withColumns(
        {
            "pred_catch_all": (~is_routed()).cast("long"),
            "gate_label": when(is_routed(), negative).otherwise(positive),
        }
    )


def compare_forest_sizes(
    train: DataFrame,
    rows: DataFrame,
    sizes: Sequence[int],
    settings: ForestSettings = GATE_FOREST,
) -> DataFrame:
    """Score ``rows`` once per ``tree_count`` in ``sizes``. Mining and encoding are done only once.

    A forest that is a prefix of the largest one reuses its trees instead of being trained separately.
    """
    data = prepare_gate(train, rows)
    max_size = max(sizes)
    prefix_sizes = [size for size in sizes if forest.is_forest_prefix(size, max_size)]

    def fit_and_score(tree_counts: list[int]) -> DataFrame:
        gate = data.fit(replace(settings, trees=max(tree_counts)))
        return forest.predict_by_size(
            gate.forests, data.to_score, ["input_label"], "catch_all_prob", tree_counts
        )

    size_groups = [
        prefix_sizes,
        *([size] for size in sizes if size not in prefix_sizes),
    ]
    score_dfs = run_concurrently(
        rows.sparkSession, *(partial(fit_and_score, group) for group in size_groups)
    )
    return join_by_label(rows, reduce(DataFrame.unionByName, score_dfs))


def cross_validate(
    rows: DataFrame, settings: ForestSettings = GATE_FOREST, folds: int = FOLDS
) -> DataFrame:
    """Score each labelled row with a gate and vocabulary fitted with its key's ``fold`` held out.

    Each (scope, held-out fold) pair is treated as a separate scope, so one fit trains them all.
    ``catch_all_prob`` is null where the training folds lack a class.
    """
    rows_with_fold = key_split(filter_labelled(rows), folds=folds)

    def build_fold_scope_id(fold_col: str) -> Column:
        return concat_ws("/", "scope_id", fold_col)

    train = rows_with_fold.withColumn("held_out", explode_blocks(lit(folds))).filter(
        col("held_out") != col("fold")
    )
    held_out = rows_with_fold.withColumns(
        {"own_scope_id": col("scope_id"), "scope_id": build_fold_scope_id("fold")}
    )
    data = prepare_gate(
        train.withColumn("scope_id", build_fold_scope_id("held_out")), held_out
    )
    scored = join_by_label(
        held_out, data.fit(settings).score_vectors(data.to_score), "left"
    )
    return scored.drop("scope_id").withColumnRenamed("own_scope_id", "scope_id")


def build_training_table(train: DataFrame) -> DataFrame:
    """Return the labelled rows that yield mined tokens, with their ``tokens``, shape features, class and ``weight``."""
    rows = attach_tokens(
        filter_labelled(train),
        materialize(mine_tokens(filter_labelled(train))),
        "inner",
    )
    return add_balanced_weights(
        flag_catch_all(add_shape_features(rows)), "is_catch_all"
    )


def encode_tokens(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each row's gate features as a sparse vector in vocabulary order.

    ``feature_count``, ``feature_indexes`` and ``feature_values`` are the three parts of an MLlib
    sparse vector. The shape features come last and are always present.
    """
    indexes_by_key = (
        join_lookup(
            find_contained_tokens(distinct_keys(rows), vocabulary),
            index_tokens(vocabulary.select(*TOKEN_COLS)),
            TOKEN_COLS,
        )
        .groupBy(*KEY_COLS)
        .agg(sort_array(collect_set("token_index")).alias("_set"))
    )
    features = with_vocabulary_size(
        join_lookup(
            add_shape_features(normalize_labels(rows)), indexes_by_key, KEY_COLS, "left"
        ),
        vocabulary,
    )
    vocab_size = col("vocabulary_size")
    num_shape_features = len(SHAPE_FEATURES)
    token_indexes = coalesce("_set", array().cast("array<long>"))
    token_values = array_repeat(lit(1).cast("long"), F.size(token_indexes))
    return features.select(
        *rows.columns,
        (vocab_size + num_shape_features).alias("feature_count"),
        concat(
            token_indexes, sequence(vocab_size, vocab_size + num_shape_features - 1)
        ).alias("feature_indexes"),
        concat(token_values, array(*SHAPE_FEATURES)).alias("feature_values"),
    )


def _count_labels(train: DataFrame, rows: DataFrame | None) -> DataFrame:
    """Count ``train_rows`` and ``catch_all_rows`` per distinct label, and flag the labels to score as ``wanted``."""
    occurrences = flag_catch_all(filter_labelled(train)).select(
        *LABEL_COLS, "is_catch_all"
    )
    if rows is not None:
        occurrences = occurrences.unionByName(
            rows.select(*LABEL_COLS), allowMissingColumns=True
        )
    agg_exprs = (
        count("is_catch_all").alias("train_rows"),
        count_if(col("is_catch_all") == 1).alias("catch_all_rows"),
        bool_or(col("is_catch_all").isNull()).alias("wanted"),
    )
    return materialize(
        fill_null_labels(occurrences).groupBy(*LABEL_COLS).agg(*agg_exprs)
    )


def _compute_scope_sizes(labels: DataFrame, *extra_aggs: Column) -> DataFrame:
    size_aggs = (F.sum(name).alias(name) for name in ("train_rows", "catch_all_rows"))
    return labels.groupBy("scope_id").agg(*size_aggs, *extra_aggs)


def _find_trainable_scopes(
    labels: DataFrame, dictionary: DataFrame | None
) -> DataFrame:
    """Return row counts for scopes with both classes and, if ``dictionary`` is given, at least one entry.

    Dictionary entries are counted in the same aggregation to avoid a join.
    """
    if dictionary is None:
        sizes = _compute_scope_sizes(labels)
    else:
        combined = labels.unionByName(
            dictionary.select("scope_id", "target_label"), allowMissingColumns=True
        )
        sizes = (
            _compute_scope_sizes(combined, count("target_label").alias("entries"))
            .filter("entries > 0")
            .drop("entries")
        )
    return materialize(sizes.filter("catch_all_rows BETWEEN 1 AND train_rows - 1"))


def _build_gate_data(
    labels: DataFrame, scopes: DataFrame, vocabulary: DataFrame
) -> GateData:
    vectors = materialize(_encode_labels(labels, vocabulary))
    return GateData(
        scopes.drop("catch_all_rows"),
        vocabulary,
        vectors.filter("train_rows > 0"),
        vectors.filter("wanted"),
    )


def _encode_labels(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return _assemble_gate_features(
        match_vocabulary(labels, vocabulary, are_distinct=True)
    )


def _assemble_gate_features(labels: DataFrame) -> DataFrame:
    vectors = forest.assemble_features(
        add_shape_features(labels), SHAPE_FEATURES, "tokens"
    )
    return vectors.drop("input_key", "tokens", *SHAPE_FEATURES)
