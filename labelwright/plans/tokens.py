"""Jobs that mine and analyze common substrings of labels (tokens), used as features by the gate classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit

from labelwright.operators import gate, mining, vocabulary
from labelwright.operators.containment import TOKEN_COLS
from labelwright.operators.labels import LABEL_COLS, SHAPE_FEATURES, distinct_labels
from labelwright.operators.sampling import training_rows
from labelwright.operators.scaling import materialize
from labelwright.operators.vocabulary import token_count, format_token_list
from labelwright.session import new_scratch_path
from labelwright.sources import tables
from labelwright.sources.stored import StoredTable

MAX_MISS_PERCENT = 10


def shared_substring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's label pairs that share a substring, with their longest common substring."""
    return mining.find_shared_substrings(tables.labels(spark, data_dir))


def label_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens mined by comparing each distinct label with the other labels in its scope."""
    rows = tables.labels(spark, data_dir)
    label_tokens = vocabulary.attach_tokens(
        distinct_labels(rows), mining.mine_tokens(rows)
    )
    return label_tokens.select(
        "scope_id",
        "input_label",
        format_token_list().alias("tokens"),
        token_count().alias("token_count"),
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scope's indexed vocabulary, with the number of labels each token was mined from."""
    return vocabulary.build_token_vocabulary(tables.labels(spark, data_dir)).select(
        *TOKEN_COLS, "token_index", "label_count"
    )


def approx_token_vocabulary(
    spark: SparkSession, data_dir: str, may_miss_percent: int = MAX_MISS_PERCENT
) -> DataFrame:
    """Mine an approximate vocabulary by comparing a sample of the labels that contain each token.

    Guarantees no false positives and, by default, at least 90% recall per scope.
    """
    return mining.sample_vocabulary(tables.labels(spark, data_dir), may_miss_percent)


def match_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens each incoming label contains, using its scope's vocabulary."""
    tokens = materialize(mining.mine_vocabulary(tables.labels(spark, data_dir)))
    matched = vocabulary.match_vocabulary(tables.read_arrivals(spark, data_dir), tokens)
    return matched.select(
        "arrival_id",
        "scope_id",
        format_token_list().alias("tokens"),
        token_count().alias("token_count"),
    )


def gate_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens, shape features, class and class weight for each training row with at least one mined token."""
    rows = gate.build_training_table(training_rows(tables.labels(spark, data_dir)))
    return rows.select(
        "row_id",
        "scope_id",
        format_token_list().alias("tokens"),
        *SHAPE_FEATURES,
        "is_catch_all",
        "weight"
    )


def gate_scoring_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row as a sparse vector indexed by the training vocabulary, exploded to one row per vector entry."""
    rows = tables.labels(spark, data_dir)
    vectors = gate.encode_tokens(
        rows, materialize(mining.mine_vocabulary(training_rows(rows)))
    )
    exploded_features = inline(arrays_zip("feature_indexes", "feature_values")).alias(
        "feature_index", "feature_value"
    )
    return vectors.select("row_id", "scope_id", exploded_features)


def token_catch_all_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's catch-all rate and its lift over the scope's base rate."""
    rows = tables.labels(spark, data_dir)
    return vocabulary.compute_catch_all_rates(
        rows, materialize(mining.mine_vocabulary(rows))
    )


def mined_versus_contained_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that contain vocabulary tokens not mined from them.

    Their features depend on whether tokens are assigned by mining or by substring matching.
    """
    return vocabulary.find_unmined_tokens(tables.labels(spark, data_dir)).select(
        "scope_id",
        "input_label",
        token_count("mined").alias("mined_count"),
        token_count("contained").alias("contained_count"),
        format_token_list("extra").alias("extra_tokens"),
    )


def extend_vocabulary(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Append new tokens from incoming labels to the stored vocabulary, preserving existing token indexes."""
    known_labels, incoming_labels = (
        tables.read_table(spark, data_dir, name).select(*LABEL_COLS)
        for name in ("input_labels", "incoming_labels")
    )
    table = StoredTable(spark, table_dir or new_scratch_path(spark, "vocabulary"))
    table.start_with(
        lambda: vocabulary.index_tokens(
            mining.mine_vocabulary(known_labels)
        ).withColumn("is_new", lit(False))
    )
    new_tokens = vocabulary.index_new_tokens(
        table.read(), mining.mine_vocabulary(known_labels.union(incoming_labels))
    )
    return table.append(new_tokens.withColumn("is_new", lit(True))).read()
