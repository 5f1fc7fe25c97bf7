"""Jobs that profile, split, sample and weight the labelled rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, length

from labelwright.operators import evaluation, labels, sampling, workload
from labelwright.operators.dictionary import count_key_collisions
from labelwright.operators.labels import KEY_COLS
from labelwright.operators.scaling import join_lookup
from labelwright.sources import tables

TRIAL_ROWS = 50


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary's deduplicated labels with their order, keys and key collision counts."""
    entries = count_key_collisions(tables.dictionary(spark, data_dir))
    return entries.select(
        "scope_id",
        "target_label",
        "target_ord",
        "listed_times",
        "target_key",
        "labels_with_key",
    )


def label_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized key, shape features and catch-all flag for each row."""
    rows = labels.flag_catch_all(
        labels.add_shape_features(
            labels.normalize_labels(tables.labels(spark, data_dir))
        )
    )
    key_len = length("input_key").cast("long").alias("key_len")
    return rows.select(
        "row_id",
        *KEY_COLS,
        "label_length",
        key_len,
        "has_digit",
        "has_special_char",
        "is_catch_all"
    )


def first_rows_per_scope(
    spark: SparkSession, data_dir: str, count: int = TRIAL_ROWS
) -> DataFrame:
    """Return the first `count` rows of each scope as a trial training set."""
    return sampling.head_rows(tables.labels(spark, data_dir), count)


def train_sample_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 70% of each scope's rows, deterministically and without replacement."""
    return sampling.train_sample(
        tables.labels(spark, data_dir).drop("prior_label"), exact=True
    )


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows 70:30 into train and holdout, flagging keys seen in training because leakage inflates accuracy."""
    rows = labels.normalize_labels(
        sampling.holdout_split(tables.labels(spark, data_dir))
    )
    train_key_flags = rows.groupBy(*KEY_COLS).agg(
        bool_or(col("split") == "train").alias("key_in_train")
    )
    return join_lookup(rows, train_key_flags, KEY_COLS).select(
        "row_id", "scope_id", "split", "key_in_train"
    )


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign splits and folds by key so that variants of a holdout label do not leak into training."""
    return sampling.key_split(tables.labels(spark, data_dir)).select(
        "row_id", *KEY_COLS, "split", "fold"
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catch-all and non-catch-all rows per scope to measure class imbalance."""
    return labels.class_counts(
        labels.flag_catch_all(tables.labels(spark, data_dir)), "is_catch_all"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight labelled rows so that each scope's catch-all and non-catch-all classes have equal total weight."""
    weighted = labels.add_balanced_weights(
        labels.flag_catch_all(tables.labels(spark, data_dir)), "is_catch_all"
    )
    return weighted.select(
        "row_id", "scope_id", "is_catch_all", "class_rows", "class_code", "weight"
    )


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scope's majority class to the size of its minority class."""
    sample = sampling.downsample_majority(
        labels.flag_catch_all(tables.labels(spark, data_dir)), "is_catch_all"
    )
    return sample.select("row_id", "scope_id", "input_label", "is_catch_all")


def prior_mapping_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of prior versus manual catch-all labels as a baseline for the gate classifier."""
    rows = labels.flag_catch_all(
        labels.flag_catch_all(tables.labels(spark, data_dir)),
        "prior_label",
        "predicted",
    )
    return evaluation.confusion_matrix(
        rows.fillna({"predicted": 0}), "is_catch_all", "predicted"
    ).drop("row_count")


def conflicting_manual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting manual labels, which no model can learn consistently."""
    return labels.find_conflicting_keys(tables.labels(spark, data_dir))


def approx_workload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-scope counts of distinct labels, keys and pairs with a common substring to size a run."""
    return workload.estimate_workload(tables.labels(spark, data_dir))
