"""Row-level label features and per-scope class statistics.

A *scope* is one client's category. It has its own labels, dictionary and models, and every operator
works on all scopes at once. A row is *labelled* if its ``manual_label`` is not null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, row_number, struct, when

from labelwright.functions import text
from labelwright.operators.scaling import join_lookup, materialize

LABEL_COLS = ["scope_id", "input_label"]
KEY_COLS = ["scope_id", "input_key"]

SHAPE_FEATURES = ("label_length", "has_digit", "has_special_char")


def require_columns(
    df: DataFrame, required_cols: Sequence[str], table_name: str
) -> None:
    """Raise a ``ValueError`` listing the missing columns, if any."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(f"The {table_name} lacks the column(s) {', '.join(missing)}.")


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping`` and rename them to the names this library expects."""
    require_columns(df, list(mapping), "table")
    return df.withColumnsRenamed(dict(mapping)).select(*mapping.values())


def normalize_labels(
    df: DataFrame, label_col: str = "input_label", key: str = "input_key"
) -> DataFrame:
    """Add the label's normalized matching key."""
    return df.withColumn(key, text.label_key(label_col))


def fill_null_labels(rows: DataFrame) -> DataFrame:
    """Replace a null ``input_label`` with an empty string so that it can be used as a grouping and join key."""
    return rows.withColumn("input_label", text.label_or_empty("input_label"))


def distinct_labels(rows: DataFrame) -> DataFrame:
    """Return ``scope_id, input_label, input_key`` for each distinct raw label in a scope."""
    return normalize_labels(fill_null_labels(rows).select(*LABEL_COLS).distinct())


def distinct_keys(rows: DataFrame) -> DataFrame:
    """Return ``scope_id, input_key`` for each distinct key in a scope."""
    return normalize_labels(rows).select(*KEY_COLS).distinct()


def join_by_label(
    rows: DataFrame, label_results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-label results back to rows, preserving the original ``input_label``, including nulls."""
    keyed = rows.withColumn("_label", text.label_or_empty("input_label"))
    joined = join_lookup(
        keyed,
        label_results.withColumnRenamed("input_label", "_label"),
        ["scope_id", "_label"],
        how,
    )
    return joined.drop("_label")


def filter_labelled(rows: DataFrame) -> DataFrame:
    return rows.filter(col("manual_label").isNotNull())


def filter_mapped_to_entry(rows: DataFrame) -> DataFrame:
    """Return the labelled rows whose manual label is not catch-all."""
    return rows.filter(~text.is_catch_all("manual_label"))


def add_shape_features(rows: DataFrame) -> DataFrame:
    """Add the raw label's length, and flags for digits and special characters."""
    feature_funcs = (text.label_length, text.has_digit, text.has_special_char)
    return rows.withColumns(
        {name: func("input_label") for name, func in zip(SHAPE_FEATURES, feature_funcs)}
    )


def flag_catch_all(
    rows: DataFrame, label_col: str = "manual_label", flag_col: str = "is_catch_all"
) -> DataFrame:
    """Add a flag column: 1 for a catch-all label, 0 for any other label and null for a null label."""
    return rows.withColumn(flag_col, text.is_catch_all(label_col).cast("long"))


def class_counts(rows: DataFrame, label_col: str) -> DataFrame:
    """Return one row per scope and class, with ``class_rows``, a dense ``class_code`` and a balanced ``weight``.

    The weight is ``n / (k * class_rows)`` for ``n`` rows in ``k`` classes, so all classes have equal total weight.
    """
    scope_window = Window.partitionBy("scope_id")
    counts = (
        rows.filter(col(label_col).isNotNull())
        .groupBy("scope_id", label_col)
        .agg(count("*").alias("class_rows"))
    )
    return counts.withColumns(
        {
            "class_code": (row_number().over(scope_window.orderBy(label_col)) - 1).cast(
                "long"
            ),
            "weight": F.sum("class_rows").over(scope_window)
            / (count("*").over(scope_window) * col("class_rows")),
        }
    )


def add_balanced_weights(rows: DataFrame, label_col: str) -> DataFrame:
    """Join the columns of ``count_classes`` to every row with a non-null class."""
    return join_lookup(
        rows, materialize(class_counts(rows, label_col)), ["scope_id", label_col]
    )


def encode_class(rows: DataFrame, label_col: str) -> DataFrame:
    """Add ``class_code``, the zero-based index of the class among those present in its scope."""
    return add_balanced_weights(rows, label_col).drop("class_rows", "weight")


def count_ground_truth(rows: DataFrame) -> DataFrame:
    """Count the labelled rows per key and ``truth``, the manual label with spaces removed."""
    return (
        normalize_labels(filter_labelled(rows))
        .groupBy(*KEY_COLS, text.remove_spaces("manual_label").alias("truth"))
        .count()
    )


def _aggregate_ground_truth(rows: DataFrame, truth_expr: Column) -> DataFrame:
    label_counts = (
        normalize_labels(filter_labelled(rows))
        .groupBy(*KEY_COLS, truth_expr.alias("truth"))
        .count()
    )
    return label_counts.groupBy(*KEY_COLS).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("truth_count"),
        min_by("truth", struct(-col("count"), "truth")).alias("top_truth"),
        F.max("count").alias("top_rows"),
    )


def get_consensus_labels(rows: DataFrame) -> DataFrame:
    """Return each labelled key's most frequent manual label as ``mapped_label``, breaking ties by ascending label."""
    key_stats = _aggregate_ground_truth(rows, text.normalize_catch_all("manual_label"))
    return key_stats.select(*KEY_COLS, col("top_truth").alias("mapped_label"))


def find_conflicting_keys(rows: DataFrame) -> DataFrame:
    """Return keys with more than one distinct manual label, ignoring spaces and catch-all spelling variants."""
    truth_expr = when(text.is_catch_all("manual_label"), text.CATCH_ALL).otherwise(
        text.remove_spaces("manual_label")
    )
    return _aggregate_ground_truth(rows, truth_expr).filter(col("truth_count") > 1)
