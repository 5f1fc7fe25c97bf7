"""Deterministic samples and splits, independent of storage order, partitioning and other scopes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, sqrt, when

from labelwright.functions import draws
from labelwright.functions.draws import SEED, TRAIN_PERCENT
from labelwright.operators.labels import filter_labelled, normalize_labels
from labelwright.operators.scaling import (
    join_lookup,
    materialize,
    rank_within,
    top_rows,
)

FOLDS = 5


def head_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each scope by ``row_id``, with their ``row_rank``."""
    return top_rows(rows, ["scope_id"], ["row_id"], count, "row_rank")


def holdout_split(
    rows: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add ``split`` ('train' or 'holdout') by hashing ``row_id``, so adding rows never reassigns existing ones."""
    return rows.withColumn(
        "split", draws.split_name(draws.is_in_training_split("row_id", seed, percent))
    )


def training_rows(
    rows: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Return the labelled rows that ``holdout_split`` assigns to the training split."""
    return train_sample(filter_labelled(rows), seed, percent)


def key_split(
    rows: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT, folds: int = FOLDS
) -> DataFrame:
    """Add ``input_key`` and hash it into a ``split`` and ``fold``, so that all spellings of a key stay together."""
    return normalize_labels(rows).withColumns(
        {
            "split": draws.split_name(
                draws.is_in_training_split("input_key", seed, percent)
            ),
            "fold": draws.seeded_hash("input_key", seed) % folds,
        }
    )


def split_by_scope(
    rows: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Return ``scope_id, split``, assigning exactly ``percent`` of the scopes in ``rows`` to the training split."""
    scopes = (
        rows.select("scope_id")
        .distinct()
        .withColumns({"pool": lit(0), "lot": draws.digest("scope_id", seed)})
    )
    ranked = rank_within(scopes, ["pool"], ["lot"], "place")
    train_size = ranked.groupBy("pool").agg(
        draws.rounded_percent_of(F.count("*"), percent).alias("quota")
    )
    split = draws.split_name(col("place") < col("quota"))
    return join_lookup(ranked, train_size, "pool").select(
        "scope_id", split.alias("split")
    )


def train_sample(
    rows: DataFrame, seed: int = SEED, percent: int = TRAIN_PERCENT, exact: bool = False
) -> DataFrame:
    """Sample about ``percent`` of the rows without replacement, or exactly that share of each scope if ``exact``."""
    if not exact:
        return rows.filter(draws.is_in_training_split("row_id", seed, percent))
    return _sample_exact_per_stratum(
        rows,
        [],
        lambda stratum_size: draws.rounded_percent_of(stratum_size, percent),
        seed,
    )


def downsample_majority(rows: DataFrame, label_col: str, seed: int = SEED) -> DataFrame:
    """Downsample each class to the size of its scope's minority class. Scopes with only one class are dropped."""
    scope_window = Window.partitionBy("scope_id")

    def get_minority_class_size(stratum_size: Column) -> Column:
        return when(
            F.min(label_col).over(scope_window) != F.max(label_col).over(scope_window),
            F.min(stratum_size).over(scope_window),
        )

    return _sample_exact_per_stratum(
        rows.filter(col(label_col).isNotNull()),
        [label_col],
        get_minority_class_size,
        seed,
    )


def _sample_exact_per_stratum(
    rows: DataFrame,
    stratify_by: Sequence[str],
    sample_size_fn: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Keep the ``sample_size_fn(stratum size)`` rows with the smallest seeded hashes in each stratum of a scope.

    Hashes are uniform, so they split a stratum of n rows into about sqrt(n) evenly sized buckets. A histogram of
    the buckets determines which are kept in full, and only the boundary bucket containing the cutoff is sorted.
    """
    stratum_cols = ["scope_id", *stratify_by]
    bucket_cols = ["scope_id", *stratify_by, "_band"]
    stratum_sizes = rows.groupBy(*stratum_cols).count()
    sample_sizes = materialize(
        stratum_sizes.select(
            *stratum_cols,
            sample_size_fn(col("count")).alias("_quota"),
            sqrt("count").alias("_bands")
        )
    )
    bucketed_rows = (
        join_lookup(rows, sample_sizes, stratum_cols)
        .withColumn("_draw", draws.seeded_hash("row_id", seed))
        .withColumn("_band", floor(col("_draw") * col("_bands") / 2**draws.HASH_BITS))
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*stratum_cols).orderBy("_band")
    ) - col("_rows")
    buckets = materialize(
        bucketed_rows.groupBy(*bucket_cols, "_quota")
        .agg(F.count("*").alias("_rows"))
        .select(*bucket_cols, "_rows", (col("_quota") - preceding_count).alias("_room"))
        .filter(col("_room") > 0)
    )
    is_fully_sampled = col("_room") >= col("_rows")
    full_bucket_rows = join_lookup(
        bucketed_rows, buckets.filter(is_fully_sampled), bucket_cols, "left_semi"
    )
    boundary_rows = (
        join_lookup(bucketed_rows, buckets.filter(~is_fully_sampled), bucket_cols)
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*bucket_cols).orderBy("_draw", "row_id")
            ),
        )
        .filter(col("_place") <= col("_room"))
    )
    return full_bucket_rows.select(*rows.columns).unionByName(
        boundary_rows.select(*rows.columns)
    )
