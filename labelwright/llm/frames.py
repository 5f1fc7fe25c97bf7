"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    lit,
    octet_length,
    row_number,
    to_json,
    xxhash64,
)

from labelwright.llm.batches import text_or_empty
from labelwright.operators.scaling import join_lookup, materialize, top_rows
from labelwright.session import default_settings

# Texts larger than this fraction of a sample's byte budget are considered only after all shorter texts.
LONG_TEXT_FRACTION = 1 / 16


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes shuffle files as soon as their query finishes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark delete its shuffle files immediately."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def deduplicate_by_key(
    df: DataFrame, key_cols: list[str], duplicate_keys: DataFrame
) -> DataFrame:
    """Deterministically keep one ``row`` struct per key. Only keys in ``duplicate_keys`` are deduplicated."""
    if duplicate_keys.isEmpty():
        return df
    duplicate_df, unique_df = (
        join_lookup(df, duplicate_keys.select(*key_cols), key_cols, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_df.union(
        top_rows(duplicate_df, key_cols, [to_json("row")], 1, "copy").drop("copy")
    )


def collect_training_sample(
    df: DataFrame,
    key_col: str,
    text_col: str,
    row_budget: int,
    byte_budget: int,
    among: DataFrame,
    class_filters: Sequence[Column | str] = ("true",),
) -> pa.Table:
    """Collect a deterministic sample of at most ``row_budget`` untruncated texts and ``byte_budget`` bytes.

    ``among`` lists the eligible ``key_col`` values; its other columns are returned alongside the texts.
    ``class_filters`` are predicates on ``among``. Their classes are sampled round-robin so that rare classes are
    represented. A text that exceeds the remaining budget is skipped and sampling continues.
    """
    sample_hash = xxhash64(*among.columns).alias("_draw")
    class_dfs = (
        among.filter(condition)
        .distinct()
        .select("*", sample_hash)
        .orderBy("_draw")
        .limit(row_budget)
        for condition in class_filters
    )
    sampled_keys = reduce(
        DataFrame.union,
        (
            class_df.withColumn("_class", lit(class_id))
            for class_id, class_df in enumerate(class_dfs)
        ),
    )
    texts = df.select(key_col, text_or_empty(text_col).alias(text_col)).filter(
        octet_length(text_col) <= byte_budget
    )
    candidates = materialize(texts.join(broadcast(sampled_keys), key_col))

    sizes = candidates.groupBy("_class", "_draw").agg(
        count("*").alias("rows"), F.sum(octet_length(text_col)).alias("size")
    )
    ranked_groups = sizes.withColumn(
        "turn", row_number().over(Window.partitionBy("_class").orderBy("_draw"))
    ).collect()
    long_text_bytes = LONG_TEXT_FRACTION * byte_budget
    selected_hashes = []
    for group in sorted(
        ranked_groups,
        key=lambda group: (group.size > long_text_bytes, group.turn, group["_class"]),
    ):
        if group.rows <= row_budget and group.size <= byte_budget:
            row_budget, byte_budget = row_budget - group.rows, byte_budget - group.size
            selected_hashes.append(group["_draw"])
    selected_hashes = df.sparkSession.createDataFrame(
        pa.table({"_draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = candidates.join(broadcast(selected_hashes), "_draw").drop(
        "_class", "_draw"
    )
    return sample.toArrow().sort_by([(name, "ascending") for name in sample.columns])
