"""Confidence thresholds for accepting mappings without manual review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from labelwright.operators.gate import is_routed
from labelwright.operators.scaling import join_lookup, running_totals

TARGET_PRECISION_PERCENT = 90
CONFIDENCE_DECIMALS = 9


def confidence() -> Column:
    """Return the probability from the stage that decided each row of ``Mapper.map_labels``."""
    probability = when(is_routed(), col("match_prob")).otherwise(col("catch_all_prob"))
    return F.round(probability, CONFIDENCE_DECIMALS).alias("confidence")


def compute_confidence_thresholds(
    evaluated: DataFrame, precision_percent: float = TARGET_PRECISION_PERCENT
) -> DataFrame:
    """Return each scope's lowest ``confidence`` threshold that meets ``precision_percent``, or null if none does.

    Precision is the percentage of rows at or above the threshold for which ``is_right`` is true.
    """
    counts = count("*").alias("rows"), count_if("is_right").alias("right")
    levels = evaluated.groupBy("scope_id", "confidence").agg(*counts)
    cumulative_cols = {"rows_above": col("rows"), "right_above": col("right")}
    levels = running_totals(
        levels, ["scope_id"], [desc("confidence")], **cumulative_cols
    )
    meets_precision = 100 * (col("right") + col("right_above")) >= precision_percent * (
        col("rows") + col("rows_above")
    )
    return levels.groupBy("scope_id").agg(
        F.min(when(meets_precision, col("confidence"))).alias("threshold")
    )


def flag_accepted(mapped: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the scope's ``threshold`` and an ``is_accepted`` flag, which is false if confidence or threshold is null."""
    is_accepted = coalesce(col("confidence") >= col("threshold"), lit(False)).alias(
        "is_accepted"
    )
    return join_lookup(mapped, thresholds, "scope_id", "left").select(
        *mapped.columns, "threshold", is_accepted
    )
