"""Bucketing of large dictionaries by similarity, so that most buckets can be pruned for each key.

Each bucket (the ``shelf`` column) is summarized by its length range, its prefix range, and the union and intersection
of its entries' characters. These give an upper bound on a key's score against any entry in the bucket. A first pass
compares each key with the entries sharing its prefix to set a lower bound (the ``floor`` column). The key then probes
only buckets whose upper bound reaches that lower bound; a pruned bucket costs one comparison and no shuffled rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    floor,
    greatest,
    least,
    left,
    lit,
)

from labelwright.functions import text
from labelwright.functions.distances import WINKLER_PREFIX, WINKLER_SCALE
from labelwright.functions.measures import (
    COMMON_SUBSTRING,
    DAMERAU,
    JACCARD,
    JARO_WINKLER,
    SCORE_DECIMALS,
)
from labelwright.operators.labels import KEY_COLS
from labelwright.operators.scaling import (
    join_lookup,
    materialize,
    assign_block,
    rank_within,
    tile,
)

BUCKET_COLS = ["scope_id", "shelf"]
BUCKET_PREFIX_LENGTH = 3
ROWS_PER_TILE = 4096


def bucket_by_prefix(rows: DataFrame, key: str, bucket_counts: DataFrame) -> DataFrame:
    """Hash the key prefix to a first-pass bucket (``shelf``). ``bucket_counts`` holds ``shelves`` per scope."""
    bucket = assign_block("shelves", left(key, lit(BUCKET_PREFIX_LENGTH)))
    return join_lookup(rows, bucket_counts, "scope_id").select(
        *rows.columns, bucket.alias("shelf")
    )


def bucket_entries(entries: DataFrame, measure: str, bucket_size: int) -> DataFrame:
    """Add each entry's character ``mask`` and bucket (``shelf``), ordered to keep the measure's upper bounds tight."""
    masked = materialize(entries.withColumn("mask", text.character_mask("target_key")))
    size = bit_count("mask") if measure == JACCARD else F.length("target_key")
    order = [size, "target_key" if measure == JARO_WINKLER else "mask", "target_ord"]
    ranked = rank_within(masked, ["scope_id"], order, "shelf")
    return ranked.withColumn("shelf", floor(col("shelf") / bucket_size))


def visits(floors: DataFrame, shelved: DataFrame, measure: str) -> DataFrame:
    """Return ``scope_id, input_key, shelf`` for each bucket where an entry could score at least the key's ``floor``."""
    length = F.length("target_key")
    distinct_chars = bit_count("mask")
    prefix = left("target_key", lit(WINKLER_PREFIX))
    bucket_stats = shelved.groupBy(*BUCKET_COLS).agg(
        F.min(length).alias("shortest"),
        F.max(length).alias("longest"),
        F.min(distinct_chars).alias("fewest_kinds"),
        F.max(distinct_chars).alias("most_kinds"),
        F.min(prefix).alias("first_opening"),
        F.max(prefix).alias("last_opening"),
        bit_or("mask").alias("in_any"),
        bit_and("mask").alias("in_all"),
    )
    keys = materialize(floors.withColumn("mask", text.character_mask("input_key")))
    pairs = tile(
        keys, materialize(bucket_stats), ["scope_id"], ROWS_PER_TILE, ROWS_PER_TILE
    ).join()
    return pairs.filter(
        SCORE_UPPER_BOUNDS[measure]() >= col("floor") - 2 * 10.0**-SCORE_DECIMALS
    ).select(*KEY_COLS, "shelf")


def _count_exclusive_bits(mask: str, other_mask: str) -> Column:
    return bit_count(col(mask).bitwiseAND(bitwise_not(other_mask)))


def _shared_characters_upper_bound() -> Column:
    """Return an upper bound on the characters the key shares with any entry in the bucket, including repeats."""
    return least(
        F.length("input_key") - _count_exclusive_bits("mask", "in_any"),
        col("longest") - _count_exclusive_bits("in_all", "mask"),
    )


def _overlap_ratio_upper_bound() -> Column:
    return text.safe_divide(
        _shared_characters_upper_bound(), greatest(F.length("input_key"), "shortest")
    )


def _jaro_winkler_upper_bound() -> Column:
    def is_prefix_in_range(length: Column) -> Column:
        return left("input_key", length).between(
            left("first_opening", length), left("last_opening", length)
        )

    shared = _shared_characters_upper_bound()
    jaro = (
        text.safe_divide(shared, F.length("input_key"))
        + text.safe_divide(shared, greatest(shared, "shortest"))
        + 1
    ) / 3
    prefix_length = sum(
        is_prefix_in_range(lit(i + 1)).cast("int") for i in range(WINKLER_PREFIX)
    )
    return jaro + WINKLER_SCALE * prefix_length * (1 - jaro)


def _jaccard_upper_bound() -> Column:
    key_chars = bit_count("mask")
    entry_only_chars = _count_exclusive_bits("in_all", "mask")
    shared = least(
        key_chars - _count_exclusive_bits("mask", "in_any"),
        col("most_kinds") - entry_only_chars,
    )
    return text.safe_divide(
        shared, key_chars + greatest(entry_only_chars, col("fewest_kinds") - shared)
    )


SCORE_UPPER_BOUNDS = {
    JARO_WINKLER: _jaro_winkler_upper_bound,
    DAMERAU: _overlap_ratio_upper_bound,
    JACCARD: _jaccard_upper_bound,
    COMMON_SUBSTRING: _overlap_ratio_upper_bound,
}
