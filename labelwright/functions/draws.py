"""Seeded pseudo-random draws that depend on a value alone, never on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, conv, lit, md5, substring, when

from labelwright.functions.text import to_column

# Default seed and training share of every split.
SEED = 101
TRAIN_PERCENT = 70

HASH_BITS = 32


def digest(value: Column | str, seed: int = SEED) -> Column:
    """The hexadecimal MD5 of ``seed:value``."""
    return md5(concat(lit(f"{seed}:"), to_column(value).cast("string")))


def seeded_hash(value: Column | str, seed: int = SEED) -> Column:
    """The first 32 bits of the MD5 of ``seed:value``, which any other tool can reproduce."""
    return conv(substring(digest(value, seed), 1, HASH_BITS // 4), 16, 10).cast("long")


def is_in_training_split(
    value: Column | str, seed: int = SEED, percent: int = TRAIN_PERCENT
) -> Column:
    """True for about ``percent`` of all values."""
    return seeded_hash(value, seed) % 100 < percent


def split_name(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("holdout")


def rounded_percent_of(count: Column | str, percent: int = TRAIN_PERCENT) -> Column:
    """``percent`` of a count in whole numbers, halves going up."""
    return call_function("div", to_column(count) * percent + 50, lit(100))
