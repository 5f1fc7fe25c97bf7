"""Column expressions for the similarity of two keys. Scores lie in [0, 1] and are 0 if either key is empty."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    contains,
    greatest,
    length,
    lit,
    pandas_udf,
    size,
    try_divide,
    when,
)

from labelwright.functions import distances
from labelwright.functions.text import (
    to_column,
    distinct_ngrams,
    longest_common_substring,
    safe_divide,
)


def _apply_similarity_udf(
    measure: Callable, left: Column | str, right: Column | str
) -> Column:
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            measure(a.fillna("").to_numpy(object), b.fillna("").to_numpy(object))
        )

    score.__name__ = measure.__name__
    # Mark as nondeterministic, or Spark would inline the UDF into filters on its result and push them below a distinct.
    return pandas_udf(score, "double").asNondeterministic()(left, right)


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Return the Jaro-Winkler similarity: the Jaro score, plus a common-prefix bonus if that score exceeds 0.7."""
    return _apply_similarity_udf(distances.jaro_winkler, left, right)


def damerau_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Damerau-Levenshtein distance, which unlike ``levenshtein`` allows adjacent transpositions."""
    return _apply_similarity_udf(distances.damerau_distance, left, right).cast("long")


def edit_similarity(
    distance: Column | str, left: Column | str, right: Column | str
) -> Column:
    """Return one minus the ratio of the edit distance to the longer key's length."""
    return coalesce(
        1 - try_divide(distance, greatest(length(left), length(right))), lit(0.0)
    )


def damerau(left: Column | str, right: Column | str) -> Column:
    """Return the ``edit_similarity`` based on ``damerau_distance``."""
    return edit_similarity(damerau_distance(left, right), left, right)


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection over union) of the keys' character sets."""
    left = distinct_ngrams(left, 1)
    right = distinct_ngrams(right, 1)
    return safe_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def common_substring_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common substring. Fastest with the shorter key on the left."""
    common_substring = when(contains(right, left), to_column(left)).otherwise(
        longest_common_substring(left, right)
    )
    return length(common_substring).cast("long")
