"""Find candidate tokens and all their occurrences by ranking suffixes with prefix doubling.

A substring can be a token of two keys only if it is a branching repeat: the longest common prefix of adjacent suffixes
in sorted order. Suffixes are never stored in full, only as a position in a key and the rank of the prefix compared so
far. Each iteration ranks the suffixes by their previous rank and next chunk of text, doubling the compared length.

A suffix stays active only while it is tied with a suffix of another key that has a different preceding character.
Otherwise its longer prefixes cannot be tokens, since the match would extend to the left. Within a long passage shared
by many keys, only the first suffix stays active, so shuffle volume scales with key length rather than its square.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    min_by,
    shiftrightunsigned,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)

from labelwright.functions import text
from labelwright.operators.containment import MIN_TOKEN_LENGTH, key_slice
from labelwright.operators.scaling import (
    join_lookup,
    materialize,
    materialize_with_metric,
    rank_within,
    repartition_evenly,
)

INITIAL_CHUNK_LENGTH = 32

TIE_COLS = ["scope_id", "rank", "stretch"]
BRANCH_COLS = ["scope_id", "rank", "ending"]


def find_repeat_occurrences(
    keys: DataFrame, first_stretch: int = INITIAL_CHUNK_LENGTH
) -> DataFrame:
    """Return candidate token occurrences in distinct ``keys`` with a ``key_id``, deduplicated per key and context.

    The columns are ``scope_id, token, key_id``, the characters ``before`` and ``after`` the token ('' at a key
    boundary), and ``lot``, a sampling value in [0, 1) that depends only on the key and the token.
    """
    starts = repartition_evenly(keys, "key_id").withColumn(
        "start", explode(text.ngram_starts("input_key", MIN_TOKEN_LENGTH))
    )
    starts = starts.withColumn("rank", lit(0).cast("long"))
    prefix_length = 0
    width = first_stretch
    occurrences = []
    while True:
        suffixes = materialize(_extract_next_chunks(starts, prefix_length, width))
        is_active = col("is_diverse") & (length("stretch") == width)
        tie_groups, num_active = materialize_with_metric(
            _ties(suffixes), count_if(is_active)
        )
        tie_groups = rank_within(
            tie_groups, ["scope_id"], ["rank", "stretch"], "new_rank"
        )
        occurrences.append(
            _find_occurrences(
                suffixes,
                materialize(_find_branches(tie_groups, keys, prefix_length, width)),
                prefix_length,
            )
        )
        if not num_active:
            return reduce(DataFrame.union, occurrences).distinct()
        active_suffixes = join_lookup(
            suffixes,
            tie_groups.filter(is_active).select(*TIE_COLS, "new_rank"),
            TIE_COLS,
        )
        starts = _join_keys(
            active_suffixes.select("key_id", "start", col("new_rank").alias("rank")),
            keys,
        )
        prefix_length = width = prefix_length + width


def occurrence_sampling_value() -> Column:
    """Return ``lot``, a deterministic sampling value in [0, 1) hashed from ``key_hash`` and ``token``."""
    return (shiftrightunsigned(xxhash64("key_hash", "token"), 16) / 2.0**48).alias(
        "lot"
    )


def _join_keys(positions: DataFrame, keys: DataFrame) -> DataFrame:
    """Join positions to their keys on ``key_id``, grouping them first so each key's text is shuffled only once."""
    grouped = positions.groupBy("key_id").agg(
        collect_list(struct(*positions.drop("key_id").columns)).alias("places")
    )
    return keys.join(grouped, "key_id").select(*keys.columns, inline("places"))


def _extract_next_chunks(
    starts: DataFrame, prefix_length: int, width: int
) -> DataFrame:
    start = col("start")
    return starts.select(
        *("scope_id", "key_id", "start", "rank"),
        xxhash64("input_key").alias("key_hash"),
        when(start > 1, key_slice(start - 1, 1)).otherwise("").alias("before"),
        key_slice(start + prefix_length, width).alias("stretch"),
    )


def _ties(suffixes: DataFrame) -> DataFrame:
    """Return one representative per group of tied suffixes, flagging groups that differ in both key and left context."""
    left_context = when(col("before") == "", -1 - col("key_id")).otherwise(
        F.ascii("before")
    )
    is_diverse = (F.min(left_context) != F.max(left_context)) & (
        F.min("key_id") != F.max("key_id")
    )
    representative = F.min("key_id").alias("key_id"), min_by("start", "key_id").alias(
        "start"
    )
    return suffixes.groupBy(*TIE_COLS).agg(
        *representative, is_diverse.alias("is_diverse")
    )


def _find_branches(
    tie_groups: DataFrame, keys: DataFrame, prefix_length: int, width: int
) -> DataFrame:
    """Return each ``token`` that ends in the current chunk, with its prefix ``rank`` and its ``ending`` in the chunk."""
    join_cols = ["scope_id", "rank", "new_rank"]
    next_groups = tie_groups.select(
        "scope_id", "rank", col("new_rank") - 1, "stretch"
    ).toDF(*join_cols, "next")
    adjacent_pairs = tie_groups.join(next_groups, join_cols).filter(
        startswith("next", _prefix_gram("stretch", prefix_length))
    )
    terminal_groups = tie_groups.filter(col("is_diverse") & (length("stretch") < width))
    endings = adjacent_pairs.withColumn(
        "ending", text.common_prefix("stretch", "next")
    ).drop("next")
    endings = endings.unionByName(terminal_groups.withColumn("ending", col("stretch")))
    representatives = (
        endings.select(*BRANCH_COLS, "key_id", "start")
        .dropDuplicates(BRANCH_COLS)
        .drop("scope_id")
    )
    return _join_keys(representatives, keys).select(
        *BRANCH_COLS,
        key_slice("start", prefix_length + length("ending")).alias("token"),
    )


def _prefix_gram(chunk_col: str, prefix_length: int) -> Column:
    """Return the chunk prefix that any token ending in this chunk must include to reach the minimum length."""
    return left(chunk_col, lit(max(MIN_TOKEN_LENGTH - prefix_length, 0)))


def _find_occurrences(
    suffixes: DataFrame, branches: DataFrame, prefix_length: int
) -> DataFrame:
    """Match suffixes to tokens, probing only the ending lengths that exist for each suffix's rank and prefix n-gram."""
    lengths = branches.groupBy(
        "scope_id", "rank", _prefix_gram("ending", prefix_length).alias("gram")
    )
    lengths = lengths.agg(collect_set(length("ending")).alias("lengths"))
    probes = join_lookup(
        suffixes.withColumn("gram", _prefix_gram("stretch", prefix_length)),
        lengths,
        ["scope_id", "rank", "gram"],
    )
    probes = probes.withColumn("length", explode("lengths")).withColumn(
        "ending", left("stretch", "length")
    )
    probes = probes.withColumn("after", substring("stretch", col("length") + 1, 1))
    return join_lookup(probes, branches, BRANCH_COLS).select(
        "scope_id", "token", "key_id", "before", "after", occurrence_sampling_value()
    )
