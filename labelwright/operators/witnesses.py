"""Exact token mining for scopes of any size, without comparing all labels that share a substring.

A key mines a token if it is the key's longest common substring with at least one other key (a *witness*).

1. Rank all suffixes to find the repeated substrings (see ``repeats``), which are the candidate tokens.
2. Group each candidate's occurrences (``holders``) into at most 63 * 63 *contexts* by the preceding and
   following characters. A witness must differ on both sides, or the match would be longer.
3. Compare each occurrence with a few random keys from such contexts, which resolves nearly all of them.
   Retry the rest with larger samples until a witness is found or all partners have been compared.
4. An unresolved occurrence usually shares a longer *covering token* with the sampled keys. Keys containing
   that token cannot be witnesses, so they are excluded once for all occurrences with the same ``cover``.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    length,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from labelwright.functions import substrings, text
from labelwright.operators.containment import (
    KEY_TOKEN_COLS,
    MIN_TOKEN_LENGTH,
    TOKEN_COLS,
)
from labelwright.operators.repeats import (
    INITIAL_CHUNK_LENGTH,
    occurrence_sampling_value,
    find_repeat_occurrences,
)
from labelwright.operators.scaling import (
    apply_per_block,
    join_lookup,
    materialize,
    filter_to_scopes,
    repartition_evenly,
    tile,
)

INITIAL_PARTNER_SAMPLE_SIZE = 2
PARTNER_SAMPLE_GROWTH_FACTOR = 16
INITIAL_OCCURRENCE_SAMPLE_SIZE = 4
OCCURRENCE_SAMPLE_GROWTH_FACTOR = 4
OCCURRENCES_PER_TILE = 256

SIDE_COLS = ("before", "after")
CONTEXT_COLS = [*TOKEN_COLS, *SIDE_COLS]
TOKEN_KEY_ID_COLS = [*TOKEN_COLS, "key_id"]


def search(
    keys: DataFrame, resolve_by: Sequence[str] = tuple(TOKEN_KEY_ID_COLS)
) -> DataFrame:
    """Mine ``scope_id, input_key, token`` rows from distinct ``keys`` with a ``key_id``. May return duplicates.

    With ``resolve_by=TOKEN_COLS``, the search for a token stops once any key has mined it.
    """
    occurrences = materialize(find_repeat_occurrences(keys))
    contexts = materialize(_find_contexts_with_partners(occurrences))
    unresolved = join_lookup(
        occurrences.drop("lot"), contexts.drop("holders"), CONTEXT_COLS
    ).withColumn("cover", lit(""))
    mined_batches = []
    prev_sample_size = 0
    sample_size = INITIAL_PARTNER_SAMPLE_SIZE
    while True:
        mined_batches.append(
            materialize(
                _tokens_of(
                    _sample_witness_pairs(
                        unresolved, occurrences, prev_sample_size, sample_size
                    ),
                    keys,
                )
            )
        )
        mined = reduce(DataFrame.unionByName, mined_batches)
        unresolved = unresolved.filter(col("partners") > sample_size).drop("cover")
        unresolved = materialize(
            join_lookup(
                unresolved,
                mined.select(*resolve_by).distinct(),
                resolve_by,
                "left_anti",
            )
        )
        if unresolved.isEmpty():
            return mined.join(keys, ["scope_id", "key_id"]).select(*KEY_TOKEN_COLS)
        unresolved = materialize(_add_covering_token(unresolved, mined, contexts))
        prev_sample_size = sample_size
        sample_size = sample_size * PARTNER_SAMPLE_GROWTH_FACTOR


def find_candidate_occurrences(keys: DataFrame) -> DataFrame:
    """Filter ``find_repeat_occurrences`` to candidate tokens and add their occurrence count as ``holders``."""
    occurrences = materialize(find_repeat_occurrences(keys))
    return join_lookup(
        occurrences, materialize(_find_candidate_tokens(occurrences)), TOKEN_COLS
    )


def find_candidate_occurrences_per_task(keys: DataFrame) -> DataFrame:
    """Compute ``find_candidate_occurrences`` without shuffling suffixes. Each scope's keys must fit in one task."""

    def find_scope_occurrences(scope: pa.Table) -> dict:
        occurrences = substrings.find_candidate_tokens(
            scope["input_key"].to_pylist(), MIN_TOKEN_LENGTH, INITIAL_CHUNK_LENGTH
        )
        return {
            **occurrences,
            **{
                name: scope[name].take(occurrences["key"])
                for name in ("key_id", "key_hash")
            },
        }

    schema = "token string, key_id long, key_hash long, before string, after string, holders long"
    keys = keys.filter(col("scope_id").isNotNull()).withColumn(
        "key_hash", xxhash64("input_key")
    )
    return (
        apply_per_block([keys], ["scope_id"], find_scope_occurrences, schema)
        .select("*", occurrence_sampling_value())
        .drop("key_hash")
    )


def sample_tokens(
    keys: DataFrame, holders: DataFrame, mined: DataFrame, max_missing_percent: int
) -> DataFrame:
    """Extend the ``mined`` tokens until each scope is missing at most ``max_missing_percent`` of its tokens.

    Only a small random sample of each candidate's occurrences (``holders``) is compared, regardless of its
    frequency. Samples grow for candidates that are neither mined nor exhausted while their scope exceeds the limit.
    """
    # Sample sizes are integers, so the floored position is sufficient and takes far less space than ``lot``.
    holders = materialize(
        holders.withColumn("turn", floor(col("lot") * col("holders"))).drop("lot")
    )
    unresolved = materialize(holders.select(*TOKEN_COLS, "holders").distinct())
    sample_size = INITIAL_OCCURRENCE_SAMPLE_SIZE
    while not unresolved.isEmpty():
        sampled = holders.filter(col("turn") < sample_size).select(
            *CONTEXT_COLS, "key_id"
        )
        if sample_size > INITIAL_OCCURRENCE_SAMPLE_SIZE:
            sampled = materialize(
                join_lookup(sampled, unresolved, TOKEN_COLS, "left_semi")
            )
        pairs = _deduplicate_pairs(
            _join_with_sample(
                sampled, _rename_to_witness_columns(sampled), TOKEN_COLS, sample_size
            ).filter(_differ_on_both_sides())
        )
        mined = materialize(
            mined.union(_tokens_of(pairs, keys).select(*TOKEN_COLS)).distinct()
        )
        unresolved = unresolved.filter(col("holders") > sample_size).join(
            mined, TOKEN_COLS, "left_anti"
        )
        unresolved = materialize(
            filter_to_scopes(
                unresolved,
                _find_incomplete_scopes(mined, unresolved, max_missing_percent),
            )
        )
        sample_size *= OCCURRENCE_SAMPLE_GROWTH_FACTOR
    return mined


def _find_contexts_with_partners(holders: DataFrame) -> DataFrame:
    """Return contexts that have ``partners`` (occurrences differing on both sides), with the token's ``holders`` count."""

    def count_matching(*sides: str) -> Column:
        total = F.sum("count").over(Window.partitionBy(*TOKEN_COLS, *sides))
        return reduce(
            lambda acc, side: when(col(side) != "", acc).otherwise(0), sides, total
        )

    context_counts = (
        holders.groupBy(*CONTEXT_COLS).count().withColumn("holders", count_matching())
    )
    partner_count = (
        col("holders")
        - count_matching("before")
        - count_matching("after")
        + count_matching(*SIDE_COLS)
    )
    return context_counts.select(
        *CONTEXT_COLS, "holders", partner_count.alias("partners")
    ).filter(col("partners") > 0)


def _find_candidate_tokens(holders: DataFrame) -> DataFrame:
    """Prune substrings that cannot be tokens and return the rest with their occurrence count, ``holders``.

    A substring is pruned if all its occurrences have the same preceding character or share a longer substring.
    """
    preceding_code = when(col("before") == "", -1 - col("key_id")).otherwise(
        F.ascii("before")
    )
    agg_exprs = count("*").alias("holders"), (
        F.min(preceding_code) != F.max(preceding_code)
    ).alias("is_maximal")
    maximal_occurrences = join_lookup(
        holders,
        holders.groupBy(*TOKEN_COLS).agg(*agg_exprs).filter("is_maximal"),
        TOKEN_COLS,
    )
    longer_tokens_window = (
        Window.partitionBy("key_id")
        .orderBy(-length("token"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_cover = maximal_occurrences.withColumn(
        "cover",
        max_by(xxhash64("token"), struct("holders", "token")).over(
            longer_tokens_window
        ),
    )
    covers_differ = (count("cover") < count("*")) | (F.min("cover") != F.max("cover"))
    return (
        with_cover.groupBy(*TOKEN_COLS, "holders")
        .agg(covers_differ.alias("differ"))
        .filter("differ")
        .drop("differ")
    )


def _sample_witness_pairs(
    unresolved: DataFrame, holders: DataFrame, prev_sample_size: int, sample_size: int
) -> DataFrame:
    """Sample new ``key_id, witness_id`` pairs, bringing each unresolved occurrence to about ``sample_size`` partners."""
    group_cols = [*CONTEXT_COLS, "cover"]
    position = col("lot") * col("partners")
    unresolved_groups = unresolved.select(*group_cols, "partners").distinct()
    sampled = _join_with_sample(
        _rename_to_witness_columns(holders), unresolved_groups, TOKEN_COLS, sample_size
    )
    sampled = sampled.filter(
        _differ_on_both_sides()
        & (position >= prev_sample_size)
        & (position < sample_size)
    )
    if prev_sample_size:
        covered = holders.select(*TOKEN_KEY_ID_COLS).toDF(
            "scope_id", "cover", "witness_id"
        )
        sampled = sampled.join(covered, covered.columns, "left_anti")
    sampled = materialize(sampled.select(*group_cols, "witness_id"))
    return _deduplicate_pairs(
        _join_with_sample(
            unresolved.select(*group_cols, "key_id"), sampled, group_cols, sample_size
        )
    )


def _rename_to_witness_columns(holders: DataFrame) -> DataFrame:
    return holders.withColumnsRenamed(
        {"key_id": "witness_id", **{side: f"witness_{side}" for side in SIDE_COLS}}
    )


def _differ_on_both_sides() -> Column:
    before_differs, after_differs = (
        (col(side) == "") | (col(side) != col(f"witness_{side}")) for side in SIDE_COLS
    )
    return before_differs & after_differs


def _join_with_sample(
    rows: DataFrame, other_rows: DataFrame, join_keys: Sequence[str], sample_size: int
) -> DataFrame:
    """Join each row to its sampled ``other_rows``, salting the join if ``sample_size`` exceeds the tile size."""
    if sample_size <= OCCURRENCES_PER_TILE:
        return join_lookup(rows, other_rows, join_keys)
    return tile(
        rows, other_rows, join_keys, OCCURRENCES_PER_TILE, OCCURRENCES_PER_TILE
    ).join()


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter(col("key_id") != col("witness_id"))
        .select("key_id", "witness_id")
        .distinct()
    )


def _tokens_of(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    witnesses = keys.select(
        col("key_id").alias("witness_id"), col("input_key").alias("witness")
    )
    key_pairs = repartition_evenly(
        join_lookup(join_lookup(pairs, keys, "key_id"), witnesses, "witness_id"),
        "key_id",
        "witness_id",
    )
    return (
        key_pairs.withColumn(
            "token", text.longest_common_substring("input_key", "witness")
        )
        .select(*TOKEN_KEY_ID_COLS)
        .distinct()
    )


def _add_covering_token(
    unresolved: DataFrame, mined: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Add ``cover``: the most frequent longer token mined by the same key, or '' if there is none."""
    mined_with_counts = join_lookup(
        mined, contexts.select(*TOKEN_COLS, "holders").distinct(), TOKEN_COLS
    )
    tokens_by_key = mined_with_counts.groupBy("key_id").agg(
        collect_set(struct("holders", "token")).alias("own")
    )
    longer_tokens = F.filter("own", lambda x: length(x["token"]) > length("token"))
    return unresolved.join(tokens_by_key, "key_id", "left").select(
        *unresolved.columns,
        coalesce(array_max(longer_tokens)["token"], lit("")).alias("cover"),
    )


def _find_incomplete_scopes(
    mined: DataFrame, unresolved: DataFrame, max_missing_percent: int
) -> DataFrame:
    tokens = (
        mined.select(*TOKEN_COLS, lit(0).alias("open"))
        .union(unresolved.select(*TOKEN_COLS, lit(1)))
        .distinct()
    )
    excess = 100 * F.sum("open") - max_missing_percent * count("*")
    return (
        tokens.groupBy("scope_id").agg(excess.alias("excess")).filter(col("excess") > 0)
    )
