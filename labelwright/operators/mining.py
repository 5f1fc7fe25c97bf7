"""Mine common substrings between labels for use as features of the gate model.

A label mines one token against each different raw label in its scope: the longest common substring
of the two keys, provided it has at least four characters. Ties go to the earliest position in the
label's own key. Two raw labels that normalize to the same key yield the whole key.

Tokens are defined pairwise, but only ``find_shared_substrings``, which returns the pairs, generates
them. A scope within the size limits is split into a few bounded blocks, and each task mines a pair of
blocks using an index of their repeated substrings. Larger scopes use the sorts and joins in
``labelwright.operators.witnesses``, which cost more per key but avoid replicating keys. Both paths are exact.
``sample_vocabulary`` saves work by missing a bounded fraction of tokens, using the same samples at any scope size.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    contains,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    position,
    sequence,
    substr,
    substring,
)

from labelwright.functions import substrings, text
from labelwright.operators import witnesses
from labelwright.operators.containment import (
    GRAM_COLS,
    MIN_TOKEN_LENGTH,
    TOKEN_COLS,
    key_slice,
)
from labelwright.operators.labels import (
    distinct_labels,
    fill_null_labels,
    normalize_labels,
)
from labelwright.operators.scaling import (
    Tiles,
    apply_per_block,
    num_blocks_for,
    explode_blocks,
    group_sizes,
    join_lookup,
    materialize,
    materialize_with_metric,
    filter_to_scopes,
    assign_block,
    tile,
    with_block_count,
)

LABELS_PER_TILE = 256

# The number of repeated substrings can grow quadratically with key length, so longer keys get a higher cost weight.
PLAIN_KEY_LENGTH = 256


class MiningLimits(NamedTuple):
    """Block size in key characters and maximum number of blocks per scope."""

    characters_per_block: int = 300_000
    blocks: int = 24


def find_shared_substrings(
    rows: DataFrame, labels_per_tile: int = LABELS_PER_TILE
) -> DataFrame:
    """Return ``scope_id, left_label, right_label, token`` for each ordered label pair that yields a token.

    Two keys share a token if and only if they share an n-gram of the minimum length, so this is a salted
    equi-join on n-grams. Each pair is kept only at its first shared n-gram, which avoids a ``distinct``.
    """
    labels = materialize(distinct_labels(rows))
    grams = labels.withColumn(
        "gram", explode(text.distinct_ngrams("input_key", MIN_TOKEN_LENGTH))
    )
    shared_gram_sizes = group_sizes(grams, grams, GRAM_COLS).filter(col("lefts") > 1)
    tiles = tile(
        grams, grams, GRAM_COLS, labels_per_tile, labels_per_tile, shared_gram_sizes
    )
    pairs = Tiles(
        tiles.left.withColumnsRenamed(
            {"input_label": "left_label", "input_key": "left_key"}
        ),
        tiles.right.withColumnsRenamed(
            {"input_label": "right_label", "input_key": "right_key"}
        ),
        tiles.keys,
    ).join()

    start = position("gram", "left_key")
    left_bytes = col("left_key").cast("binary")
    has_earlier_match = exists(
        sequence(start - 1, lit(1)),
        lambda pos: contains(
            "right_key", substring(left_bytes, pos, MIN_TOKEN_LENGTH).cast("string")
        ),
    )
    first_matches = pairs.filter(
        (col("left_label") != col("right_label")) & ((start == 1) | ~has_earlier_match)
    )
    token = text.longest_common_substring(substr("left_key", start), "right_key")
    return first_matches.select(
        "scope_id", "left_label", "right_label", token.alias("token")
    )


def mine_tokens(rows: DataFrame, limits: MiningLimits = MiningLimits()) -> DataFrame:
    """Return one ``scope_id, input_key, token`` row per token mined by the labels with that key."""
    tokens, large_scope_keys = _mine_in_blocks(rows, limits)
    if large_scope_keys is not None:
        tokens = tokens.unionByName(witnesses.search(large_scope_keys))
    return tokens.distinct()


def mine_vocabulary(
    rows: DataFrame, limits: MiningLimits = MiningLimits()
) -> DataFrame:
    """Return the distinct ``scope_id, token`` rows mined by any label."""
    tokens, large_scope_keys = _mine_in_blocks(rows, limits)
    if large_scope_keys is not None:
        tokens = tokens.unionByName(witnesses.search(large_scope_keys, TOKEN_COLS))
    return tokens.select(*TOKEN_COLS).distinct()


def sample_vocabulary(
    rows: DataFrame, max_miss_percent: int, limits: MiningLimits = MiningLimits()
) -> DataFrame:
    """Return a subset of ``mine_vocabulary``, guaranteed to miss at most ``max_miss_percent`` of each scope's tokens."""
    keys, _ = _prepare_keys(rows)
    respelled_tokens = _get_respelled_key_tokens(keys).select(*TOKEN_COLS)
    keys = keys.drop("is_respelled")
    scope_sizes = keys.groupBy("scope_id").agg(
        num_blocks_for(_estimate_mining_cost(), limits.characters_per_block).alias(
            "blocks"
        )
    )
    large_scopes = materialize(scope_sizes.filter("blocks > 2"))
    occurrences = witnesses.find_candidate_occurrences_per_task(
        join_lookup(keys, large_scopes, "scope_id", "left_anti")
    )
    if not large_scopes.isEmpty():
        occurrences = occurrences.unionByName(
            witnesses.find_candidate_occurrences(filter_to_scopes(keys, large_scopes))
        )
    return witnesses.sample_tokens(
        keys, occurrences, respelled_tokens, max_miss_percent
    )


def _estimate_mining_cost() -> Column:
    return F.sum(F.length("input_key") * ceil(F.length("input_key") / PLAIN_KEY_LENGTH))


def _prepare_keys(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct keys long enough for a token, with ``key_id`` and ``is_respelled``, and the total mining cost."""
    is_respelled = (F.min("input_label") != F.max("input_label")).alias("is_respelled")
    keys = (
        normalize_labels(fill_null_labels(rows))
        .groupBy("scope_id", "input_key")
        .agg(is_respelled)
    )
    keys, total_cost = materialize_with_metric(
        keys.withColumn("key_id", monotonically_increasing_id()),
        _estimate_mining_cost(),
    )
    return keys.filter(F.length("input_key") >= MIN_TOKEN_LENGTH), total_cost


def _get_respelled_key_tokens(keys: DataFrame) -> DataFrame:
    return keys.filter("is_respelled").select(
        "scope_id", "input_key", col("input_key").alias("token")
    )


def _mine_in_blocks(
    rows: DataFrame, limits: MiningLimits
) -> tuple[DataFrame, DataFrame | None]:
    """Return tokens for scopes within the limits and for all respelled keys, plus the keys of oversized scopes or None."""
    keys, total_cost = _prepare_keys(rows)
    num_blocks = greatest(
        num_blocks_for(_estimate_mining_cost(), limits.characters_per_block), lit(2)
    )
    scope_sizes = keys.groupBy("scope_id").agg(num_blocks.alias("blocks"))
    within_limit = col("blocks") <= limits.blocks
    key_block = assign_block("blocks", "input_key")
    replicated_keys = (
        with_block_count(keys, ["scope_id"], num_blocks, least=2)
        .filter(within_limit)
        .withColumn("other", explode_blocks("blocks"))
        .filter(col("other") != key_block)
        .select(
            "scope_id",
            "input_key",
            least(key_block, "other").alias("low"),
            greatest(key_block, "other").alias("high"),
        )
    )

    def mine_block_pair(block_pair: pa.Table) -> dict:
        sorted_keys = block_pair["input_key"].sort()
        key_idx, offset, length = substrings.mined_tokens(
            sorted_keys.to_pylist(), MIN_TOKEN_LENGTH
        )
        return {
            "input_key": sorted_keys.take(key_idx),
            "start": offset + 1,
            "length": length,
        }

    spans = apply_per_block(
        [replicated_keys],
        ["scope_id", "low", "high"],
        mine_block_pair,
        "input_key string, start int, length int",
    )
    tokens = spans.select(
        "scope_id", "input_key", key_slice("start", "length").alias("token")
    )
    large_scopes = scope_sizes.filter(~within_limit)
    all_fit = (
        max(total_cost / limits.characters_per_block, 2) <= limits.blocks
        or large_scopes.isEmpty()
    )
    return tokens.unionByName(_get_respelled_key_tokens(keys)), (
        None if all_fit else filter_to_scopes(keys.drop("is_respelled"), large_scopes)
    )
