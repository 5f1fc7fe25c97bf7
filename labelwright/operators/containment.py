"""Find the tokens contained in each key without shuffling one row per substring.

Each scope's vocabulary is partitioned into bounded *shards* by each token's leading n-gram. A key is replicated once to
every shard that one of its n-grams maps to; only very large vocabularies have more than one. If a shard receives many
keys, they are salted into blocks. A key's replication is therefore bounded by its length, not by the vocabulary size.
"""

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    lit,
    sort_array,
    substring,
    transform,
)

from labelwright.functions import text
from labelwright.operators.scaling import (
    apply_per_block,
    num_blocks_for,
    salt_and_replicate,
    materialize,
    assign_block,
)

# Shared substrings shorter than this do not count as tokens.
MIN_TOKEN_LENGTH = 4

# Approximate number of characters per task, applied separately to tokens and to keys.
CHARACTERS_PER_BLOCK = 2_000_000

# Skip the size aggregation if the vocabulary would fit in one block with every token this long.
LONG_TOKEN_LENGTH = 64

GRAM_COLS = ["scope_id", "gram"]
TOKEN_COLS = ["scope_id", "token"]
KEY_TOKEN_COLS = ["scope_id", "input_key", "token"]


def key_slice(start: Column | str, length: Column | str | int) -> Column:
    """Return a substring of ``input_key``. Keys are ASCII, so slicing them as bytes avoids a scan from the start."""
    return substring(col("input_key").cast("binary"), start, length).cast("string")


def find_tokens_per_key(
    keys: DataFrame, vocabulary: DataFrame, gram_length: int = MIN_TOKEN_LENGTH
) -> DataFrame:
    """Return the sorted vocabulary tokens contained in each distinct key, as ``scope_id, input_key, tokens``.

    Keys without a match are omitted, and tokens shorter than ``gram_length`` never match.
    ``vocabulary`` is read several times, so materialize it first if it is expensive to compute.
    """
    keys = keys.select("scope_id", "input_key").filter(
        F.length("input_key") >= gram_length
    )
    vocabulary = vocabulary.select(*TOKEN_COLS).filter(F.length("token") >= gram_length)
    large_scopes = _find_large_vocabularies(vocabulary)
    if large_scopes is None:
        return _search_tokens(keys, vocabulary, ["scope_id"], gram_length)
    matches = _search_tokens(
        *_assign_shards(keys, vocabulary, large_scopes, gram_length),
        ["scope_id", "shard"],
        gram_length,
    )
    return matches.groupBy("scope_id", "input_key").agg(
        sort_array(flatten(collect_list("tokens"))).alias("tokens")
    )


def add_label_tokens(labels: DataFrame, vocabulary: DataFrame) -> DataFrame | None:
    """Add ``tokens`` to distinct labels that have an ``input_key``.

    Passing whole rows through the search avoids joining the token lists back. This requires each scope's
    vocabulary to fit in one shard; the result is None otherwise.
    """
    vocabulary = vocabulary.select(*TOKEN_COLS).filter(
        F.length("token") >= MIN_TOKEN_LENGTH
    )
    if _find_large_vocabularies(vocabulary) is not None:
        return None

    def add_block_tokens(block: pa.Table, shard: pa.Table) -> dict:
        tokens_by_key = dict(
            zip(*_search_block(block, shard, MIN_TOKEN_LENGTH).values())
        )
        tokens = [tokens_by_key.get(key, []) for key in block["input_key"].to_numpy()]
        return dict(zip(block.column_names, block.columns), tokens=tokens)

    sides = salt_and_replicate(
        labels, vocabulary, ["scope_id"], _blocks("input_label"), ["input_label"]
    )
    schema = f"{labels.drop('scope_id', 'tokens').schema.toNullable().toDDL()}, tokens array<string>"
    return apply_per_block(
        sides, ["scope_id", "block"], add_block_tokens, schema, needed_sides=1
    ).drop("block")


def find_contained_tokens(
    keys: DataFrame, vocabulary: DataFrame, gram_length: int = MIN_TOKEN_LENGTH
) -> DataFrame:
    """Return one ``scope_id, input_key, token`` row for each vocabulary token contained in a distinct key."""
    matches = find_tokens_per_key(keys, vocabulary, gram_length)
    return matches.select("scope_id", "input_key", explode("tokens").alias("token"))


def _blocks(name: str) -> Column:
    return num_blocks_for(F.sum(F.length(name)), CHARACTERS_PER_BLOCK)


def _find_large_vocabularies(vocabulary: DataFrame) -> DataFrame | None:
    """Return the scopes whose vocabulary needs multiple ``shards``, or None if there are none."""
    if vocabulary.select().offset(CHARACTERS_PER_BLOCK // LONG_TOKEN_LENGTH).isEmpty():
        return None
    large_scopes = materialize(
        vocabulary.groupBy("scope_id")
        .agg(_blocks("token").alias("shards"))
        .filter("shards > 1")
    )
    return None if large_scopes.isEmpty() else large_scopes


def _assign_shards(
    keys: DataFrame, vocabulary: DataFrame, large_scopes: DataFrame, gram_length: int
) -> list[DataFrame]:
    """Replicate each key to every ``shard`` that its n-grams map to, and assign each token to a single shard."""

    def get_shard(gram: Column) -> Column:
        return assign_block(coalesce("shards", lit(1)), gram)

    key_shards = explode_outer(
        array_distinct(transform(text.ngrams("input_key", gram_length), get_shard))
    )
    return [
        side.join(broadcast(large_scopes), "scope_id", "left").select(
            *side.columns, shard_col.alias("shard")
        )
        for side, shard_col in (
            (keys, key_shards),
            (vocabulary, get_shard(substring("token", 1, gram_length))),
        )
    ]


def _search_tokens(
    keys: DataFrame, vocabulary: DataFrame, shard: list[str], gram_length: int
) -> DataFrame:
    sides = salt_and_replicate(
        keys, vocabulary, shard, _blocks("input_key"), ["input_key"]
    )
    search = partial(_search_block, gram_length=gram_length)
    schema = "input_key string, tokens array<string>"
    return apply_per_block(sides, [*shard, "block"], search, schema).select(
        "scope_id", "input_key", "tokens"
    )


def _search_block(keys: pa.Table, shard: pa.Table, gram_length: int) -> dict:
    """Find the tokens in each key, indexing token lengths by leading n-gram to limit the substrings checked."""
    tokens = set(shard["token"].to_numpy())
    lengths_by_prefix = defaultdict(set)
    for token in tokens:
        lengths_by_prefix[token[:gram_length]].add(len(token))
    tokens_by_key = {}
    for key in keys["input_key"].to_numpy():
        offsets = range(len(key) - gram_length + 1)
        candidates = (
            key[i : i + length]
            for i in offsets
            for length in lengths_by_prefix.get(key[i : i + gram_length], ())
        )
        if matches := tokens.intersection(candidates):
            tokens_by_key[key] = sorted(matches)
    return {"input_key": list(tokens_by_key), "tokens": list(tokens_by_key.values())}
