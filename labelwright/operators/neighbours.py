"""Exact similarity joins for near-duplicate keys: at most one edit per five characters of the longer key.

Candidates come from an equi-join on ``signatures``, and cheap bounds prune most of them before any edit distance
is computed. When only a key's nearest entry is needed, signatures are generated within bounded tiles of keys of
similar length and are never shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    broadcast,
    ceil,
    col,
    contains,
    desc,
    greatest,
    least,
    lit,
    log2,
    min_by,
    regexp_extract_all,
    sequence,
    substring,
    when,
    xxhash64,
)

from labelwright.functions import similarity, text
from labelwright.functions.near_entries import find_nearest_entries
from labelwright.operators.scaling import (
    apply_per_block,
    group_sizes,
    join_lookup,
    materialize,
    rank_within,
    repartition_evenly,
    tile,
    top_rows,
)
from labelwright.operators.signatures import (
    CHARACTERS_PER_EDIT,
    KEYS_PER_PLAIN_BAND,
    MAX_POSITIONAL_KEY_LENGTH,
    allowed_edits,
    div,
    length_class,
    explode_length_classes,
    plan_scope_blocking,
)

KEYS_PER_TILE = 4096

# Approximate number of characters on each side (keys and entries) of a tile in the indexed search.
CHARACTERS_PER_INDEXED_TILE = 6_000_000
SEARCH_TASKS_PER_CORE = 3

# Up to this key length, checking a key's other segments on every join match is cheaper than shuffling the match.
MAX_JOIN_PREFILTER_KEY_LENGTH = 128

NODE_COLS = ["scope_id", "key"]
SIGNATURE_COLS = ["scope_id", "signature"]


def _has_enough_matching_segments(size: int) -> Column:
    """Check that the key's segments of this size occur at nearby positions in ``other_key``, allowing one miss per edit."""
    key = col("key").cast("binary")
    other = col("other_key").cast("binary")
    max_edits = allowed_edits(col("length"))
    length_diff = col("length") - F.length(other)

    def is_missing(start: Column) -> Column:
        min_start = greatest(start - div(max_edits + length_diff, 2), lit(1))
        max_start = start + div(max_edits - length_diff, 2)
        return ~contains(
            substring(other, min_start, max_start - min_start + size),
            substring(key, start, size),
        )

    return (
        F.size(
            F.filter(
                sequence(lit(1), col("length") - size + 1, lit(size + 1)), is_missing
            )
        )
        <= max_edits
    )


def _profile_keys(keys: DataFrame) -> DataFrame:
    """Return the keys long enough to have a near duplicate, with their ``length`` and character ``mask``."""
    keys = repartition_evenly(
        keys.filter(F.length("key") >= CHARACTERS_PER_EDIT - 1), *NODE_COLS
    )
    profile_cols = F.length("key").alias("length"), text.character_mask("key").alias(
        "mask"
    )
    return materialize(keys.select(*NODE_COLS, *profile_cols))


def _links(
    indexed: DataFrame, probes: DataFrame, block_sizes: DataFrame | None
) -> DataFrame:
    """Return distinct near-duplicate pairs of indexed ``key`` and probe ``other_key``, the first greater by (length, text)."""
    renamed_probes = probes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("key", "length", "mask")}
    )
    pattern = when(col("length") > MAX_POSITIONAL_KEY_LENGTH, "(...).?").otherwise(
        "(..).?"
    )
    segments = when(
        col("length") <= MAX_JOIN_PREFILTER_KEY_LENGTH,
        regexp_extract_all("key", pattern),
    )
    tiles = tile(
        indexed,
        renamed_probes,
        SIGNATURE_COLS,
        KEYS_PER_TILE,
        KEYS_PER_TILE,
        block_sizes,
    )
    tiles = tiles._replace(
        left=tiles.left.withColumn("pieces", segments.otherwise(array()))
    )
    max_edits = allowed_edits(col("length"))
    length_diff = col("length") - col("other_length")

    def count_missing_chars(mask_col: str, other_mask_col: str) -> Column:
        return bit_count(col(mask_col).bitwiseAND(bitwise_not(other_mask_col)))

    # Lower bounds: each character found in only one key costs an edit, as does each character of length difference.
    within_bounds = (
        length_diff.between(0, max_edits)
        & (count_missing_chars("mask", "other_mask") <= max_edits)
        & (count_missing_chars("other_mask", "mask") <= max_edits - length_diff)
        & ((length_diff > 0) | (col("key") > col("other_key")))
    )
    pair_cols = [*NODE_COLS, "other_key"]
    # A match on length or one short segment is not selective, so require many shared segments before computing distance.
    num_missing = F.size(
        F.filter("pieces", lambda segment: ~contains("other_key", segment))
    )
    matches = tiles.join().filter(within_bounds & (num_missing <= max_edits))
    has_enough_segments = (col("length") <= MAX_POSITIONAL_KEY_LENGTH) | (
        _has_enough_matching_segments(3) & _has_enough_matching_segments(2)
    )
    distinct_pairs = (
        matches.groupBy(*pair_cols)
        .agg(F.max("length").alias("length"))
        .filter(has_enough_segments)
    )
    candidates = repartition_evenly(distinct_pairs.select(*pair_cols), *pair_cols)
    distances = candidates.withColumn(
        "edit_distance", similarity.damerau_distance("key", "other_key")
    )
    return distances.filter(col("edit_distance") <= allowed_edits(F.length("key")))


def find_near_duplicate_keys(
    keys: DataFrame, keys_per_band: int = KEYS_PER_PLAIN_BAND
) -> DataFrame:
    """Return ``key, other_key, edit_distance`` once per near-duplicate pair among distinct ``scope_id, key`` rows."""
    return materialize(_links(*plan_scope_blocking(_profile_keys(keys), keys_per_band)))


class EdgeFinder:
    """Find near-duplicate edges among distinct ``scope_id, key`` rows, for graph jobs that do not need every edge.

    Thousands of near duplicates, such as one text with different serial numbers, form a clique. So
    only signature blocks with at most ``crowd`` keys on one side are joined in full. In larger (hot)
    blocks, a pair's distance is computed only if an edge between the two would change the job's result.
    """

    def __init__(self, keys: DataFrame, crowd: int):
        *self._sides, block_sizes = plan_scope_blocking(
            _profile_keys(keys), min(crowd, KEYS_PER_PLAIN_BAND)
        )
        is_hot = least("lefts", "rights") > crowd
        self._quiet = block_sizes.filter(~is_hot)
        self.crowds = block_sizes.filter(is_hot)

    def links_outside_crowds(self) -> DataFrame:
        """Return ``scope_id, key, other_key`` for near-duplicate keys that share a signature outside the hot blocks."""
        return _links(*self._sides, self._quiet).drop("edit_distance")

    def improving_links(
        self, messages: DataFrame, node_states: DataFrame, max_buckets: int | None
    ) -> DataFrame:
        """Return edges in hot blocks, including every edge where one key's ``offer`` is below the other's ``standing``.

        A block's messages are ranked by ``offer`` into buckets of size 1, 3, 12, 48 and so on. A key is joined only
        to buckets whose minimum is below its ``standing``. If ``max_buckets`` is set, only that many are used.
        """
        indexed, probes = (
            join_lookup(side, self.crowds, SIGNATURE_COLS, "left_semi")
            for side in self._sides
        )
        members = indexed.withColumn("filed", lit(True)).unionByName(
            probes.withColumn("filed", lit(False))
        )
        side_cols = [*SIGNATURE_COLS, "filed"]
        senders = materialize(join_lookup(members, messages, NODE_COLS))
        ranked = rank_within(senders, side_cols, ["offer", xxhash64("key")], "place")
        ranked = ranked.withColumn("league", ceil(log2(col("place") + 1) / 2))
        if max_buckets is not None:
            ranked = ranked.filter(col("league") < max_buckets)
        bucket_mins = ranked.groupBy(
            *SIGNATURE_COLS, (~col("filed")).alias("filed"), "league"
        )
        bucket_mins = bucket_mins.agg(F.min("offer").alias("offer"))
        receivers = join_lookup(
            join_lookup(members, node_states, NODE_COLS), bucket_mins, side_cols
        ).filter(col("offer") < col("standing"))

        def rekey_by_bucket(rows: DataFrame, sender_is_indexed: Column) -> DataFrame:
            signature = xxhash64("signature", "league", sender_is_indexed)
            return rows.withColumn("signature", signature).select(*members.columns)

        bucketed = materialize(
            rekey_by_bucket(ranked, col("filed")).union(
                rekey_by_bucket(receivers, ~col("filed"))
            )
        )
        sides = (
            bucketed.filter(col("filed") == is_indexed).drop("filed")
            for is_indexed in (True, False)
        )
        return _links(*sides, None).drop("edit_distance")


def match_any_dictionary(
    keys: DataFrame,
    dictionary: DataFrame,
    characters_per_tile: int = CHARACTERS_PER_INDEXED_TILE,
) -> DataFrame:
    """Match each distinct ``input_key`` to its nearest dictionary entry across all scopes, if it is a near duplicate.

    Adds ``mapped_label`` and the Damerau similarity ``score``, which is at least 0.8. Both are null for unmatched keys.
    """
    first_label = min_by("target_label", "target_ord").alias("mapped_label")
    entries = materialize(
        dictionary.groupBy(col("target_key").alias("key")).agg(first_label)
    )
    keys = materialize(keys)
    can_fuzzy_match = F.length("key") >= CHARACTERS_PER_EDIT - 1
    queries = keys.select(col("input_key").alias("key"))
    fuzzy_matches = _find_nearest_per_tile(
        queries.filter(can_fuzzy_match),
        entries.select("key").filter(can_fuzzy_match),
        characters_per_tile,
    )
    candidates = fuzzy_matches.union(
        queries.filter(~can_fuzzy_match).select("key", "key", lit(0))
    )
    candidates = candidates.withColumn(
        "score", similarity.edit_similarity("edit_distance", "input_key", "key")
    )
    best_matches = join_lookup(
        top_rows(candidates, ["input_key"], [desc("score"), "key"], 1, "place"),
        entries,
        "key",
    )
    return keys.join(
        best_matches.select("input_key", "mapped_label", "score"), "input_key", "left"
    )


def _find_nearest_per_tile(
    keys: DataFrame, entries: DataFrame, characters_per_tile: int
) -> DataFrame:
    """Return ``input_key, key, edit_distance`` for each key's closest near-duplicate entry in every tile that has one."""

    def search_tile(key_rows: pa.Table, entry_rows: pa.Table) -> dict:
        query_keys = key_rows["key"]
        entry_keys = entry_rows["key"].sort()
        key_idx, entry_idx, distance = find_nearest_entries(
            query_keys.to_numpy(), entry_keys.to_numpy()
        )
        return {
            "input_key": query_keys.take(key_idx),
            "key": entry_keys.take(entry_idx),
            "edit_distance": distance,
        }

    length = F.length("key")
    join_cols = ["length_class"]
    keys = keys.withColumn(*join_cols, explode_length_classes(length))
    entries = entries.withColumn(*join_cols, length_class(length))
    # Safe to broadcast: there are only about a hundred length classes, regardless of table size.
    sizes = broadcast(materialize(group_sizes(keys, entries, join_cols, length)))
    tiles = tile(
        keys, entries, join_cols, characters_per_tile, characters_per_tile, sizes
    )
    schema = "input_key string, key string, edit_distance long"
    matches = apply_per_block(
        [tiles.left, tiles.right],
        tiles.keys,
        search_tile,
        schema,
        SEARCH_TASKS_PER_CORE,
    )
    return matches.drop(*tiles.keys)
