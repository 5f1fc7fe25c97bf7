"""Nearest-neighbour mapping: assign each label the manual label of the most similar labelled example.

Similarity is the cosine of the keys' n-gram counts, and the search is an equi-join against an inverted index of the
examples' n-grams. Each key's n-grams follow one global order, rarest first. Given the first n-gram two keys share,
their cosine is bounded by their suffix norms, which cover that n-gram and all more frequent ones (Bayardo et al.,
2007; Anastasiu and Karypis, 2014). The search has three steps:

1. Each n-gram has a short champion list. A key's score against the most promising champion is its lower bound.
2. A key probes only the n-grams whose suffix norm can reach that bound, which usually excludes frequent ones.
3. The postings of a frequent n-gram are tiered by their own suffix norm, and the key is joined only to the tiers that
   can also reach the bound. A tier that is still large is salted into tiles.

The joins carry only numeric payloads, and only pairs whose upper bound reaches the lower bound are scored. The
result is exact.

The index shuffles several rows per n-gram, so it is skipped for scopes whose examples fit in one tile. Their keys are
salted into tiles, and each tile scores its keys directly against the examples.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from labelwright.functions import text
from labelwright.functions.measures import SCORE_DECIMALS
from labelwright.operators.containment import GRAM_COLS
from labelwright.operators.labels import (
    KEY_COLS,
    get_consensus_labels,
    distinct_keys,
    normalize_labels,
)
from labelwright.operators.scaling import (
    Tiles,
    apply_per_block,
    num_blocks_for,
    join_lookup,
    materialize,
    tile,
    top_rows,
)

GRAM_LENGTH = 3
CHAMPION_LIST_SIZE = 3
POSTINGS_PER_TIER = 64
MAX_TIERS = 32
KEYS_PER_TILE = 4096
CELLS_PER_STEP = 1 << 20

# Each example counts ceil(key length / PLAIN_KEY_LENGTH) times towards the tile size.
PLAIN_KEY_LENGTH = 64

# A score this far below a lower bound may still tie with it after rounding.
TIE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS

TERM_COLS = ["key_id", "squares", "rest", "mask"]


def map_by_nearest_example(
    rows: DataFrame,
    known_rows: DataFrame,
    gram_length: int = GRAM_LENGTH,
    keys_per_tile: int = KEYS_PER_TILE,
) -> DataFrame:
    """Add the nearest labelled key in ``known_rows`` as ``example_key``, with its ``mapped_label`` and ``score``.

    A key shorter than ``gram_length`` is treated as a single n-gram. Ties go to the lexicographically smallest key.
    All three columns are null if no example in the scope shares an n-gram with the row.
    """
    sides = _, examples = materialize(distinct_keys(rows)), materialize(
        get_consensus_labels(known_rows)
    )
    scope_sizes = examples.groupBy("scope_id").agg(
        F.sum(num_blocks_for(length("input_key"), PLAIN_KEY_LENGTH)).alias("size")
    )
    large_scopes = materialize(
        scope_sizes.filter(col("size") > keys_per_tile).select("scope_id")
    )

    small_scope_sides = (
        join_lookup(side, large_scopes, "scope_id", "left_anti").filter(
            col("input_key") != ""
        )
        for side in sides
    )
    tiles = tile(*small_scope_sides, ["scope_id"], keys_per_tile, keys_per_tile)
    find_nearest = partial(_find_nearest_examples, size=gram_length)
    schema = "input_key string, example_key string, mapped_label string, score double"
    best_matches = apply_per_block(
        [tiles.left, tiles.right], tiles.keys, find_nearest, schema
    ).drop(*tiles.keys[1:])
    if not large_scopes.isEmpty():
        index = GramIndex(
            *(
                join_lookup(side, large_scopes, "scope_id", "left_semi")
                for side in sides
            ),
            gram_length,
        )
        candidates = (
            index.meetings(keys_per_tile)
            .join()
            .filter(_cosine_upper_bound() >= col("floor"))
        )
        scored = index.score(candidates.select("key_id", "example_key_id").distinct())
        order_by = [rint(col("score") * 10**SCORE_DECIMALS).desc(), "example_key"]
        best_matches = best_matches.union(
            top_rows(scored, ["key_id"], order_by, 1, "place").select(
                *best_matches.columns
            )
        )
    return join_lookup(normalize_labels(rows), best_matches, KEY_COLS, "left")


def _find_nearest_examples(keys: pa.Table, examples: pa.Table, size: int) -> dict:
    """Return the nearest example for each key in a tile, omitting keys with no shared n-gram of length ``size``."""
    examples, num_examples = examples.sort_by("input_key"), len(examples)
    key_ids, gram_ids, counts = _count_grams(
        examples["input_key"].to_pylist() + keys["input_key"].to_pylist(), size
    )
    squared_norms = np.bincount(key_ids, counts**2)
    key_offsets = key_ids.searchsorted(np.arange(len(keys) + 1) + num_examples)
    postings = np.argsort(gram_ids[: key_offsets[0]])
    doc_freqs = np.bincount(gram_ids[: key_offsets[0]], minlength=gram_ids.max() + 1)
    match_counts = doc_freqs[gram_ids]
    posting_ends = doc_freqs.cumsum()[gram_ids]
    batch_ids = (
        np.bincount(key_ids, match_counts)[num_examples:] + num_examples
    ).cumsum() // CELLS_PER_STEP
    best_indices, batch_scores = [], []
    for batch in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(batch_ids)) + 1):
        terms = np.arange(key_offsets[batch[0]], key_offsets[batch[-1] + 1])
        query_terms = terms.repeat(match_counts[terms])
        example_terms = postings[
            (posting_ends[terms] - match_counts[terms].cumsum()).repeat(
                match_counts[terms]
            )
            + np.arange(len(query_terms))
        ]
        cell_idx = (
            key_ids[query_terms] - num_examples - batch[0]
        ) * num_examples + key_ids[example_terms]
        dot_products = np.bincount(
            cell_idx,
            counts[query_terms] * counts[example_terms],
            len(batch) * num_examples,
        ).reshape(-1, num_examples)
        cosines = dot_products / np.sqrt(
            squared_norms[num_examples + batch, None] * squared_norms[:num_examples]
        )
        best_indices.append(
            np.where(
                dot_products > 0, np.rint(cosines * 10**SCORE_DECIMALS), -1
            ).argmax(axis=1)
        )
        batch_scores.append(cosines[batch - batch[0], best_indices[-1]])
    scores = np.concatenate(batch_scores)
    best_examples = examples.take(np.concatenate(best_indices)[scores > 0])
    return {
        "input_key": keys["input_key"].filter(scores > 0),
        "example_key": best_examples["input_key"],
        "mapped_label": best_examples["mapped_label"],
        "score": scores[scores > 0],
    }


def _count_grams(keys: list[str], size: int) -> tuple[np.ndarray, ...]:
    """Return key index, n-gram id and count arrays for the distinct n-grams of non-empty keys, ordered by key index."""
    grams = pa.array(
        [
            [key[start : start + size] for start in range(max(len(key) - size + 1, 1))]
            for key in keys
        ]
    )
    key_ids = grams.value_parent_indices().to_numpy()
    gram_ids = grams.flatten().dictionary_encode().indices.to_numpy()
    packed_ids, counts = np.unique(
        key_ids.astype(np.int64) << 32 | gram_ids, return_counts=True
    )
    return packed_ids >> 32, packed_ids & 0xFFFFFFFF, counts


class GramIndex:
    """Inverted n-gram index over distinct query ``keys`` and distinct ``examples`` that have a ``mapped_label``."""

    def __init__(
        self, keys: DataFrame, examples: DataFrame, gram_length: int = GRAM_LENGTH
    ):
        all_keys = (
            keys.withColumn("is_wanted", lit(True))
            .join(examples, KEY_COLS, "full")
            .filter(col("input_key") != "")
        )
        all_keys = materialize(
            all_keys.withColumn("key_id", monotonically_increasing_id())
        )
        terms = materialize(_build_postings(all_keys, gram_length))
        self._probes = terms.filter("is_wanted").select(
            *GRAM_COLS, "tiers", "is_example", *TERM_COLS
        )
        postings = terms.filter("is_example").select(
            *GRAM_COLS,
            _assign_tier(_remaining_norm_fraction()).alias("tier"),
            *TERM_COLS,
        )
        self._postings = postings.withColumnsRenamed(
            {name: f"example_{name}" for name in TERM_COLS}
        )
        counts = map_from_entries(collect_list(struct("gram", "count"))).alias("counts")
        self._vectors = materialize(
            all_keys.join(terms.groupBy("key_id", "squares").agg(counts), "key_id")
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the query key, ``example_key``, the example's ``mapped_label`` and the cosine ``score`` to id pairs."""
        keys = self._vectors.filter("is_wanted").select(
            "key_id", *KEY_COLS, "counts", "squares"
        )
        examples = self._vectors.filter(col("mapped_label").isNotNull()).select(
            *(
                col(name).alias(f"example_{name}")
                for name in ("key_id", "counts", "squares")
            ),
            col("input_key").alias("example_key"),
            "mapped_label",
        )
        query_counts = col("counts")
        example_counts = col("example_counts")
        shared_grams = array_intersect(map_keys(query_counts), map_keys(example_counts))
        dot_product = aggregate(
            shared_grams,
            lit(0).cast("long"),
            lambda acc, gram: acc + query_counts[gram] * example_counts[gram],
        )
        joined = join_lookup(
            join_lookup(pairs, examples, "example_key_id"), keys, "key_id"
        )
        return joined.withColumn(
            "score", dot_product / sqrt(col("squares") * col("example_squares"))
        )

    def floors(self) -> DataFrame:
        """Return ``key_id, floor``, a lower bound on the best score, for each key that shares an n-gram with an example."""
        order_by = [
            desc(col("example_rest") / col("example_squares")),
            xxhash64("gram", "example_mask"),
        ]
        champion_lists = top_rows(
            self._postings, GRAM_COLS, order_by, CHAMPION_LIST_SIZE, "place"
        )
        candidates = join_lookup(
            self._probes.filter("NOT is_example"), champion_lists, GRAM_COLS
        )
        best_candidates = candidates.groupBy("key_id").agg(
            max_by("example_key_id", _cosine_upper_bound()).alias("example_key_id")
        )
        exact_matches = self._vectors.filter(
            col("is_wanted") & col("mapped_label").isNotNull()
        )
        scores = (
            self.score(best_candidates)
            .select("key_id", "score")
            .union(exact_matches.select("key_id", lit(1.0)))
        )
        return scores.select("key_id", (col("score") - TIE_TOLERANCE).alias("floor"))

    def meetings(self, keys_per_tile: int = KEYS_PER_TILE) -> Tiles:
        """Return the query and example sides of the candidate join, tiled by n-gram and tier."""
        min_norm_fraction = F.pow("floor", 2) / _remaining_norm_fraction()
        probes = materialize(
            self._probes.join(self.floors(), "key_id").filter(min_norm_fraction <= 1)
        )
        probes = probes.select(
            *GRAM_COLS,
            *TERM_COLS,
            "floor",
            explode(sequence(_assign_tier(min_norm_fraction), _assign_tier(1))).alias(
                "tier"
            ),
        )
        return tile(
            probes, self._postings, [*GRAM_COLS, "tier"], keys_per_tile, keys_per_tile
        )


def _build_postings(keys: DataFrame, gram_length: int) -> DataFrame:
    """Return one row per key and n-gram, keeping only n-grams that occur in at least one example.

    ``squares`` is the key's squared norm and ``rest`` is its squared suffix norm, over this n-gram and the more
    frequent ones. ``mask`` has a hashed bit for each n-gram in that suffix.
    """
    key = col("input_key")
    grams = when(length(key) < gram_length, array(key)).otherwise(
        text.ngrams(key, gram_length)
    )
    flag_cols = "is_wanted", col("mapped_label").isNotNull().alias("is_example")
    exploded = keys.select(
        "scope_id", "key_id", *flag_cols, explode(grams).alias("gram")
    )
    counts = exploded.groupBy(*exploded.columns).count()
    doc_freqs = counts.groupBy(*GRAM_COLS).agg(count_if("is_example").alias("postings"))

    suffix_window = Window.partitionBy("key_id").orderBy(desc("postings"), "gram")
    key_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gram_bit = call_function("shiftleft", lit(1).cast("long"), pmod(F.hash("gram"), 64))
    summary_cols = {
        "squares": F.sum(F.pow("count", 2)).over(key_window),
        "rest": F.sum(F.pow("count", 2)).over(suffix_window),
        "mask": bit_or(gram_bit).over(suffix_window),
        "tiers": least(num_blocks_for("postings", POSTINGS_PER_TIER), lit(MAX_TIERS)),
    }
    return (
        join_lookup(counts, doc_freqs, GRAM_COLS)
        .withColumns(summary_cols)
        .filter("postings > 0")
        .drop("postings")
    )


def _remaining_norm_fraction() -> Column:
    return col("rest") / col("squares")


def _assign_tier(norm_fraction: Column | int) -> Column:
    return least(floor(col("tiers") * norm_fraction), col("tiers") - 1)


def _cosine_upper_bound() -> Column:
    """Bound the cosine of a pair joined on its first shared n-gram. A bit set in only one mask is an unshared n-gram."""

    def max_shared_fraction(prefix: str, other_prefix: str) -> Column:
        num_unshared = bit_count(
            col(f"{prefix}mask").bitwiseAND(bitwise_not(f"{other_prefix}mask"))
        )
        return (col(f"{prefix}rest") - num_unshared) / col(f"{prefix}squares")

    return sqrt(
        max_shared_fraction("", "example_") * max_shared_fraction("example_", "")
    )
