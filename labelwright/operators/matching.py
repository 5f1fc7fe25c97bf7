"""Exact top-k similarity joins of labels to their scope's dictionary.

Matching works on distinct keys. Each scope's keys and entries are salted into bounded tiles. Each tile returns
only its local top matches, and a shuffle merges them when a key spans several tiles. No dictionary is broadcast,
the cross join is never materialized, and a large scope simply has more tiles. A dictionary larger than one
tile is bucketed (see ``shelves``), and each key searches only the buckets that could contain a top match.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    min_by,
    rint,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from labelwright.functions import similarity, text
from labelwright.functions.measures import (
    COMMON_SUBSTRING,
    COSINE,
    DAMERAU,
    EDIT_RATIO,
    JACCARD,
    JARO_WINKLER,
    MEASURES,
    SCORE_DECIMALS,
    Keys,
    find_top_matches,
)
from labelwright.operators import shelves
from labelwright.operators.dictionary import restore_target_labels
from labelwright.operators.labels import (
    KEY_COLS,
    get_consensus_labels,
    distinct_keys,
    normalize_labels,
)
from labelwright.operators.scaling import (
    apply_per_block_batch,
    num_blocks_for,
    join_lookup,
    materialize,
    filter_to_scopes,
    repartition_by_group,
    tile_all_groups,
    top_rows,
)

# The measures that nominate candidates, mapped to their column prefix in wide tables.
NOMINATING_MEASURES = {
    JARO_WINKLER: "jaro_winkler",
    DAMERAU: "damerau",
    JACCARD: "jaccard",
}

KEYS_PER_TILE = 1024
ENTRIES_PER_TILE = 32_768
BUCKETS_PER_TILE = 16
PAIRS_PER_STEP = 1 << 22

TOP_MATCH_SCHEMA = (
    "input_key string, measure string, mapped_label string, mapped_key string, target_ord long, score double,"
    " match_rank long"
)


def find_top_entries(
    keys: DataFrame,
    dictionary: DataFrame,
    measures: Sequence[str] = tuple(NOMINATING_MEASURES),
    count: int = 1,
    keys_per_tile: int = KEYS_PER_TILE,
    entries_per_tile: int = ENTRIES_PER_TILE,
) -> DataFrame:
    """Return the top ``count`` entries for each distinct ``scope_id, input_key`` and measure, even at score 0.

    ``dictionary`` is the result of ``deduplicate_targets``. Adds ``measure, mapped_label, mapped_key,
    target_ord, score, match_rank``; keys in a scope without entries produce no rows. The result is partitioned
    across all cores, so expensive expressions can follow without another shuffle.
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(
            f"Unknown measure(s) {sorted(unknown)}; choose from {sorted(MEASURES)}."
        )
    search = partial(
        _search_tiles,
        count=count,
        keys_per_tile=keys_per_tile,
        entries_per_tile=entries_per_tile,
    )
    keys = keys.select(*KEY_COLS)
    entries = dictionary.select(
        "scope_id", "target_label", "target_key", col("target_ord").cast("long")
    )
    if shelves.SCORE_UPPER_BOUNDS.keys().isdisjoint(measures):
        return search(keys, entries, ["scope_id"], measures)
    if entries.select().offset(entries_per_tile).isEmpty():
        return search(keys, entries, ["scope_id"], measures, entries_fit=True)

    bucket_size = -(-entries_per_tile // BUCKETS_PER_TILE)
    large_scopes = (
        entries.groupBy("scope_id").count().filter(col("count") > entries_per_tile)
    )
    large_scopes = materialize(
        large_scopes.select(
            "scope_id", num_blocks_for("count", bucket_size).alias("shelves")
        )
    )
    if large_scopes.isEmpty():
        return search(keys, entries, ["scope_id"], measures, entries_fit=True)
    sides = materialize(keys), materialize(entries)
    matches = search(
        *(join_lookup(side, large_scopes, "scope_id", "left_anti") for side in sides),
        ["scope_id"],
        measures,
    )
    keys, entries = (filter_to_scopes(side, large_scopes) for side in sides)
    for measure in measures:
        matches = matches.unionByName(
            _search_buckets(
                keys, entries, large_scopes, measure, count, bucket_size, search
            )
        )
    return matches


def _search_buckets(
    keys: DataFrame,
    entries: DataFrame,
    bucket_counts: DataFrame,
    measure: str,
    count: int,
    bucket_size: int,
    search: Callable,
) -> DataFrame:
    """Find the top matches for one measure in large dictionaries, pruning buckets where possible.

    A key's pruning threshold, ``floor``, is the lowest score among its top ``count`` first-pass matches.
    """
    if measure not in shelves.SCORE_UPPER_BOUNDS:
        return search(keys, entries, ["scope_id"], [measure])
    prefix_bucketed = shelves.bucket_by_prefix(
        keys, "input_key", bucket_counts
    ), shelves.bucket_by_prefix(entries, "target_key", bucket_counts)
    kth_matches = search(*prefix_bucketed, shelves.BUCKET_COLS, [measure]).filter(
        col("match_rank") == count
    )
    lower_bounds = keys.join(kth_matches, KEY_COLS, "left").select(
        *KEY_COLS, zeroifnull("score").alias("floor")
    )
    bucketed = shelves.bucket_entries(entries, measure, bucket_size)
    return search(
        shelves.visits(lower_bounds, bucketed, measure),
        bucketed.drop("mask"),
        shelves.BUCKET_COLS,
        [measure],
    )


def _search_tiles(
    keys: DataFrame,
    entries: DataFrame,
    on: Sequence[str],
    measures: Sequence[str],
    count: int,
    keys_per_tile: int,
    entries_per_tile: int,
    entries_fit: bool = False,
) -> DataFrame:
    """Find each key's top matches among the entries with the same values in the ``on`` columns.

    ``entries_fit`` means each group's entries fit in one tile, so per-tile results are final and need no extra shuffle.
    """
    tiles = tile_all_groups(keys, entries, on, keys_per_tile, entries_per_tile)
    sides = (
        side.withColumn("is_key", lit(side is tiles.left))
        for side in (tiles.left, tiles.right)
    )
    combined = DataFrame.unionByName(*sides, allowMissingColumns=True)
    search = partial(
        _find_tile_top_matches,
        measures=list(measures),
        count=count,
        pairs_per_step=PAIRS_PER_STEP,
    )
    schema = StructType(
        [tiles.left.schema["scope_id"], *StructType.fromDDL(TOP_MATCH_SCHEMA)]
    )
    matches = apply_per_block_batch(combined, tiles.keys, search, schema)
    return (
        matches
        if entries_fit
        else select_top_candidates(repartition_by_group(matches, *KEY_COLS), count)
    )


def _find_tile_top_matches(
    rows: pa.Table,
    tile: np.ndarray,
    measures: Sequence[str],
    count: int,
    pairs_per_step: int,
) -> Iterator[dict]:
    """Yield each distinct key's top matches within its own ``tile``, for a batch of complete tiles."""
    is_key = rows["is_key"].to_numpy()
    input_keys = rows["input_key"].combine_chunks()
    key_rows = np.flatnonzero(is_key)
    key_codes = input_keys.dictionary_encode("encode").indices.to_numpy()
    key_rows = key_rows[
        np.unique(tile[key_rows] * len(rows) + key_codes[key_rows], return_index=True)[
            1
        ]
    ]
    entry_table = rows.append_column("tile", pa.array(tile)).filter(~is_key)
    entry_table = entry_table.sort_by(
        [("tile", "ascending"), ("target_ord", "ascending")]
    )
    entry_tile_ids = entry_table["tile"].to_numpy()
    key_rows = key_rows[np.isin(tile[key_rows], entry_tile_ids)]
    entries = Keys(entry_table["target_key"].to_numpy())
    for step in _plan_steps(tile[key_rows], entry_tile_ids, count, pairs_per_step):
        step_rows, key_rows = np.split(key_rows, [step[-1][0].stop])
        keys = Keys(input_keys.take(step_rows).to_numpy(zero_copy_only=False))
        measure_results = [
            find_top_matches(MEASURES[name], keys, entries, count, step)
            for name in measures
        ]
        entry_idx, scores = map(np.concatenate, zip(*measure_results))
        measure_idx, key_idx = np.divmod(
            np.repeat(np.arange(len(entry_idx)), entry_idx.shape[1]), len(step_rows)
        )
        matches = entry_table.select(
            ["scope_id", "target_label", "target_key", "target_ord"]
        ).take(entry_idx.ravel())
        yield {
            "scope_id": matches["scope_id"],
            "input_key": input_keys.take(step_rows[key_idx]),
            "measure": pa.array(measures).take(measure_idx),
            "mapped_label": matches["target_label"],
            "mapped_key": matches["target_key"],
            "target_ord": matches["target_ord"],
            "score": scores.ravel(),
            "match_rank": np.arange(entry_idx.size) % entry_idx.shape[1] + 1,
        }


def _plan_steps(
    key_tile_ids: np.ndarray,
    entry_tile_ids: np.ndarray,
    count: int,
    pairs_per_step: int,
) -> Iterator[list]:
    """Combine small tiles and split large ones into steps, each a list of ``(key slice, entry slice)`` pairs.

    Key slices index the step's keys, while entry slices index all entries. Steps consume the keys
    in order, and all keys in a step get the same number of matches.
    """
    tile_ids, key_counts = np.unique(key_tile_ids, return_counts=True)
    entry_starts, entry_ends = (
        entry_tile_ids.searchsorted(tile_ids, side).tolist()
        for side in ("left", "right")
    )
    step = []
    key_offset = 0
    num_pairs = 0
    matches_per_key = count
    for key_count, entry_start, entry_end in zip(
        key_counts.tolist(), entry_starts, entry_ends
    ):
        num_entries = entry_end - entry_start
        chunk_size = -(-key_count // -(-key_count * num_entries // pairs_per_step))
        for chunk_len in (
            min(chunk_size, key_count - start)
            for start in range(0, key_count, chunk_size)
        ):
            if step and (
                num_pairs + chunk_len * num_entries > pairs_per_step
                or min(count, num_entries) != matches_per_key
            ):
                yield step
                step, key_offset, num_pairs = [], 0, 0
            step.append(
                (
                    slice(key_offset, key_offset + chunk_len),
                    slice(entry_start, entry_end),
                )
            )
            key_offset = key_offset + chunk_len
            num_pairs = num_pairs + chunk_len * num_entries
            matches_per_key = min(count, num_entries)
    if step:
        yield step


def select_top_candidates(scores: DataFrame, count: int = 1) -> DataFrame:
    """Keep the ``count`` highest scores per key and measure, with their ``match_rank``; earlier entries win ties."""
    rounded_score = rint(col("score") * 10**SCORE_DECIMALS)
    return top_rows(
        scores,
        [*KEY_COLS, "measure"],
        [rounded_score.desc(), "target_ord"],
        count,
        "match_rank",
    )


def best_match(rows: DataFrame, dictionary: DataFrame, measure: str) -> DataFrame:
    """Add the best entry's ``mapped_label`` and ``score`` to every row; both are null if the scope has no entries."""
    matches = find_top_entries(distinct_keys(rows), dictionary, [measure]).select(
        *KEY_COLS, "mapped_label", "score"
    )
    return join_lookup(normalize_labels(rows), matches, KEY_COLS, "left")


def best_match_jaro_winkler(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Run ``best_match`` with Jaro-Winkler similarity, which favours a common prefix."""
    return best_match(rows, dictionary, JARO_WINKLER)


def best_match_damerau(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Run ``best_match`` with Damerau similarity: ``1 - edit distance / length of the longer key``."""
    return best_match(rows, dictionary, DAMERAU)


def farthest_match_damerau(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each row to the entry with the *largest* ``edit_ratio``, for parity with models trained that way."""
    return best_match(rows, dictionary, EDIT_RATIO).withColumnRenamed(
        "score", "edit_ratio"
    )


def best_match_jaccard(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Run ``best_match`` with Jaccard similarity of the character sets, which ignores character order."""
    return best_match(rows, dictionary, JACCARD)


def best_match_cosine(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Run ``best_match`` with cosine similarity of the character counts."""
    return best_match(rows, dictionary, COSINE)


def best_match_lcs(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Run ``best_match`` with the longest common substring's length divided by the longer key's length."""
    return best_match(rows, dictionary, COMMON_SUBSTRING)


def nominate(
    keys: DataFrame, dictionary: DataFrame, farthest_damerau: bool = False
) -> DataFrame:
    """Return one nomination per key and measure: the first entry with the top-scoring key.

    With ``farthest_damerau`` the edit measure nominates its most distant entry, and scores it by
    that distance.
    """
    measures = [
        EDIT_RATIO if farthest_damerau and name == DAMERAU else name
        for name in NOMINATING_MEASURES
    ]
    nominations = find_top_entries(keys, dictionary, measures).drop("match_rank")
    return (
        nominations.replace(EDIT_RATIO, DAMERAU, "measure")
        if farthest_damerau
        else nominations
    )


def generate_key_candidates(
    keys: DataFrame, dictionary: DataFrame, farthest_damerau: bool = False
) -> DataFrame:
    """Generate each key's candidates by expanding its nominations to every entry with the nominated key."""
    return restore_target_labels(
        nominate(keys, dictionary, farthest_damerau), dictionary
    )


def attach_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each row to the candidates for its key. Rows that share a key cause no additional fan-out."""
    return join_lookup(normalize_labels(rows), candidates, KEY_COLS)


def pivot_nominations(nominations: DataFrame) -> DataFrame:
    """Pivot to one row per key, with ``<measure>_label`` and ``<measure>_score`` for each nominating measure."""
    return nominations.groupBy(*KEY_COLS).agg(
        *(
            F.max(when(col("measure") == measure, col(source_col))).alias(
                f"{prefix}_{suffix}"
            )
            for measure, prefix in NOMINATING_MEASURES.items()
            for suffix, source_col in (("label", "mapped_label"), ("score", "score"))
        )
    )


def select_by_vote(nominations: DataFrame) -> DataFrame:
    """Select the ``mapped_label`` with the most ``votes`` across measures for each key; earlier entries win ties."""
    partitioned = repartition_by_group(nominations, *KEY_COLS)
    vote_counts = partitioned.groupBy(*KEY_COLS, "mapped_label", "target_ord").agg(
        F.count("*").alias("votes")
    )
    return top_rows(
        vote_counts, KEY_COLS, [desc("votes"), "target_ord"], 1, "place"
    ).select(*KEY_COLS, "mapped_label", "votes")


def map_by_vote(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the top-voted ``mapped_label`` and its ``votes`` to every row; null and 0 if the scope has no entries."""
    vote_matches = select_by_vote(nominate(distinct_keys(rows), dictionary))
    return join_lookup(normalize_labels(rows), vote_matches, KEY_COLS, "left").fillna(
        {"votes": 0}
    )


def map_by_lookup(
    rows: DataFrame, known_rows: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Map rows without a model, adding ``mapped_label`` and the ``match_method`` that found it.

    Methods are tried cheapest first: 'manual' mappings of the same key in ``known_rows``, then an
    'exact' dictionary key match, then a 'vote' across measures for the remaining keys. Rows with an
    empty key ('empty') or no match ('none') stay unmapped.
    """
    manual_matches = get_consensus_labels(known_rows).withColumnRenamed(
        "mapped_label", "manual"
    )
    exact_matches = dictionary.groupBy(
        "scope_id", col("target_key").alias("input_key")
    ).agg(min_by("target_label", "target_ord").alias("exact"))
    keys = distinct_keys(rows).filter(col("input_key") != "")
    keys = materialize(
        keys.join(manual_matches, KEY_COLS, "left").join(
            exact_matches, KEY_COLS, "left"
        )
    )
    unmatched_keys = keys.filter(coalesce("manual", "exact").isNull())
    vote_matches = select_by_vote(nominate(unmatched_keys, dictionary)).select(
        *KEY_COLS, col("mapped_label").alias("vote")
    )
    methods = ("manual", "exact", "vote")
    match_method = coalesce(
        *(when(col(method).isNotNull(), method) for method in methods),
        when(col("input_key") == "", "empty").otherwise("none"),
    )
    mapped = join_lookup(
        normalize_labels(rows),
        keys.join(vote_matches, KEY_COLS, "left"),
        KEY_COLS,
        "left",
    )
    return mapped.withColumns(
        {"mapped_label": coalesce(*methods), "match_method": match_method}
    ).drop(*methods)


def add_overlap_features(
    pairs: DataFrame, key_col: str = "input_key", other_col: str = "mapped_key"
) -> DataFrame:
    """Add ``lcs_len`` (the longest common substring's length), ``key_len`` and their ratio, ``lcs_ratio``."""
    lengths = {
        "lcs_len": similarity.common_substring_length(other_col, key_col),
        "key_len": text.label_length(key_col),
    }
    return pairs.withColumns(lengths).withColumn(
        "lcs_ratio", text.safe_divide("lcs_len", "key_len")
    )


def score_pairs(
    pairs: DataFrame, key_col: str = "input_key", other_col: str = "mapped_key"
) -> DataFrame:
    """Add the ``jaro_winkler``, ``damerau`` and ``jaccard`` similarity of two key columns."""
    return pairs.withColumns(
        {
            "jaro_winkler": similarity.jaro_winkler(key_col, other_col),
            "damerau": similarity.damerau(key_col, other_col),
            "jaccard": similarity.jaccard(key_col, other_col),
        }
    )
