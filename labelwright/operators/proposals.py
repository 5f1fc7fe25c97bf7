"""Propose missing dictionary entries: substrings shared by unmatched arrivals that occur in no known key.

Proposals are selected by greedy set cover. The token with the highest gain (its length times its number of uncovered
keys) is assigned those keys, and the process repeats. Selection need not be sequential: gains only decrease, so a
token that outranks every token it shares a key with will be selected with its current keys (Blelloch et al., 2012).
All such tokens are selected in parallel until the rest of a scope fits in one task. The selection order is then
recovered from the gains.
"""

import heapq
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    min_by,
    struct,
)

from labelwright.operators.containment import (
    KEY_TOKEN_COLS,
    MIN_TOKEN_LENGTH,
    TOKEN_COLS,
    find_contained_tokens,
)
from labelwright.operators.labels import (
    KEY_COLS,
    LABEL_COLS,
    distinct_keys,
    fill_null_labels,
    normalize_labels,
)
from labelwright.operators.mining import mine_vocabulary
from labelwright.operators.scaling import (
    apply_per_block,
    join_lookup,
    materialize,
    materialize_with_metric,
    rank_within,
)

MIN_KEYS = 2
PAIRS_PER_TASK = 500_000


def propose_targets(
    arrivals: DataFrame,
    known_rows: DataFrame,
    dictionary: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return each scope's proposals as ``token``, a 1-based ``proposal_rank`` and coverage statistics.

    ``arrivals`` has one row per ``arrival_id``. An arrival is unmatched if its key contains no non-empty dictionary key.
    Tokens are mined from unmatched arrivals, excluding any contained in a key of ``dictionary`` or ``known_rows``.
    A proposal covers ``key_count`` keys (at least two). The ``arrivals`` column counts the arrivals with those keys,
    and ``example_label`` is the label of the first. Ties in gain go to the lexicographically smallest token.
    """
    arrival_aggs = count("*").alias("arrivals"), F.min("arrival_id").alias("arrival_id")
    labels = materialize(
        normalize_labels(
            fill_null_labels(arrivals).groupBy(*LABEL_COLS).agg(*arrival_aggs)
        )
    )
    entries = materialize(dictionary.select("scope_id", "target_key").distinct())
    matched_keys = _filter_keys_with_any_token(
        distinct_keys(labels), entries.toDF(*TOKEN_COLS)
    )
    unmatched_labels = materialize(
        join_lookup(labels, matched_keys, KEY_COLS, "left_anti")
    )

    mined_tokens = materialize(mine_vocabulary(unmatched_labels))
    known_tokens = (
        find_contained_tokens(distinct_keys(known_rows).union(entries), mined_tokens)
        .select(*TOKEN_COLS)
        .distinct()
    )
    new_tokens = materialize(mined_tokens.join(known_tokens, TOKEN_COLS, "left_anti"))
    assignments = greedy_cover(
        find_contained_tokens(distinct_keys(unmatched_labels), new_tokens),
        pairs_per_task,
    )

    coverage = join_lookup(unmatched_labels, assignments, KEY_COLS).groupBy(*TOKEN_COLS)
    coverage = coverage.agg(
        count_distinct("input_key").alias("key_count"),
        F.sum("arrivals").alias("arrivals"),
        min_by("input_label", "arrival_id").alias("example_label"),
    )
    gain = length("token") * col("key_count")
    ranked = rank_within(
        materialize(coverage), ["scope_id"], [gain.desc(), "token"], "turn"
    )
    return ranked.select(
        *TOKEN_COLS,
        (col("turn") + 1).alias("proposal_rank"),
        "key_count",
        "arrivals",
        "example_label",
    )


def greedy_cover(
    holdings: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Run greedy set cover on distinct ``scope_id, input_key, token`` rows and return the selected assignments.

    A scope is finished in a single task once at most ``pairs_per_task`` rows remain, which does not affect the result.
    """
    assignments = []
    is_large = col("count") > pairs_per_task
    while True:
        holdings = materialize(holdings)
        scope_sizes, num_large_scopes = materialize_with_metric(
            holdings.groupBy("scope_id").count(), count_if(is_large)
        )
        small_scope_pairs = join_lookup(
            holdings, scope_sizes.filter(~is_large), "scope_id", "left_semi"
        )
        assignments.append(
            apply_per_block(
                [small_scope_pairs],
                ["scope_id"],
                _lazy_greedy_cover,
                "input_key string, token string",
            )
        )
        if not num_large_scopes:
            return reduce(DataFrame.unionByName, assignments)
        holdings = join_lookup(
            holdings, scope_sizes.filter(is_large), "scope_id", "left_semi"
        )
        key_counts = (
            holdings.groupBy(*TOKEN_COLS)
            .agg(count("*").alias("keys"))
            .filter(col("keys") >= MIN_KEYS)
        )
        holdings = materialize(join_lookup(holdings, key_counts, TOKEN_COLS))
        best_token = F.min(
            struct(-length("token") * col("keys"), "token", "keys")
        ).alias("best")
        best_per_key = materialize(
            holdings.groupBy(*KEY_COLS)
            .agg(best_token)
            .select(*KEY_COLS, "best.token", "best.keys")
        )
        selected_tokens = (
            best_per_key.groupBy(*TOKEN_COLS, "keys")
            .count()
            .filter(col("count") == col("keys"))
        )
        assignments.append(
            materialize(
                join_lookup(
                    best_per_key, selected_tokens, TOKEN_COLS, "left_semi"
                ).select(*KEY_TOKEN_COLS)
            )
        )
        holdings = holdings.join(assignments[-1], KEY_COLS, "left_anti").select(
            *KEY_TOKEN_COLS
        )


def _filter_keys_with_any_token(keys: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the keys that contain a non-empty token. Short tokens are looked up by their first character."""
    is_short = length("token") < MIN_TOKEN_LENGTH
    short_token_matches = find_contained_tokens(
        keys, tokens.filter(is_short), gram_length=1
    )
    return (
        find_contained_tokens(keys, tokens.filter(~is_short))
        .union(short_token_matches)
        .select(*KEY_COLS)
        .distinct()
    )


def _lazy_greedy_cover(holdings: pa.Table) -> dict:
    """Run lazy greedy set cover, recomputing a token's gain only when it reaches the top of the heap."""
    grouped = holdings.group_by("token", use_threads=False).aggregate(
        [("input_key", "list")]
    )
    token_keys = zip(
        grouped["token"].to_pylist(), grouped["input_key_list"].to_pylist()
    )
    heap = sorted((-len(token) * len(keys), token, keys) for token, keys in token_keys)
    assignments = {}
    while heap:
        _, token, keys = heapq.heappop(heap)
        uncovered = [key for key in keys if key not in assignments]
        if len(uncovered) == len(keys) >= MIN_KEYS:
            assignments.update(dict.fromkeys(keys, token))
        elif len(uncovered) >= MIN_KEYS:
            heapq.heappush(heap, (-len(token) * len(uncovered), token, uncovered))
    return {"input_key": list(assignments), "token": list(assignments.values())}
