"""An exact set-containment join with prefix, length and positional filters (Xiao et al., 2008).

Tokens are sorted by ascending document frequency. Two sets that share t tokens must share one in their prefixes
(all but the last t - 1 tokens of each), so only prefixes are joined and frequent tokens rarely generate candidates.
"""

import math
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
)

MAX_PREFIX_TOKENS = 5_000_000

_PREFIX_SCHEMA = pa.schema(
    {
        "template": pa.int32(),
        "_wanted": pa.list_(pa.int32()),
        "_needed": pa.int32(),
        "_wanted_place": pa.int32(),
        "_rank": pa.int32(),
    }
)


def containment_join(
    sets_df: DataFrame, templates: Sequence[Collection[int]], threshold: float
) -> DataFrame:
    """Join each row of ``sets_df`` to every template for which its containment is at least ``threshold``.

    The ``tokens`` column is an array of the distinct, 0-based template token IDs present in a row. It is replaced by
    ``template``, the index into ``templates``, and ``containment``, the fraction of that template's tokens in the row.
    The templates are broadcast to avoid shuffling ``sets_df``, so a ``ValueError`` is raised if their prefix table
    exceeds ``MAX_PREFIX_TOKENS``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    ranks = _compute_frequency_ranks(
        sets_df, max((max(tokens, default=0) for tokens in templates), default=0) + 1
    )
    prefix_rows = []
    for template_id, tokens in enumerate(templates):
        template_ranks, min_overlap = sorted(
            ranks[token] for token in tokens
        ), math.ceil(round(threshold * len(tokens), 9))
        prefix = template_ranks[: len(template_ranks) - min_overlap + 1]
        prefix_rows += [
            (template_id, template_ranks, min_overlap, position, rank)
            for position, rank in enumerate(prefix)
        ]
    if sum(len(row[1]) for row in prefix_rows) > MAX_PREFIX_TOKENS:
        raise ValueError(
            "the templates are too large to broadcast; join them in several parts"
        )
    prefix_table = pa.Table.from_pylist(
        [dict(zip(_PREFIX_SCHEMA.names, row)) for row in prefix_rows], _PREFIX_SCHEMA
    )
    global_min_overlap = min(prefix_table["_needed"].to_pylist(), default=1)

    set_size, template_ranks, min_overlap = (
        size("_held"),
        size("_wanted"),
        col("_needed"),
    )
    rank_lookup = split(lit(" ".join(map(str, ranks))), " ").cast("array<int>")
    ranked_df = sets_df.filter(size("tokens") >= global_min_overlap)
    ranked_df = ranked_df.withColumn(
        "_held", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    probe_df = ranked_df.select(
        "*",
        posexplode(F.slice("_held", 1, set_size - global_min_overlap + 1)).alias(
            "_place", "_rank"
        ),
    )
    length_filter = set_size >= min_overlap
    positional_filter = (
        least(set_size - col("_place"), template_ranks - col("_wanted_place"))
        >= min_overlap
    )
    candidates_df = probe_df.join(
        broadcast(sets_df.sparkSession.createDataFrame(prefix_table)), "_rank"
    )
    candidates_df = candidates_df.filter(length_filter & positional_filter)
    # Keep only the row that joined on the pair's rarest shared token, which deduplicates pairs without a shuffle.
    intersection = array_intersect("_held", "_wanted")
    matches_df = candidates_df.filter(
        (size(intersection) >= min_overlap) & (array_min(intersection) == col("_rank"))
    )
    return matches_df.select(
        *sets_df.drop("tokens").columns,
        "template",
        (size(intersection) / template_ranks).alias("containment"),
    )


def _compute_frequency_ranks(sets_df: DataFrame, token_count: int) -> list[int]:
    """Rank tokens by ascending frequency in ``sets_df``. Collects one count per template token to the driver."""
    counts = dict(
        sets_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranks = [0] * token_count
    for rank, token in enumerate(
        sorted(range(token_count), key=lambda token: counts.get(token, 0))
    ):
        ranks[token] = rank
    return ranks
