"""Cluster spelling variants and propagate manual labels over the graph of near-duplicate keys.

Both jobs partition a scope's edges into bounded blocks, run each block to convergence and then merge
the results. A scope that fits in one block needs a single pass, regardless of its path lengths.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    stack,
    struct,
    when,
    xxhash64,
)

from labelwright.operators.labels import (
    get_consensus_labels,
    distinct_keys,
    normalize_labels,
)
from labelwright.operators.neighbours import NODE_COLS, EdgeFinder
from labelwright.operators.scaling import (
    apply_per_block,
    num_blocks_for,
    join_lookup,
    materialize,
    filter_to_scopes,
    assign_block,
    with_block_count,
)

UNREACHABLE_COST = 2**62
LEAGUES_PER_STEP = 2


class GraphLimits(NamedTuple):
    """Limits on the edges per block and on the keys that may share a segment before it counts as a hot bucket."""

    links_per_block: int = 250_000
    crowd: int = 1024


def cluster_spelling_variants(
    rows: DataFrame, limits: GraphLimits = GraphLimits()
) -> DataFrame:
    """Return each non-empty key with the minimum key, key count and row count of its family (connected component)."""
    keys = materialize(
        normalize_labels(rows, key="key").groupBy(*NODE_COLS).count()
    ).filter(col("key") != "")

    def find_components(members: DataFrame, edges: DataFrame) -> DataFrame:
        return _find_connected_components(members, edges, limits.links_per_block)

    singletons = keys.withColumns({"cost": lit(0).cast("long"), "origin": col("key")})
    members = _propagate_until_converged(singletons, find_components, 0, limits.crowd)
    sizes = F.count("*").alias("family_keys"), F.sum("count").alias("family_rows")
    families = members.groupBy("scope_id", "origin").agg(*sizes)
    return join_lookup(members, families, ["scope_id", "origin"]).select(
        "scope_id",
        col("key").alias("input_key"),
        col("origin").alias("family_key"),
        "family_keys",
        "family_rows",
    )


def propagate_labels(
    known_rows: DataFrame, other_rows: DataFrame, limits: GraphLimits = GraphLimits()
) -> DataFrame:
    """Assign each non-empty key in either table the label of the nearest manually mapped key.

    Adds ``source_key`` (ties go to the smallest key), the number of ``hops`` to it and its
    ``mapped_label``. All three are null if no mapped key is reachable.
    """
    columns = ["scope_id", "input_label"]
    keys = distinct_keys(
        known_rows.select(*columns).union(other_rows.select(*columns))
    ).toDF(*NODE_COLS)
    sources = get_consensus_labels(known_rows).toDF(*NODE_COLS, "mapped_label")
    nodes = materialize(keys.join(sources, NODE_COLS, "left")).filter(col("key") != "")
    is_source = col("mapped_label").isNotNull()
    cost = when(is_source, 0).otherwise(UNREACHABLE_COST)
    origin = when(is_source, col("key"))
    initial_nodes = nodes.select(*NODE_COLS, cost.alias("cost"), origin.alias("origin"))

    def find_sources(distances: DataFrame, edges: DataFrame) -> DataFrame:
        return _find_nearest_sources(distances, edges, limits.links_per_block)

    distances = _propagate_until_converged(initial_nodes, find_sources, 1, limits.crowd)
    return join_lookup(
        distances,
        nodes.withColumnRenamed("key", "origin"),
        ["scope_id", "origin"],
        "left",
    ).select(
        "scope_id",
        col("key").alias("input_key"),
        col("origin").alias("source_key"),
        nullif("cost", lit(UNREACHABLE_COST)).alias("hops"),
        "mapped_label",
    )


def _propagate_until_converged(
    initial_nodes: DataFrame,
    propagate: Callable[[DataFrame, DataFrame], DataFrame],
    edge_cost: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each key's ``cost`` and ``origin`` once no edge can improve them. Each edge adds ``edge_cost``.

    ``propagate`` computes these for the edges found so far. Hot buckets are then searched for edges that
    would still improve a key: first using only their best messages, as long as that makes progress, then
    using all messages, and finally using only the changed ones, until nothing changes.
    """
    finder = EdgeFinder(initial_nodes, max_bucket_size)
    edges = materialize(finder.links_outside_crowds())
    nodes = propagate(initial_nodes, edges)
    if finder.crowds.isEmpty():
        return nodes
    active_nodes, num_tiers = nodes, LEAGUES_PER_STEP
    while True:
        message = struct((col("cost") + edge_cost).alias("cost"), "origin").alias(
            "offer"
        )
        messages = active_nodes.filter(col("origin").isNotNull()).select(
            *NODE_COLS, message
        )
        node_states = nodes.select(
            *NODE_COLS, struct("cost", "origin").alias("standing")
        )
        edges = edges.union(
            materialize(finder.improving_links(messages, node_states, num_tiers))
        )
        previous = nodes
        nodes = propagate(initial_nodes, edges)
        changed = nodes.join(
            previous, [*NODE_COLS, "cost", "origin"], "left_anti"
        ).filter(col("origin").isNotNull())
        if num_tiers is not None:
            active_nodes = nodes
            num_tiers = None if changed.isEmpty() else num_tiers + LEAGUES_PER_STEP
        elif changed.isEmpty():
            return nodes
        else:
            active_nodes = changed


def _find_nearest_sources(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int
) -> DataFrame:
    """Run a breadth-first search from all keys with an ``origin``. Only multi-block scopes need a second pass."""
    edges = _partition_edges(_add_edge_block_count(edges, edges_per_block))
    active_scopes = edges.filter(col("block") > 0).select("scope_id").distinct()
    while True:
        previous = nodes
        nodes = materialize(
            _select_min_cost(
                nodes.unionByName(
                    _propagate_within_blocks(join_lookup(edges, nodes, NODE_COLS), 1)
                )
            )
        )
        improved = nodes.join(previous, nodes.columns, "left_anti").filter(
            col("origin").isNotNull()
        )
        active_scopes = materialize(
            filter_to_scopes(improved, active_scopes).select("scope_id").distinct()
        )
        if active_scopes.isEmpty():
            return nodes
        edges = filter_to_scopes(edges, active_scopes)


def _find_connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_block: int
) -> DataFrame:
    """Set each key's ``origin`` to the minimum key in its connected component.

    Each pass rehashes the keys and merges each into the lowest-hash key reachable within a block, which shrinks the
    graph by a constant factor (Lacki et al., "Connected components at scale via local contractions").
    Keys start as their own origin, and isolated keys skip the passes.
    """
    components = None
    for iteration in count():
        if edges.isEmpty():
            break
        priority_cols = {"cost": xxhash64(lit(iteration), "key"), "origin": col("key")}
        edges = _add_edge_block_count(edges, edges_per_block)
        merged = materialize(
            _select_min_cost(
                _propagate_within_blocks(
                    _partition_edges(edges).withColumns(priority_cols), 0
                )
            )
        )
        components = (
            merged
            if components is None
            else _remap_merged_keys(components, "origin", merged)
        )
        # Single-block scopes are fully contracted at this point.
        edges = edges.filter("blocks > 1")
        edges = _remap_merged_keys(
            _remap_merged_keys(edges, "key", merged), "other_key", merged
        ).filter(col("key") != col("other_key"))
        edges = materialize(edges.select(*NODE_COLS, "other_key").distinct())
    if components is None:
        return nodes
    min_keys = components.groupBy("scope_id", "origin").agg(F.min("key").alias("least"))
    key_mapping = join_lookup(components, min_keys, ["scope_id", "origin"]).select(
        *NODE_COLS, col("least").alias("origin")
    )
    return materialize(_remap_merged_keys(nodes, "origin", key_mapping))


def _remap_merged_keys(df: DataFrame, key_col: str, merged: DataFrame) -> DataFrame:
    """Replace each key in ``key_col`` with the key it was merged into, if any."""
    key_mapping = merged.select(*NODE_COLS, "origin").toDF("scope_id", key_col, "into")
    return (
        join_lookup(df, key_mapping, ["scope_id", key_col], "left")
        .withColumn(key_col, coalesce("into", key_col))
        .drop("into")
    )


def _add_edge_block_count(edges: DataFrame, edges_per_block: int) -> DataFrame:
    return with_block_count(
        edges, ["scope_id"], num_blocks_for(F.count("*"), edges_per_block)
    )


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge a ``block`` out of its scope's ``blocks`` and emit it in both directions."""
    both_directions = stack(lit(2), "key", "other_key", "other_key", "key").alias(
        "key", "other_key"
    )
    return edges.select(
        "scope_id",
        assign_block("blocks", "key", "other_key").alias("block"),
        both_directions,
    )


def _propagate_within_blocks(edges: DataFrame, edge_cost: int) -> DataFrame:
    """Propagate ``cost`` and ``origin`` within each block, adding ``edge_cost`` per edge and keeping the minimum."""

    def propagate(block: pa.Table) -> dict:
        keys = pc.unique(block["key"])
        origins = pc.unique(block["origin"]).drop_null().sort()
        src, dst = (
            pc.index_in(block[name], keys).to_numpy() for name in ("key", "other_key")
        )
        origin_idx = pc.index_in(block["origin"], origins).fill_null(-1).to_numpy()
        costs = block["cost"].to_numpy()[origin_idx >= 0]
        # With zero-cost edges, costs can be arbitrary integers and only their order matters, so use their ranks.
        unique_costs, costs = (
            (None, costs) if edge_cost else np.unique(costs, return_inverse=True)
        )
        best = np.full(len(keys), UNREACHABLE_COST)
        frontier = np.unique(src[origin_idx >= 0])
        best[src[origin_idx >= 0]] = costs * len(origins) + origin_idx[origin_idx >= 0]

        dst = dst[np.argsort(src)]
        degrees = np.bincount(src)
        end_offsets = np.cumsum(degrees)
        while len(frontier):
            counts = degrees[frontier]
            neighbours = dst[
                np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
                + np.arange(counts.sum())
            ]
            messages = np.repeat(best[frontier] + edge_cost * len(origins), counts)
            frontier = np.unique(neighbours[messages < best[neighbours]])
            np.minimum.at(best, neighbours, messages)
        reached = np.flatnonzero(best < UNREACHABLE_COST)
        costs, origin_idx = np.divmod(best[reached], len(origins))
        return {
            "key": keys.take(reached),
            "cost": costs if edge_cost else unique_costs[costs],
            "origin": origins.take(origin_idx),
        }

    return apply_per_block(
        [edges],
        ["scope_id", "block"],
        propagate,
        "key string, cost long, origin string",
    ).drop("block")


def _select_min_cost(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy(*NODE_COLS)
        .agg(F.min(struct("cost", "origin")).alias("best"))
        .select(*NODE_COLS, "best.*")
    )
