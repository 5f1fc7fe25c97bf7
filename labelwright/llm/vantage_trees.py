"""An exact Hamming-radius self-join on a forest of vantage-point trees (Yianilos, 1993).

A tree node splits its fingerprints at their median distance from a vantage point. By the triangle inequality,
the distances of two fingerprints within the radius differ by at most the radius, so a search can prune branches
outside that range. Spark builds the top levels until every shard is small. Fingerprints near a boundary are also
replicated as queries to the shards on the other side. Each task builds and queries the rest of one shard's tree.

A single tree would take nearly quadratic time, because random 64-bit fingerprints are all about 32 bits apart.
Blocking avoids this: fingerprints within the radius match on k of ``radius + k`` bit fields, so each combination
of k fields is a blocking key that assigns them to trees. k is the smallest number that yields enough distinct keys
for one tree per shard.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from labelwright.llm.components import LINK_SCHEMA, build_star_edges, union_sets
from labelwright.operators.scaling import (
    apply_per_block,
    join_lookup,
    materialize,
    tile,
)

LEAF_SIZE = 64
QUERIES_PER_MEMBER = 4


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 4096
) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting all distinct ``fingerprint`` values within ``radius`` bits.

    Every such pair is found, but each task emits only enough edges to preserve connectivity, so a large cluster of
    near-duplicates does not produce quadratic output. ``shard_size`` affects performance but not the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must lie between 0 and 63")
    tree_ids = _assign_trees(radius, max(fingerprints.count() // shard_size, 1))
    assignments = fingerprints.select(
        "fingerprint", explode(tree_ids).alias("shard"), lit(True).alias("is_member")
    )
    while not (
        vantage_points := _select_vantage_points(assignments, shard_size)
    ).isEmpty():
        assignments = materialize(_split_shards(assignments, vantage_points, radius))

    def find_block_edges(queries: pa.Table, members: pa.Table) -> dict:
        queries = queries["fingerprint"].to_numpy()
        members = members["fingerprint"].to_numpy()
        nodes = np.union1d(queries, members)
        roots = np.arange(len(nodes))
        for pairs in find_near_pairs(
            nodes.view(np.uint64), *map(nodes.searchsorted, (members, queries)), radius
        ):
            roots = union_sets(roots, *pairs)
        return build_star_edges(nodes, roots)

    members = assignments.filter("is_member").drop("is_member")
    tiles = tile(
        assignments.drop("is_member"),
        members,
        ["shard"],
        QUERIES_PER_MEMBER * shard_size,
        shard_size,
    )
    return apply_per_block(
        [tiles.left, tiles.right], tiles.keys, find_block_edges, LINK_SCHEMA
    ).select("node", "parent")


def find_near_pairs(
    values: np.ndarray, members: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over ``members`` and yield each leaf's (member, query) pairs within ``radius`` bits.

    Both ``members`` and ``queries`` are indices into ``values``.
    """
    if len(members) <= LEAF_SIZE or not len(queries):
        matches = np.flatnonzero(
            np.bitwise_count(values[members, None] ^ values[queries]) <= radius
        )
        yield members[matches // len(queries)], queries[matches % len(queries)]
        return
    vantage_point = values[members[0]]
    member_dists = np.bitwise_count(values[members] ^ vantage_point)
    query_dists = np.bitwise_count(values[queries] ^ vantage_point)
    for half in np.array_split(np.argsort(member_dists, kind="stable"), 2):
        in_range = (query_dists + radius >= member_dists[half[0]]) & (
            query_dists <= member_dists[half[-1]] + radius
        )
        yield from find_near_pairs(values, members[half], queries[in_range], radius)


def build_blocking_masks(radius: int, min_bits: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    Each mask covers at least ``min_bits`` bits where possible.
    """
    num_fields = next(
        (n for n in range(radius + 1, 64) if 64 // n * (n - radius) >= min_bits),
        radius + 1,
    )
    field_masks = [
        2**high - 2**low
        for low, high in pairwise(64 * i // num_fields for i in range(num_fields + 1))
    ]
    return [sum(subset) for subset in combinations(field_masks, num_fields - radius)]


def _assign_trees(radius: int, trees_per_mask: int) -> Column:
    """Return an array column with the fingerprint's tree id for each blocking mask."""
    masks = (
        np.array(build_blocking_masks(radius, trees_per_mask.bit_length()), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), trees_per_mask)
        for mask in masks
    )
    return array(
        *(bucket * len(masks) + mask_index for mask_index, bucket in enumerate(buckets))
    )


def _select_vantage_points(assignments: DataFrame, shard_size: int) -> DataFrame:
    """Select a pseudo-random member as the vantage point of each shard with more than ``shard_size`` members."""
    vantage_point = min_by("fingerprint", xxhash64("shard", "fingerprint")).alias(
        "vantage"
    )
    shards = (
        assignments.filter("is_member")
        .groupBy("shard")
        .agg(vantage_point, count("*").alias("members"))
    )
    return materialize(shards.filter(col("members") > shard_size).drop("members"))


def _split_shards(
    assignments: DataFrame, vantage_points: DataFrame, radius: int
) -> DataFrame:
    """Split each shard that has a vantage point at the median distance from that point.

    A hash-based fraction breaks distance ties, so even a dense cluster splits evenly. A pair that straddles the
    boundary only needs one comparison, so inner members are replicated as queries to the outer half but not vice versa.
    """
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    split_key = (
        distance + shiftrightunsigned(xxhash64("fingerprint", "shard"), 24) / 2**40
    )
    members = join_lookup(assignments.filter("is_member"), vantage_points, "shard")
    nodes = materialize(
        members.groupBy("shard", "vantage").agg(
            percentile_approx(split_key, 0.5).alias("median")
        )
    )

    def make_branch(shard: Column, is_member: Column) -> Column:
        return struct(shard.alias("shard"), is_member.alias("is_member"))

    is_member = col("is_member")
    is_inner = split_key <= col("median")
    boundary = floor("median")
    routes_to_inner = when(is_member, is_inner).otherwise(distance - radius <= boundary)
    branches = array(
        when(boundary.isNull(), make_branch(col("shard"), is_member)),
        when(routes_to_inner, make_branch(xxhash64("shard", lit("inner")), is_member)),
        when(
            distance + radius >= boundary,
            make_branch(xxhash64("shard", lit("outer")), is_member & ~is_inner),
        ),
    )
    return join_lookup(assignments, nodes, "shard", "left").select(
        "fingerprint", inline(array_compact(branches))
    )
