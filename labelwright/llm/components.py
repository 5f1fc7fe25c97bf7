"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, pmod, xxhash64

from labelwright.operators.scaling import join_lookup, materialize

LINK_SCHEMA = "node long, parent long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair and return the updated roots. A root is its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> dict[str, np.ndarray]:
    """Link each non-root node to its root, giving the fewest edges that connect each set. ``nodes`` must be sorted."""
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[non_root_idx], "parent": nodes[roots[non_root_idx]]}


def find_connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the smallest node in its component, omitting nodes that would map to themselves.

    Input edges must point from a ``node`` to a smaller ``parent``. Each iteration contracts every bounded block of
    edges into star graphs, then redirects each edge to its parent's smallest parent (pointer jumping). The edge
    count never increases, and path lengths are at least halved.
    """

    def contract_block(block: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [block["node"].to_numpy(), block["parent"].to_numpy()]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        return pa.table(
            build_star_edges(
                nodes, union_sets(np.arange(len(nodes)), *node_idx.reshape(2, -1))
            )
        )

    edges_df = materialize(edges_df.select("node", "parent").distinct())
    while True:
        num_blocks = edges_df.count() // edges_per_task + 1
        bucketed_df = edges_df.withColumn("block", pmod(xxhash64("node"), num_blocks))
        edges_df = materialize(
            bucketed_df.groupBy("block").applyInArrow(contract_block, LINK_SCHEMA)
        )
        if num_blocks == 1:
            return edges_df
        min_parent_df = edges_df.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        joined_df = materialize(
            join_lookup(edges_df, min_parent_df, "parent", "left").distinct()
        )
        convergence_df = joined_df.groupBy("node").agg(
            (count("*") + count("above") > 1).alias("unsettled")
        )
        edges_df = joined_df.select("node", coalesce("above", "parent").alias("parent"))
        if convergence_df.filter("unsettled").isEmpty():
            return edges_df
