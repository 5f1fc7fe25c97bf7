"""Skew-handling primitives that bound task size regardless of the size of any one scope or key."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelwright.functions.text import to_column
from labelwright.session import new_intermediate_path


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and has a known size, so later broadcast
    decisions do not rely on an estimate. The result is bound to ``target_session``, if given.
    """
    spark = target_session or df.sparkSession
    path = new_intermediate_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with ``metric``, a count or sum over all rows (0 if null).

    An ``Observation`` would avoid the second read, but in Spark 4.1 using one makes the session unserializable,
    along with every MLlib model the caller has fitted in it.
    """
    materialized = materialize(df)
    return materialized, materialized.agg(metric).first()[0] or 0


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per join key.

    Spark broadcasts the table if it is small; otherwise AQE splits hot keys across tasks. Skew splitting
    requires both sides to come directly from a shuffle, which is not the case for a table just grouped by
    the same key, so an extra join column forces one. An inner join runs as a filtered left join so that
    ``rows``, whose size after an explode is unknown, is never broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    rows = rows.withColumn("_route", key_hash)
    table = table.withColumns({"_route": key_hash, "_found": key_hash})
    joined = rows.join(table, [*keys, "_route"], "left" if how == "inner" else how)
    return (joined.where("_found <=> _route") if how == "inner" else joined).drop(
        "_route", "_found"
    )


def filter_to_scopes(rows: DataFrame, scopes: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ``scopes``, a table with one row per ``scope_id``."""
    return join_lookup(rows, scopes.select("scope_id"), "scope_id", "left_semi")


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the join keys present in ``rows``.

    Use this before left-joining a few rows to the table. That join would shuffle the whole table,
    whereas this semi join lets Spark broadcast a small key set.
    """
    return table.join(rows.select(*on).distinct(), list(on), "left_semi")


def _task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        shuffle_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def repartition_evenly(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Hash-partition rows evenly before CPU-heavy expressions. Deterministic across retries.

    The explicit partition count stops Spark from coalescing partitions that are small in bytes into one task.
    """
    return df.repartition(_task_count(df.sparkSession), xxhash64(*hash_cols))


def repartition_by_group(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_evenly``, for bounded-size groups. A later window or join on ``keys`` reuses this shuffle."""
    return df.repartition(_task_count(df.sparkSession), *keys)


def num_blocks_for(size: Column | str, block_size: int) -> Column:
    """Return the number of blocks needed for ``size`` items, with a minimum of one."""
    return greatest(ceil(to_column(size) / block_size), lit(1)).cast("int")


def assign_block(blocks: Column | str, *hash_cols: Column | str) -> Column:
    """Assign each row to a block by hashing ``hash_cols``, so the assignment is stable across task retries."""
    return pmod(xxhash64(*hash_cols), to_column(blocks)).cast("int")


def explode_blocks(blocks: Column | str) -> Column:
    """Replicate each row once per block."""
    return explode(sequence(lit(0), to_column(blocks) - 1))


def with_block_count(
    rows: DataFrame, on: Sequence[str], blocks: Column, least: int = 1
) -> DataFrame:
    """Add each ``on`` group's block count, computed by the ``blocks`` aggregate, with a minimum of ``least``.

    Only the few groups above the minimum are broadcast, so the rows are not shuffled.
    """
    rows = rows.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
    large_groups = (
        rows.groupBy(*on).agg(blocks.alias("blocks")).where(col("blocks") > least)
    )
    return rows.join(broadcast(large_groups), list(on), "left").fillna(
        {"blocks": least}
    )


def salt_and_replicate(
    rows: DataFrame,
    shared_rows: DataFrame,
    on: Sequence[str],
    blocks: Column,
    hash_cols: Sequence[str],
) -> list[DataFrame]:
    """Salt ``rows`` with a ``block`` and replicate ``shared_rows`` to every block of their ``on`` group.

    ``blocks`` is an aggregate giving a group's block count. The lookup holds only multi-block groups, so it has
    fewer entries than there are full blocks. It can therefore be broadcast, and neither table is shuffled to join it.
    """
    rows, shared_rows = (
        side.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
        for side in (rows, shared_rows)
    )
    large_groups = broadcast(
        rows.groupBy(*on).agg(blocks.alias("_blocks")).where("_blocks > 1")
    )
    num_blocks = coalesce("_blocks", lit(1))
    sides = (rows, assign_block(num_blocks, *hash_cols)), (
        shared_rows,
        explode_blocks(num_blocks),
    )
    return [
        side.join(large_groups, list(on), "left")
        .withColumn("block", block)
        .drop("_blocks")
        for side, block in sides
    ]


class Tiles(NamedTuple):
    """Two salted tables and the join keys that identify a tile in both."""

    left: DataFrame
    right: DataFrame
    keys: list[str]

    def join(self) -> DataFrame:
        """Join within tiles across all cores using a sort-merge join, which can spill and needs no size estimate."""
        return repartition_by_group(self.left, *self.keys).join(
            self.right.hint("merge"), self.keys
        )


def group_sizes(
    left: DataFrame, right: DataFrame, on: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return row counts (or ``weight`` sums) as ``lefts`` and ``rights`` for each ``on`` group in both tables."""
    row_weight, zero = lit(weight), lit(0)
    sides = left.select(
        *on,
        row_weight.alias("lefts"),
        (row_weight if left is right else zero).alias("rights"),
    )
    if left is not right:
        sides = sides.union(right.select(*on, zero, row_weight))
    sizes = sides.groupBy(*on).agg(
        F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights")
    )
    return sizes.where(F.least("lefts", "rights") > 0)


def tile(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_block_size: int,
    right_block_size: int,
    sizes: DataFrame | None = None,
) -> Tiles:
    """Salt two tables of distinct rows to split each ``on`` group into a grid of bounded-size tiles.

    Each left/right pair in a group appears in exactly one tile, and a tile holds at most roughly
    ``left_block_size`` left and ``right_block_size`` right rows. Only groups in ``sizes``, which
    defaults to ``group_sizes``, are kept.
    """
    grid = (group_sizes(left, right, on) if sizes is None else sizes).select(
        *on,
        num_blocks_for("lefts", left_block_size).alias("left_blocks"),
        num_blocks_for("rights", right_block_size).alias("right_blocks"),
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Spark adds this filter on the counting branch; applying it to both lets them reuse one shuffle.
        non_null = df.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
        return _assign_grid_blocks(
            join_lookup(non_null, grid, on), df.columns, side, other_side
        )

    return Tiles(
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        [*on, "left_block", "right_block"],
    )


def tile_all_groups(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_block_size: int,
    right_block_size: int,
) -> Tiles:
    """Like ``tile``, but also keep groups present in only one table, and avoid shuffling either table.

    As in ``salt_and_replicate``, only the groups with multiple tiles are broadcast.
    """
    left, right = (
        side.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
        for side in (left, right)
    )
    sides = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    grid = sides.groupBy(*on).agg(
        num_blocks_for(count_if("is_left"), left_block_size).alias("left_blocks"),
        num_blocks_for(count_if(~col("is_left")), right_block_size).alias(
            "right_blocks"
        ),
    )
    large_groups = broadcast(grid.where("left_blocks > 1 OR right_blocks > 1"))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = df.join(large_groups, list(on), "left").fillna(
            1, ["left_blocks", "right_blocks"]
        )
        return _assign_grid_blocks(with_counts, df.columns, side, other_side)

    return Tiles(
        add_salt(left, "left", "right"),
        add_salt(right, "right", "left"),
        [*on, "left_block", "right_block"],
    )


def _assign_grid_blocks(
    df: DataFrame, columns: Sequence[str], side: str, other_side: str
) -> DataFrame:
    return df.select(
        *columns,
        assign_block(f"{side}_blocks", *columns).alias(f"{side}_block"),
        explode_blocks(f"{other_side}_blocks").alias(f"{other_side}_block"),
    )


def apply_per_block(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    work: Callable[..., dict],
    schema: str,
    tasks_per_core: int = 1,
    needed_sides: int = 2,
) -> DataFrame:
    """Apply ``work`` to each block of one DataFrame, or each block common to two, passed as Arrow tables.

    ``keys`` is a scope column followed by the indices that split it into bounded-size blocks, which are assigned
    to tasks round-robin. ``work`` returns a dict of the columns in ``schema``, and the block's keys are
    prepended to the result. With ``needed_sides=1`` it also runs on blocks whose second side is empty.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    output_schema = StructType(
        [*(sides[0].schema[key] for key in keys), *result_schema]
    )

    def process_block(key: tuple, *tables: pa.Table) -> pa.Table:
        has_rows = all(map(len, tables[:needed_sides]))
        table = (
            pa.table(work(*tables), schema=arrow_schema)
            if has_rows
            else arrow_schema.empty_table()
        )
        return pa.table(
            [*(pa.repeat(value, len(table)) for value in key[1:]), *table.columns],
            names=output_schema.names,
        )

    # toDF assigns new expression IDs, which avoids ambiguous columns when both sides derive from the same table.
    partitioned = (
        _partition_round_robin(side.toDF(*side.columns), keys, tasks_per_core)
        for side in sides
    )
    first, *rest = (side.groupBy("_task", *keys) for side in partitioned)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda key, left, right: process_block(key, left, right), output_schema
        )
    return first.applyInArrow(
        lambda key, table: process_block(key, table), output_schema
    )


def apply_per_block_batch(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, np.ndarray], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Like ``apply_per_block``, but batch small blocks together to amortize per-call overhead.

    ``work`` receives roughly one Arrow batch of complete blocks and an ascending array of per-row block indices.
    It yields any number of results, each containing all columns of ``schema``.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, block_ids in _rebatch_by_block(batches, keys):
            for result in work(table, block_ids):
                yield from pa.table(result, schema=arrow_schema).to_batches()

    return (
        _partition_round_robin(rows, keys)
        .drop("_task")
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _partition_round_robin(
    rows: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Assign each scope's blocks to partitions round-robin, storing the partition ID in ``_task``."""
    scope_col, *block_cols = keys
    num_tasks = _task_count(rows.sparkSession, tasks_per_core)
    slot = sum(
        (col(block_col).cast("long") * 11**i for i, block_col in enumerate(block_cols)),
        F.hash(scope_col),
    )
    return rows.withColumn("_task", pmod(slot, num_tasks).cast("int")).repartitionById(
        num_tasks, "_task"
    )


def _rebatch_by_block(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to block boundaries, buffering each batch's last block in case it spans the next."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        key_changed = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        block_ids = np.append(0, np.any(key_changed, axis=0).cumsum())
        last_block_start = block_ids.searchsorted(block_ids[-1])
        pending = table[last_block_start:].to_batches()
        if last_block_start:
            yield table[:last_block_start], block_ids[:last_block_start]
    if pending:
        yield pa.Table.from_batches(pending), np.zeros(sum(map(len, pending)), int)


def top_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (
        df.withColumn(rank, row_number)
        .where(col(rank) <= count)
        .withColumn(rank, col(rank).cast("long"))
    )


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a zero-based row number within each group without moving a whole group into one task.

    A range sort splits a large group across as many partitions as needed. Each row's number is
    its position within its partition plus the group's row count in earlier partitions.
    """
    ordered = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    # Materialize immediately: both values would change if executor loss forced the sort to be recomputed.
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = materialize(ordered.withColumns(position_cols))
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_slice"))
    offsets = (
        ordered.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *group,
            "_slice",
            (running_count - col("_rows") - col("_first")).alias("_offset"),
        )
    )
    with_offsets = join_lookup(ordered, offsets, [*group, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_offset")).alias(rank)
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a per-group exclusive prefix sum for each of ``amounts`` without moving a whole group into one task.

    Large groups are range-partitioned. A row's total is its prefix sum within its partition plus the
    group's sums in earlier partitions.
    """
    partitioned = df.repartitionByRange(*group, *order).withColumns(
        {"_slice": spark_partition_id(), **amounts}
    )
    # Materialize immediately: partition boundaries would change if executor loss forced the ranges to be resampled.
    partitioned = materialize(partitioned)
    local_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy(*group).orderBy("_slice")
    subtotals = partitioned.groupBy(*group, "_slice").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = struct(
        *((F.sum(name).over(group_window) - col(name)).alias(name) for name in amounts)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(local_window) - col(name) for name in amounts}
    )
    joined = join_lookup(
        local_sums,
        subtotals.select(*group, "_slice", offsets.alias("_earlier")),
        [*group, "_slice"],
    )
    return joined.select(
        *df.columns,
        *((col(name) + col("_earlier")[name]).alias(name) for name in amounts),
    )
