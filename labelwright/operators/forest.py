"""Train and apply one random forest per scope, all in the same Spark job.

MLlib fits one model per call and keeps it outside the executors, which does not scale to thousands
of scopes. Here a forest is stored as DataFrame rows, one per batch of trees. Spark aggregates duplicate feature
vectors, weights the classes, distributes the batches across tasks and co-locates them with the vectors to score.

A feature vector consists of two columns: ``flags``, the names of the sparse binary features that are set, and
``numbers``, an array of at least one numeric feature.

The same algorithm is used at every data size. ``ForestSettings.max_rows`` limits the labelled rows that each
tree is trained on, and therefore task memory. The constants below only control task sizing and do not affect
probabilities. Scoring has no row limit: it processes every vector, in blocks. Each block is scored against its
scope's entire forest, whose size is bounded by the settings.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from labelwright.functions import trees
from labelwright.functions.draws import SEED
from labelwright.operators.scaling import (
    apply_per_block,
    num_blocks_for,
    salt_and_replicate,
    explode_blocks,
    join_lookup,
    materialize,
)

VECTORS_PER_SCORING_BLOCK = 16_384
BOOTSTRAP_CELLS_PER_TASK = 250_000
TRAINING_TASKS_PER_CORE = 3

# For scopes with up to this many vectors, a single task trains all batches from one copy of the data.
VECTORS_PER_WHOLE_FOREST = 1024

# Store nodes as bytes, which Spark copies in bulk; it would convert an array element by element.
NODE_TYPE = "<i4"

# Serialized nodes start with a marker that is never a valid root. Older models are compressed whole or uncompressed.
COMPRESSED_BY_KIND_MARKER = np.array(1 - 2**31, NODE_TYPE).tobytes()
COMPRESSED_MARKER = np.array(-(2**31), NODE_TYPE).tobytes()

BATCH_SCHEMA = (
    "trees int, flag_names array<string>, cuts array<array<double>>, nodes binary,"
    " flag_gains array<double>, number_gains array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``balanced`` gives both classes the same total weight. Trees have no depth limit unless
    ``max_depth`` is set, and evaluate every split threshold of a numeric feature.

    In a scope with more than ``max_rows`` labelled rows, each group of 50 trees gets a seeded sample of that expected
    size, stratified by class. A class that fits in half the sample is kept in full, and the other fills the rest.
    Each sampled row is weighted by the number of rows it represents, preserving the full dataset's class weights.
    Successive samples rotate through each class, so the forest covers as many of its rows as possible.
    """

    trees: int
    balanced: bool = False
    max_depth: int | None = None
    seed: int = SEED
    max_rows: int = 20_000

    def __post_init__(self):
        if self.trees < 1:
            raise ValueError("A forest needs at least one tree.")
        if not 0 < self.max_rows <= trees.CLASS_ONE_MULTIPLIER // 2:
            raise ValueError(
                f"A forest learns from between 1 and {trees.CLASS_ONE_MULTIPLIER // 2} rows."
            )


class FittedTreeBatch(NamedTuple):
    """A serialized batch (``stored``) and its training data. A row of class c represents ``rows_per_draw[c]`` rows."""

    stored: dict
    nodes: np.ndarray
    numbers: range
    examples: trees.Examples
    class_rows: np.ndarray
    rows_per_draw: np.ndarray
    bag: np.ndarray


def assemble_features(
    rows: DataFrame, numbers: Sequence[Column | str], flags: Column | str | None = None
) -> DataFrame:
    """Add the feature vector columns ``flags`` and ``numbers``. Only the given columns are used as features."""
    flags = array() if flags is None else sort_array(flags)
    return rows.withColumns(
        {
            "flags": flags.cast("array<string>"),
            "numbers": array(*numbers).cast("array<double>"),
        }
    )


def fit_forests(
    rows: DataFrame, label: str, settings: ForestSettings, count_col: str | None = None
) -> DataFrame:
    """Train one forest per scope to predict the 0/1 column ``label``.

    If ``count_col`` is given, each row represents that many rows with identical features,
    and ``label`` holds the number of positives among them.
    """
    counts = F.sum(count_col or lit(1)).alias("rows"), F.sum(label).alias("positives")
    vectors = materialize(rows.groupBy("scope_id", "flags", "numbers").agg(*counts))
    return apply_per_tree_batch(
        vectors.withColumn("order", xxhash64("flags", "numbers")),
        settings,
        _grow_batch,
        BATCH_SCHEMA,
    )


def apply_per_tree_batch(
    vectors: DataFrame,
    settings: ForestSettings,
    batch_fn: Callable[[pa.Table, ForestSettings], dict],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to the training sample of each tree batch and materialize the results.

    Each vector has a ``rows`` count, the number of ``positives`` among them, and an ``order`` hash used as a sort key.
    """
    totals = vectors.groupBy("scope_id").agg(
        F.sum("rows").alias("all_rows"),
        F.sum("positives").alias("all_positives"),
        F.count("*").alias("vectors"),
    )
    seeds_per_batch = ceil(
        BOOTSTRAP_CELLS_PER_TASK / (col("vectors") * trees.TREES_PER_SEED)
    )
    batch_size = (
        when(col("all_rows") <= settings.max_rows, seeds_per_batch).otherwise(1)
        * trees.TREES_PER_SEED
    )
    # Keep only large scopes so the lookup can be broadcast. Totals for small scopes are computed in their task.
    large_scopes = totals.filter(
        (col("vectors") > VECTORS_PER_WHOLE_FOREST)
        | (col("all_rows") > settings.max_rows)
    )
    large_scopes = broadcast(
        large_scopes.withColumn("batch_size", batch_size).drop("vectors")
    )
    with_totals = vectors.filter(col("scope_id").isNotNull()).join(
        large_scopes, "scope_id", "left"
    )
    num_copies = coalesce(ceil(settings.trees / col("batch_size")), lit(1)).cast("int")
    sample = _sample_rows(
        with_totals.withColumn("batch", explode_blocks(num_copies)), settings
    )
    cells_per_task = BOOTSTRAP_CELLS_PER_TASK

    def process_batches(table: pa.Table) -> dict:
        batch_ids, results = [], []
        for batch in _iter_tree_batches(table, settings.trees, cells_per_task):
            results.append(batch_fn(batch, settings))
            batch_ids += [batch["batch"][0].as_py()] * len(
                next(iter(results[-1].values()))
            )
        return {
            "batch": batch_ids,
            **{
                name: [row for result in results for row in result[name]]
                for name in results[0]
            },
        }

    sides = [sample.withColumn("copy", col("batch"))]
    group_cols = ["scope_id", "copy"]
    return materialize(
        apply_per_block(
            sides,
            group_cols,
            process_batches,
            f"batch int, {schema}",
            TRAINING_TASKS_PER_CORE,
        ).drop("copy")
    )


def _iter_tree_batches(
    table: pa.Table, tree_count: int, cells_per_task: int
) -> Iterator[pa.Table]:
    """Yield a large scope's preassigned batch unchanged, or every batch of a small scope with its metadata added."""
    if table["batch_size"][0].is_valid:
        yield table
        return
    size = (
        -(-cells_per_task // (len(table) * trees.TREES_PER_SEED)) * trees.TREES_PER_SEED
    )
    metadata = {
        "all_rows": pc.sum(table["rows"]),
        "all_positives": pc.sum(table["positives"]),
        "batch_size": size,
    }
    for batch_id in range(-(-tree_count // size)):
        metadata_cols = {
            name: pa.repeat(value, len(table))
            for name, value in (metadata | {"batch": batch_id}).items()
        }
        yield pa.table(dict(zip(table.column_names, table.columns)) | metadata_cols)


def predict(
    forests: DataFrame, vectors: DataFrame, id_cols: Sequence[str], probability_col: str
) -> DataFrame:
    """Return ``scope_id``, ``id_cols`` and the class 1 probability for vectors whose scope has a forest.

    ``id_cols`` must uniquely identify a row within its scope. A row's result does not depend on which other
    vectors are scored with it. ``vectors`` is read twice, so materialize it first if it is expensive to compute.
    """

    def predict_proba(block: pa.Table, batches: pa.Table) -> np.ndarray:
        votes = sum(
            trees.vote(*batch) for batch in _iter_unpacked_batches(block, batches)
        )
        return votes / (pc.sum(batches["trees"]).as_py() * trees.VOTE_SCALE)

    return _score_blocks(
        forests, vectors, id_cols, predict_proba, "double"
    ).withColumnRenamed("_share", probability_col)


def is_forest_prefix(size: int, full_size: int) -> bool:
    """Check whether a forest of ``size`` trees is a prefix of one of ``full_size`` with the same rows and settings."""
    return size == full_size or (
        0 < size < full_size and size % trees.TREES_PER_SEED == 0
    )


def predict_by_size(
    forests: DataFrame,
    vectors: DataFrame,
    id_cols: Sequence[str],
    probability_col: str,
    sizes: Sequence[int],
) -> DataFrame:
    """Predict with each forest's first ``tree_count`` trees, for every count in ``sizes``, in a single pass."""
    sorted_sizes = np.sort(sizes)

    def predict_proba(block: pa.Table, batches: pa.Table) -> list:
        votes = np.zeros((len(sizes) + 1, len(block)), np.int64)
        trees_seen = 0
        for examples, nodes, count in _iter_unpacked_batches(
            block, batches.sort_by("batch")
        ):
            size_idx = sorted_sizes.searchsorted(trees_seen + np.arange(count), "right")
            votes = votes + trees.sum_votes_by_group(
                examples, nodes, size_idx, len(votes)
            )
            trees_seen = trees_seen + count
        return (
            votes[:-1].cumsum(axis=0).T
            / (np.minimum(sorted_sizes, trees_seen) * trees.VOTE_SCALE)
        ).tolist()

    tree_counts = lit(sorted_sizes.tolist()).cast("array<long>").alias("tree_count")
    scored = _score_blocks(forests, vectors, id_cols, predict_proba, "array<double>")
    return scored.select(
        "scope_id",
        *id_cols,
        inline(arrays_zip(col("_share").alias(probability_col), tree_counts)),
    )


def _score_blocks(
    forests: DataFrame,
    vectors: DataFrame,
    id_cols: Sequence[str],
    predict_fn: Callable,
    return_type: str,
) -> DataFrame:
    vectors = vectors.select("scope_id", *id_cols, "flags", "numbers")
    batches = forests.select(
        "scope_id", "batch", "trees", "flag_names", "cuts", "nodes"
    )
    sides = salt_and_replicate(
        vectors,
        batches,
        ["scope_id"],
        num_blocks_for(F.count("*"), VECTORS_PER_SCORING_BLOCK),
        id_cols,
    )

    def score_block(block: pa.Table, scope_batches: pa.Table) -> dict:
        return {
            **{name: block[name] for name in id_cols},
            "_share": predict_fn(block, scope_batches),
        }

    schema = f"{vectors.select(*id_cols).schema.toDDL()}, _share {return_type}"
    return apply_per_block(sides, ["scope_id", "block"], score_block, schema).drop(
        "block"
    )


def _iter_unpacked_batches(
    block: pa.Table, batches: pa.Table
) -> Iterator[tuple[trees.Examples, np.ndarray, int]]:
    for count, flag_names, cuts, nodes in zip(
        batches["trees"], batches["flag_names"], batches["cuts"], batches["nodes"]
    ):
        yield _build_examples(block, flag_names.values, cuts.as_py()), unpack_nodes(
            nodes.as_py()
        ), count.as_py()


def pack_nodes(nodes: np.ndarray) -> bytes:
    """Serialize a batch's nodes as a leaf mask, the splits, and the leaf votes encoded by frequency rank.

    Each part is compressed as a separate block, as is each byte plane, because the high bytes rarely vary.
    """
    is_leaf = nodes < 0
    splits = nodes.compress(~is_leaf)
    votes = ~nodes.compress(is_leaf)
    counts = np.bincount(votes)
    by_frequency = np.argsort(-counts, kind="stable")
    unique_votes = by_frequency[: np.count_nonzero(counts)]
    ranks = by_frequency.argsort().take(votes)
    sizes = np.array([len(splits), len(votes), len(unique_votes)], NODE_TYPE)
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    parts = [
        *_to_byte_planes(splits, NODE_TYPE),
        *_to_byte_planes(ranks, "<u2"),
        *_to_byte_planes(unique_votes, "<u2"),
        np.packbits(is_leaf),
    ]
    compressed = [
        compressor.compress(part) + compressor.flush(zlib.Z_BLOCK) for part in parts
    ]
    return b"".join(
        [COMPRESSED_BY_KIND_MARKER, sizes.tobytes(), *compressed, compressor.flush()]
    )


def unpack_nodes(data: bytes) -> np.ndarray:
    """Deserialize a batch's nodes from compressed or uncompressed bytes."""
    if data.startswith(COMPRESSED_BY_KIND_MARKER):
        return _unpack_by_kind(data.removeprefix(COMPRESSED_BY_KIND_MARKER))
    if not data.startswith(COMPRESSED_MARKER):
        return np.frombuffer(data, NODE_TYPE)
    planes = (
        np.frombuffer(zlib.decompress(data.removeprefix(COMPRESSED_MARKER)), np.uint8)
        .reshape(4, -1)
        .copy()
    )
    # Restore the sign extension that was stripped from each leaf's high bytes.
    planes[2:] ^= (planes[1].view(np.int8) >> 7).view(np.uint8)
    return _from_byte_planes(planes, NODE_TYPE)


def _unpack_by_kind(data: bytes) -> np.ndarray:
    sizes = np.frombuffer(data, NODE_TYPE, 3)
    parts = np.frombuffer(zlib.decompress(data[sizes.nbytes :]), np.uint8)
    splits, ranks, unique_votes, leaf_bitmap = np.split(
        parts, (sizes * [4, 2, 2]).cumsum()
    )
    is_leaf = np.unpackbits(leaf_bitmap, count=sizes[:2].sum()).view(bool)
    nodes = np.empty(len(is_leaf), NODE_TYPE)
    nodes[np.flatnonzero(~is_leaf)] = _from_byte_planes(splits, NODE_TYPE)
    nodes[np.flatnonzero(is_leaf)] = (
        ~_from_byte_planes(unique_votes, "<u2")
        .astype(NODE_TYPE)
        .take(_from_byte_planes(ranks, "<u2"))
    )
    return nodes


def _to_byte_planes(numbers: np.ndarray, kind: str) -> np.ndarray:
    return (
        numbers.astype(kind)
        .view(np.uint8)
        .reshape(-1, np.dtype(kind).itemsize)
        .T.copy()
    )


def _from_byte_planes(planes: np.ndarray, kind: str) -> np.ndarray:
    return (
        np.stack(planes.reshape(np.dtype(kind).itemsize, -1), axis=1).ravel().view(kind)
    )


def feature_importances(
    forests: DataFrame, numeric_feature_names: Sequence[str]
) -> DataFrame:
    """Return each feature's share of its forest's total Gini gain, as ``scope_id, feature_name, importance``."""
    names = concat("flag_names", lit(list(numeric_feature_names)))
    features = arrays_zip(
        names.alias("feature_name"), concat("flag_gains", "number_gains").alias("gain")
    )
    # Decimal sums are order-independent, so equal importances stay equal and rank deterministically.
    gains = (
        forests.select("scope_id", inline(features))
        .groupBy("scope_id", "feature_name")
        .agg(F.sum(col("gain").cast("decimal(28, 9)")).alias("gain"))
    )
    totals = gains.groupBy("scope_id").agg(F.sum("gain").cast("double").alias("total"))
    importance = coalesce(try_divide(col("gain").cast("double"), "total"), lit(0.0))
    return join_lookup(gains, totals, "scope_id").select(
        "scope_id", "feature_name", importance.alias("importance")
    )


def _sample_rows(batched_vectors: DataFrame, settings: ForestSettings) -> DataFrame:
    """Downsample each class at its own rate. Sampling is systematic, so each batch continues from the previous one."""

    def compute_sample_count(count: Column, class_rows: Column, label: int) -> Column:
        quota = greatest(
            lit(settings.max_rows / 2),
            settings.max_rows - (col("all_rows") - class_rows),
        )
        expected = count * quota / class_rows
        offset = pmod(xxhash64("order", lit(settings.seed), lit(label)), 2**32) / 2**32
        sample_count = floor(expected * (col("batch") + 1) + offset) - floor(
            expected * col("batch") + offset
        )
        return when(class_rows > quota, sample_count).otherwise(count)

    positives = compute_sample_count(col("positives"), col("all_positives"), 1)
    negatives = compute_sample_count(
        col("rows") - col("positives"), col("all_rows") - col("all_positives"), 0
    )
    return batched_vectors.withColumns(
        {"rows": positives + negatives, "positives": positives}
    ).filter("rows > 0")


def _extract_numeric_features(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["numbers"]).to_numpy().reshape(len(table), -1).T


def _build_examples(
    table: pa.Table, flag_names: pa.Array, cuts: list
) -> trees.Examples:
    flag_idx = (
        pc.index_in(pc.list_flatten(table["flags"]), flag_names)
        .fill_null(-1)
        .to_numpy()
    )
    row_idx = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["flags"]).to_numpy()
    )
    known_idx = np.argsort(flag_idx, kind="stable")[np.count_nonzero(flag_idx < 0) :]
    return trees.Examples(
        flag_idx[known_idx],
        row_idx[known_idx],
        len(flag_names),
        _extract_numeric_features(table),
        cuts,
    )


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between consecutive distinct values, plus a final threshold of infinity."""
    distinct = np.unique(values)
    return np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)


def _grow_batch(table: pa.Table, settings: ForestSettings) -> dict:
    return fit_trees(table.sort_by("order"), settings).stored


def fit_trees(table: pa.Table, settings: ForestSettings) -> FittedTreeBatch:
    """Train one batch of trees on its sample. The result is deterministic for a fixed row order."""
    (metadata,) = table.slice(0, 1).to_pylist()
    flag_names = pc.unique(pc.list_flatten(table["flags"])).sort()
    cuts = [
        _compute_split_thresholds(values) for values in _extract_numeric_features(table)
    ]
    rows = table["rows"].to_numpy()
    positives = table["positives"].to_numpy()
    class_rows = np.array([rows - positives, positives])
    sample_counts = np.maximum(class_rows.sum(axis=1), 1)
    scope_counts = np.maximum(
        [metadata["all_rows"] - metadata["all_positives"], metadata["all_positives"]], 1
    )
    class_weights = (
        0.5 if settings.balanced else scope_counts / scope_counts.sum()
    ) / (sample_counts / sample_counts.sum())
    tree_ids = range(metadata["batch"] * metadata["batch_size"], settings.trees)[
        : metadata["batch_size"]
    ]
    examples = _build_examples(table, flag_names, cuts)
    bootstrap = bag, _ = trees.draw_bootstrap_samples(
        class_rows, tree_ids, settings.seed
    )
    nodes, gains = trees.grow(
        examples,
        class_rows,
        class_weights,
        tree_ids,
        settings.max_depth,
        settings.seed,
        bootstrap,
    )
    flag_gains, *cut_gains, _ = np.split(
        gains, np.cumsum([len(flag_names), *map(len, cuts)])
    )
    batch = {
        "trees": len(tree_ids),
        "flag_names": flag_names.to_pylist(),
        "cuts": cuts,
        "nodes": pack_nodes(nodes),
        "flag_gains": flag_gains,
        "number_gains": [gain.sum() for gain in cut_gains],
    }
    serialized = {name: [value] for name, value in batch.items()}
    return FittedTreeBatch(
        serialized,
        nodes,
        tree_ids,
        examples,
        class_rows,
        scope_counts / sample_counts,
        bag,
    )
