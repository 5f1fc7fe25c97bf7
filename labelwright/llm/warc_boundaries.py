"""Find record boundaries in WARC files that are read in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. It therefore reports
every well-formed candidate with its successor's offset, and the real records are the candidates reachable from the
start of the file. Pointer jumping traverses this chain in a logarithmic number of steps, using arrays within a
split and joins across splits. No task sees more than one split of a file.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
)

from labelwright.llm.files import open_file
from labelwright.llm.warc_records import ArchiveSplit
from labelwright.operators.scaling import materialize, repartition_evenly

_CANDIDATE_SCHEMA = "path string, size long, start long, end long, offsets array<long>, successors array<long>"


def find_split_entry_offsets(
    spark: SparkSession, path: str, split_bytes: int
) -> DataFrame:
    """Return candidate ``offsets``, their ``successors`` and the ``entry`` for each split where a real record starts.

    ``entry`` is the split's first offset reachable from the start of the file. See ``find_reachable_candidates``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    files = listing.select("path", col("length").alias("size")).filter("size > 0")
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    )
    splits = repartition_evenly(
        splits.withColumn("end", least(col("start") + split_bytes, "size")),
        "path",
        "start",
    )
    scanned = materialize(
        splits.mapInArrow(_scan_splits, f"{_CANDIDATE_SCHEMA}, exits array<long>")
    )

    edges = scanned.select(
        "path", "end", inline(arrays_zip("offsets", "exits"))
    ).filter("exits >= end")
    edges = edges.select(
        "path", col("offsets").alias("offset"), col("exits").alias("target")
    )
    max_start = scanned.agg(F.max("start")).first()[0] or 0
    reachable = _find_reachable_offsets(
        edges,
        files.select("path", lit(0).cast("long").alias("offset")),
        max_start // split_bytes,
    )
    entry = col("offset")
    entries = reachable.select(
        "path", (entry - entry % split_bytes).alias("start"), entry.alias("entry")
    )
    return repartition_evenly(
        scanned.drop("exits").join(entries, ["path", "start"]).filter("entry < size"),
        "path",
        "start",
    )


def find_reachable_candidates(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return a boolean mask of the candidates in a split that are reachable from ``entry``."""
    pointers = _get_successor_indices(offsets, successors)
    is_reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return is_reachable


def _get_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own index if the successor is not a candidate in the split."""
    indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each split's candidate records and their exit offsets, where each chain leaves the split or breaks."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(split["path"]) as file:
            reader = ArchiveSplit(
                file, split["start"], split["end"], split["path"].endswith(".gz")
            )
            edges = [
                (offset, successor)
                for offset in reader.magic_offsets()
                if (successor := reader.successor(offset))
            ]
        offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        pointers = _get_successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            pointers = pointers[pointers]
        row = split | {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[pointers],
        }
        yield pa.record_batch({name: [value] for name, value in row.items()})


def _find_reachable_offsets(
    edges: DataFrame, start_offsets: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offsets reachable from ``start_offsets`` along ``edges``, doubling the hop distance each iteration."""
    node_keys = ["path", "offset"]
    nodes = start_offsets.union(edges.select("path", "target")).distinct()
    state = nodes.join(edges, node_keys, "left").withColumn(
        "is_reached", col("offset") == 0
    )
    for _ in range(max_hops.bit_length()):
        state = materialize(state)
        next_hops = state.select(
            "path", col("offset").alias("target"), col("target").alias("beyond")
        )
        frontier = state.filter("is_reached").select(
            "path", col("target").alias("offset"), lit(True).alias("is_hit")
        )
        state = state.join(next_hops, ["path", "target"], "left").join(
            frontier, node_keys, "left"
        )
        is_reached = coalesce("is_hit", "is_reached").alias("is_reached")
        state = state.select(*node_keys, col("beyond").alias("target"), is_reached)
    return state.filter("is_reached").select(*node_keys)
