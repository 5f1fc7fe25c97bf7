"""Read and write a corpus as binary files of Simple-8b token ids, sorted by ``doc_id`` or another column.

A folder holds ``tokens-NNNNNN.s8b`` shards and a Parquet ``index``. Each shard is a sequence of segments of whole
documents. A segment has a 16-byte header (magic, document count, body length and body CRC-32), one
``DOCUMENT_DTYPE`` entry per document, and the ``simple8b``-encoded token ids. The index records each segment's
location, so readers can partition the work without scanning. It is written last and marks the folder as complete.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from labelwright.llm import simple8b
from labelwright.llm.arrays import to_list_array, counts_to_offsets
from labelwright.llm.batches import (
    iter_chunk_slices,
    rebatch_by_text_size,
    text_or_empty,
)
from labelwright.llm.files import create_folder, open_file, publishing, qualify_path
from labelwright.llm.tokenizing import TextEncoder, append_end_ids
from labelwright.operators.scaling import running_totals, repartition_evenly
from labelwright.session import default_settings

MAGIC = b"S8B1"
HEADER_FORMAT = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])
INDEX_SCHEMA = "shard int, offset long, length long, n_tokens long"

_BATCH_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_text_bytes: int = 1 << 20,
    order_by: str = "doc_id",
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a new ``folder``, sorted by ``order_by``.

    A null or empty text produces only the end id. Long texts are never split across segments. Null ids sort first,
    and rows with duplicate ids are all written, ordered by text hash. Other columns are ignored regardless of
    name, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    folder = create_folder(spark, folder)

    def encode_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int]]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in rebatch_by_text_size(batches, 2 * _BATCH_BYTES):
            encoded = tokenizer_broadcast.value["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            for chunk in iter_chunk_slices(batch["text"], segment_text_bytes):
                ids, counts = append_end_ids(encoded[chunk], end_id)
                yield pack_segment(batch["doc_id"][chunk], counts, ids), len(ids)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        entries = []
        offset = 0
        with publishing(folder, _shard_file_name(shard)) as file:
            for segment, n_tokens in encode_segments(chain([first_batch], batches)):
                entries.append((shard, offset, len(segment), n_tokens))
                offset += file.write(segment)
        shards, *segment_cols = np.array(entries).T
        yield pa.record_batch(
            [shards.astype(np.int32), *segment_cols],
            names=["shard", "offset", "length", "n_tokens"],
        )

    sort_keys = ["place", xxhash64("text")]
    rows = docs.select(
        col(order_by).alias("place"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    rows = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("place")
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    ):
        rows.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    tokenizer_broadcast.unpersist()


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    The checksum is the CRC-32 of the token ids as little-endian 32-bit integers. A corrupt segment raises an error.
    """
    folder = qualify_path(spark, folder)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{_shard_file_name(entry['shard'])}") as file:
                doc_ids, counts, ids = unpack_segment(
                    file.read_at(entry["length"], entry["offset"])
                )
            bounds = counts_to_offsets(counts)
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + bounds[:-1],
                "n_tokens": counts,
                "ids_crc32": [
                    zlib.crc32(ids[low:high]) for low, high in pairwise(bounds.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": to_list_array(ids.astype(np.int32), counts)}
                    if with_ids
                    else {}
                )
            )

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    index = running_totals(index, [], ["shard", "offset"], start=col("n_tokens"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return repartition_evenly(index, "shard", "offset").mapInArrow(
        read_segments, schema
    )


def pack_segment(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize documents into one segment, given their token ``counts`` and concatenated token ``ids``."""
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"], documents["n_tokens"] = (
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        counts,
    )
    body = documents.tobytes() + simple8b.encode(ids)
    return (
        struct.pack(HEADER_FORMAT, MAGIC, len(documents), len(body), zlib.crc32(body))
        + body
    )


def unpack_segment(segment: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate and deserialize a segment into the ``(doc_ids, counts, ids)`` passed to ``pack_segment``."""
    magic, n_documents, length, checksum = struct.unpack_from(HEADER_FORMAT, segment)
    body = segment[HEADER_BYTES:]
    if (magic, length, checksum) != (MAGIC, len(body), zlib.crc32(body)):
        raise ValueError("damaged token segment")
    documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents)
    doc_ids = pa.array(documents["doc_id"], mask=documents["has_id"] == 0)
    return (
        doc_ids,
        documents["n_tokens"].astype(np.int64),
        simple8b.decode(body[documents.nbytes :]),
    )


def _shard_file_name(shard: int) -> str:
    return f"tokens-{shard:06d}.s8b"
