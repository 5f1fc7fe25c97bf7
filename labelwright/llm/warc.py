"""Write pages to WARC files, deduplicating payloads with revisit records, and read archives in parallel splits."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from labelwright.llm.batches import rebatch_by_text_size, text_or_empty
from labelwright.llm.files import create_folder, open_file, publishing
from labelwright.llm.warc_boundaries import (
    find_reachable_candidates,
    find_split_entry_offsets,
)
from labelwright.llm.warc_records import Record, ArchiveSplit, format_record
from labelwright.operators.scaling import join_lookup, materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 16 << 20

# Values defined by the WARC 1.1 standard, and the HTTP header prepended to each payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_TYPE = "application/http; msgtype=response"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = False,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a
    response and the rest as revisits that refer to it. Rows tied for that id are all responses, and null ids rank
    last. Null HTML becomes an empty payload, a null URL or id omits the header field, and spaces and control
    characters in URLs are percent-encoded. URLs and payloads have no length limit. Other columns are ignored
    regardless of name, and an empty DataFrame produces an empty folder.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    digest = sha2(payload, 256).alias("digest")
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        digest,
        payload.alias("payload"),
    )
    duplicates = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    df = join_lookup(df, materialize(duplicates.drop("copies")), "digest", "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        count = 0
        with publishing(folder, filename) as file:
            for chunk in rebatch_by_text_size(chain([first_batch], batches)):
                file.write(
                    b"".join(
                        _build_page_record(**page, date=date, compress=compress)
                        for page in chunk.to_pylist()
                    )
                )
                count += len(chunk)
        yield pa.record_batch({"records": [count]})

    counts = df.select("page_id", "url", "digest", "original", "payload").mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_records(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    with_payloads: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into a DataFrame with one row per record.

    The payload is the record's block without any HTTP header; its length and SHA-256 are computed from the bytes
    read. Records embedded in payloads are not returned. A corrupt record produces a row with its offset and the
    ``record_type`` 'damaged', and the rest of that file is skipped. ``split_bytes`` does not affect the result.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(len(_RECORD_SCHEMA) - 1)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.RecordBatch.from_pylist(
                    list(_read_split(**batch[i : i + 1].to_pylist()[0])), schema
                )

    return (
        find_split_entry_offsets(spark, path, split_bytes)
        .drop("size")
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def read_pages(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    with_payloads: bool = True,
) -> DataFrame:
    """Read response, revisit and damaged records, resolving each revisit to the payload of its original response.

    ``refers_to`` is that response's ``page_id``. If the response is not in the files, the payload columns are null.
    """
    records = read_records(spark, path, split_bytes, with_payloads)
    records = materialize(
        records.where(col("record_type").isin("response", "revisit", "damaged"))
    )
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    responses = records.where("record_type = 'response'")
    responses = responses.select(
        col("record_id").alias("refers_to_record"), "page_id", *payload_columns
    )
    responses = responses.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    responses = responses.dropDuplicates(["refers_to_record"]).withColumnRenamed(
        "page_id", "refers_to"
    )
    resolved_revisits = join_lookup(revisits, responses, "refers_to_record", "left")
    pages = records.where("record_type != 'revisit'").unionByName(
        resolved_revisits, allowMissingColumns=True
    )
    return pages.drop("record_id", "refers_to_record")


def _build_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    original: int | None,
    payload: bytes,
    date: str,
    compress: bool,
) -> bytes:
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, digest) if is_revisit else None,
        "Content-Type": HTTP_RESPONSE_TYPE,
    }
    return format_record(
        fields, HTTP_HEADER % len(payload) + (b"" if is_revisit else payload), compress
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _read_split(
    path: str, start: int, end: int, offsets: list, successors: list, entry: int
) -> Iterator[dict]:
    with open_file(path) as file:
        reader = ArchiveSplit(file, start, end, path.endswith(".gz"))
        for i in np.flatnonzero(
            find_reachable_candidates(
                np.array(offsets, int), np.array(successors, int), entry
            )
        ).tolist():
            offset, entry = offsets[i], successors[i]
            yield {
                "path": path,
                "offset": offset,
                **_record_to_row(reader.record(offset, entry)),
            }
    if entry < end:
        yield {"path": path, "offset": entry, "record_type": "damaged"}


def _record_to_row(record: Record) -> dict:
    fields, payload = record
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }
