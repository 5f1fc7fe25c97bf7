"""Line deduplication: keep a line shared by many documents in only one of them.

1. The scan emits a 128-bit hash, document key and line number for each line. No text is passed downstream.
2. These rows are range-partitioned by hash and document, and sorted by hash, document and line number. Including
   the document in the partition key avoids skew: a line found in a third of the corpus is split across tasks.
3. Each task streams through its partition and drops occurrences of a common line outside its first document. Only
   the first and last hashes of a partition can span other partitions. For those, the task emits the rows of the
   few unresolved documents, and a second pass applies the same logic to these boundary rows.
4. The dropped lines are aggregated into one run-length encoded keep bitmap per affected document.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    desc_nulls_last,
    flatten,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from labelwright.llm.arrays import is_group_start, expand_runs
from labelwright.llm.batches import map_texts, text_or_empty
from labelwright.llm.frames import materialize_and_cleanup
from labelwright.operators.scaling import join_lookup

_LINE_KEY = ["high_hash", "low_hash"]
_DOCUMENT_KEY = ["id_hash", "text_hash"]


class LineDedupRules(NamedTuple):
    """Settings that control which lines count as duplicates and which document keeps them.

    A line's *key* is the line with ASCII whitespace trimmed and A-Z lowercased. A key is *common* if it has at least
    ``min_characters`` code points and appears in at least ``min_documents`` documents. All occurrences of a common
    key are kept in the document with the lowest id (the highest with ``keep_last``) and dropped everywhere else.
    """

    min_characters: int = 40
    min_documents: int = 5
    keep_last: bool = False


def build_keep_bitmaps(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and the ``keep`` bitmap for each document with dropped lines.

    The bitmap stores alternating run lengths of kept and dropped lines. It starts with a kept run, which may be
    empty, and all lines past its end are kept. See ``remove_repeated_lines`` for edge cases.
    """
    id_cols = ["doc_id", _document_key_columns()[1]]
    schema = "high_hash long, low_hash long, line int"
    lines = materialize_and_cleanup(
        map_texts(
            docs,
            partial(_hash_lines, min_characters=rules.min_characters),
            schema,
            keep=id_cols,
        )
    )

    order = [
        *_LINE_KEY,
        (desc_nulls_last if rules.keep_last else asc_nulls_last)("doc_id"),
        "text_hash",
    ]
    partitioned = lines.repartitionByRange(*order).withColumn("is_common", lit(False))
    first_pass = materialize_and_cleanup(
        _stream(partitioned, order, rules.min_documents)
    )
    boundary_rows = (
        first_pass.filter("NOT is_dropped").drop("is_dropped").repartition(*_LINE_KEY)
    )
    dropped = first_pass.unionByName(
        _stream(boundary_rows, order, rules.min_documents)
    ).filter("is_dropped")

    per_document = dropped.groupBy("doc_id", "text_hash").agg(
        collect_set("line").alias("lines")
    )
    n_dropped = size("lines").cast("long").alias("n_dropped")
    return materialize_and_cleanup(
        per_document.select(
            "doc_id",
            "text_hash",
            n_dropped,
            _run_length_encode(col("lines")).alias("keep"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``keep`` and the filtered ``text`` for each row of ``docs``."""
    keyed_docs = docs.select(
        "doc_id", *_document_key_columns(), text_or_empty().alias("text")
    )
    joined = join_lookup(
        keyed_docs,
        bitmaps.select(_document_key_columns()[0], "text_hash", "n_dropped", "keep"),
        _DOCUMENT_KEY,
        "left",
    )
    mask = flatten(
        transform(
            "keep", lambda length, run_idx: array_repeat(run_idx % 2 == 0, length)
        )
    )
    kept_lines = zip_with(
        F.split("text", "\n"),
        mask,
        lambda line, keep: when(coalesce(keep, lit(True)), line),
    )
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    return joined.select(
        "doc_id",
        (n_newlines.cast("long") + 1).alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        coalesce("keep", array()).alias("keep"),
        when(col("keep").isNull(), col("text"))
        .otherwise(array_join(kept_lines, "\n"))
        .alias("text"),
    )


def remove_repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Deduplicate lines across documents according to ``rules``. See ``apply_keep_bitmaps`` for the output schema.

    Lines are split on line feeds, and a null or empty text counts as one empty line. Texts and lines are never
    truncated. Duplicate rows count as one document and get identical results. Rows with the same id but different
    texts are separate documents, ordered by text hash. Null ids sort last, so they keep a common line only if no
    other document has it. Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, rules))


def _document_key_columns() -> list[Column]:
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _hash_lines(texts: pa.Array, min_characters: int) -> dict:
    split = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(split.values))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_idx).cast(pa.binary()).to_pylist(),
        )
    )
    rows, line_numbers = expand_runs(split.value_lengths().to_numpy())
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    return {
        "row": rows[eligible_idx],
        "high_hash": high,
        "low_hash": low,
        "line": line_numbers[eligible_idx],
    }


def _stream(
    lines: DataFrame, order: Sequence[Column | str], min_documents: int
) -> DataFrame:
    """Return each partition's dropped lines and unresolved boundary lines, distinguished by ``is_dropped``."""
    sorted_lines = lines.sortWithinPartitions(*order, "line").withColumn(
        "id_hash", _document_key_columns()[0]
    )
    schema = f"{sorted_lines.schema.toNullable().toDDL()}, is_dropped boolean"
    return sorted_lines.mapInArrow(
        partial(drop_after_first, min_documents=min_documents), schema
    ).drop("id_hash")


def drop_after_first(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the dropped lines and unresolved boundary lines of a sorted partition.

    Between batches, the buffer holds lines from fewer than ``min_documents`` documents.
    """

    def with_drop_flag(rows: pa.RecordBatch, is_dropped: bool) -> pa.RecordBatch:
        return rows.append_column("is_dropped", pa.repeat(is_dropped, len(rows)))

    buffer, is_first_key = [], True
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffer, batch]).combine_chunks().to_batches()[0]
        is_key_start = is_group_start(*(rows[name].to_numpy() for name in _LINE_KEY))
        is_doc_start = is_key_start | is_group_start(
            *(rows[name].to_numpy() for name in _DOCUMENT_KEY)
        )
        is_distinct = is_doc_start | is_group_start(rows["line"].to_numpy())
        key_idx = np.cumsum(is_key_start) - 1
        doc_idx = np.cumsum(is_doc_start)
        was_common = rows["is_common"].to_numpy(zero_copy_only=False)
        is_common = (
            np.bincount(key_idx, is_doc_start + min_documents * was_common)
            >= min_documents
        )[key_idx]
        is_dropped = is_common & (doc_idx > doc_idx[is_key_start][key_idx])

        field_idx = rows.schema.get_field_index("is_common")
        rows = rows.set_column(field_idx, rows.field(field_idx), pa.array(is_common))
        yield with_drop_flag(rows.filter(is_distinct & is_dropped), True)
        if is_first_key and key_idx[-1] > 0:
            is_first_key = False
            yield with_drop_flag(
                rows.filter(is_distinct & ~is_dropped & (key_idx == 0)), False
            )
        buffer = [rows.filter(is_distinct & ~is_dropped & (key_idx == key_idx[-1]))]
    yield from (with_drop_flag(rows, False) for rows in buffer)


def _run_length_encode(dropped: Column) -> Column:
    """Build a run-length encoded keep bitmap from an array of distinct dropped line numbers."""
    next_lines = transform(dropped, lambda line: line + 1)
    boundaries = sort_array(
        concat(array_except(dropped, next_lines), array_except(next_lines, dropped))
    )
    return array_compact(
        zip_with(
            boundaries, array_prepend(boundaries, 0), lambda end, start: end - start
        )
    )
