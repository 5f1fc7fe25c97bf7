"""Suffix-array deduplication: remove every passage of a minimum length that occurs more than once in a corpus.

1. Split texts into anchored chunks (see ``anchored_pieces``). The scan emits hashes rather than text.
2. Drop chunks whose anchor is unique in the corpus, since they cannot contain a repeat. Deduplicate and count the
   rest, fetching the text of one copy, so a passage shared by a third of all documents becomes a single string.
3. Partition the chunks by anchor into collections of bounded size. Chunks of a skewed anchor are split into narrower
   ranges of windows, which share more text and so have longer anchors.
4. Build each collection's Burrows-Wheeler transform (see ``column_transform``) in one task, using sequential files.
   Adjacent suffixes whose common prefix covers a whole window are repeats.
5. Join the repeated windows back to every occurrence of their chunk.

The same steps find word-level repeats after encoding each word as a two-byte symbol.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from labelwright.llm.anchored_pieces import (
    CHUNK_SCHEMA,
    split_anchored_chunks,
    max_anchor_offset,
)
from labelwright.llm.batches import map_texts, rebatch_by_text_size, text_or_empty
from labelwright.llm.column_transform import GAP, read_suffixes, write_transform
from labelwright.llm.files import create_folder, resolve_filesystem
from labelwright.llm.frames import materialize_and_cleanup
from labelwright.llm.words import TokenizedTexts
from labelwright.operators.scaling import apply_per_block, join_lookup
from labelwright.session import new_intermediate_path

WINDOW_BYTES = 400
SYMBOL_BYTES = 2
SPLITS_PER_LEVEL = 8

_DOCUMENT_KEY = ["id_hash", "text_hash"]
_CHUNK_KEY = ["anchor", "digest"]
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    collection_size: int = 8192,
    window_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged removed ``spans`` (start, end) and the ``kept`` bytes of each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also occurs at another
    position in any document. All occurrences are removed, including overlapping ones, and repeats never cross
    document boundaries. Duplicate rows are therefore emptied unless they are shorter than a window. A span may
    split a multi-byte character, so ``kept`` is binary. Null texts are treated as empty, long texts are not
    truncated, null and duplicate ids are preserved, and empty input returns no rows. Other columns are ignored
    regardless of name. ``collection_size``, the number of chunks per transform, only affects performance.

    A byte window can miss passages with short words or different line wrapping. If ``window_words`` is set, an
    additional ``n_repeated_words`` column counts the words in repeated runs of that many whitespace-separated
    words. Words are compared by a 14-bit hash, and no additional text is removed.
    """
    if not all(
        0 < size < 1 << 15 for size in (window, SYMBOL_BYTES * (window_words or 1))
    ):
        raise ValueError("a window must lie between 1 and 32,767 bytes")
    key_cols = [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
    texts = docs.select(
        "doc_id", *key_cols, text_or_empty().cast("binary").alias("text")
    )
    spans = _find_repeated_spans(texts, window, collection_size)
    if window_words:
        symbols = materialize_and_cleanup(
            map_texts(docs, _encode_word_symbols, "text binary", keep=key_cols)
        )
        word_spans = _find_repeated_spans(
            symbols, SYMBOL_BYTES * window_words, collection_size
        )
        spans = spans.join(
            word_spans.select(
                *_DOCUMENT_KEY, _count_covered_symbols("spans").alias("words")
            ),
            _DOCUMENT_KEY,
            "full",
        )
        spans = materialize_and_cleanup(spans)
    extra_cols = [zeroifnull("words").alias("n_repeated_words")] if window_words else []
    with_spans = join_lookup(texts, spans, _DOCUMENT_KEY, "left").select(
        "doc_id", *extra_cols, "spans", "text"
    )
    schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return with_spans.mapInArrow(
        _remove_spans,
        f"{with_spans.drop('spans', 'text').schema.toNullable().toDDL()}, {schema}",
    )


def _encode_word_symbols(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts)
    symbols = words.hashes.astype(np.uint16) & 0x7F7F
    return {
        "text": [
            doc_symbols.tobytes()
            for doc_symbols in np.split(symbols, words.bounds[1:-1])
        ]
    }


def _count_covered_symbols(spans: str) -> Column:
    """Count the symbols fully covered by at least one of the possibly overlapping byte spans."""

    def add_span(acc: Column, span: Column) -> Column:
        start = greatest(ceil(span["start"] / SYMBOL_BYTES), acc[1])
        end = greatest(floor(span["end"] / SYMBOL_BYTES), start)
        return array(acc[0] + end - start, end)

    return aggregate(sort_array(spans), lit([0, 0]).cast("array<long>"), add_span)[0]


def _find_repeated_spans(
    texts: DataFrame, window: int, collection_size: int
) -> DataFrame:
    """Return the possibly overlapping ``spans`` of repeated windows for each document that has repeats."""
    occurrences = materialize_and_cleanup(
        map_texts(
            texts,
            lambda batch: split_anchored_chunks(batch, window),
            CHUNK_SCHEMA,
            keep=_DOCUMENT_KEY,
        )
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("repeats").alias("uses"))
        .filter("uses > 1")
    )
    occurrences = materialize_and_cleanup(
        join_lookup(occurrences, repeated_anchors, "anchor", "left_semi")
    )
    chunks = materialize_and_cleanup(_deduplicate_chunks(occurrences, texts, window))
    repeats = _find_repeated_windows(
        chunks, window, max_anchor_offset(window) + 1, collection_size
    )

    start = col("start")
    extra_windows = (col("repeats") - 1) * col("windows")
    span = struct(
        (start + col("low")).alias("start"),
        (start + col("high") + extra_windows + window - 1).alias("end"),
    )
    return materialize_and_cleanup(
        join_lookup(occurrences, repeats, _CHUNK_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(span).alias("spans"))
    )


def _deduplicate_chunks(
    occurrences: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return one row per distinct chunk with its anchor offset (``lead``), number of ``copies`` and ``content``."""
    first = F.min(struct(*_DOCUMENT_KEY, "start", "lead", "windows")).alias("first")
    first_occurrences = (
        occurrences.groupBy(*_CHUNK_KEY)
        .agg(first, F.sum("repeats").alias("copies"))
        .select(*_CHUNK_KEY, "copies", "first.*")
    )
    chunks_to_fetch = collect_list(
        struct(*_CHUNK_KEY, "copies", "start", "lead", "windows")
    ).alias("wanted")
    source_docs = texts.dropDuplicates(_DOCUMENT_KEY).join(
        first_occurrences.groupBy(*_DOCUMENT_KEY).agg(chunks_to_fetch), _DOCUMENT_KEY
    )
    content = substring("text", col("start") + 1, col("windows") + window - 1).alias(
        "content"
    )
    return source_docs.select("text", inline("wanted")).select(
        *_CHUNK_KEY, "lead", "copies", content
    )


def _find_repeated_windows(
    chunks: DataFrame, window: int, offset_range: int, collection_size: int
) -> DataFrame:
    """Return the ranges [``low``, ``high``) of repeated windows in each chunk, recursively splitting skewed anchors.

    Windows that share an anchor have anchor offsets within ``offset_range`` of each other.
    """
    anchor_counts = chunks.groupBy("anchor").agg(count("*").alias("size"))
    skewed_anchors = materialize_and_cleanup(
        anchor_counts.filter(col("size") > collection_size)
    )
    if skewed_anchors.isEmpty():
        return _transform_collections(chunks, window, collection_size)

    bucket_width = -(-offset_range // SPLITS_PER_LEVEL)
    subchunks = materialize_and_cleanup(
        _split_by_anchor_offset(
            join_lookup(chunks, skewed_anchors, "anchor", "left_semi"),
            window,
            bucket_width,
        )
    )
    distinct_subchunks = materialize_and_cleanup(
        subchunks.groupBy(*_CHUNK_KEY, "lead", "content").agg(
            F.sum("copies").alias("copies")
        )
    )
    subchunk_repeats = join_lookup(
        subchunks,
        _find_repeated_windows(
            distinct_subchunks, window, bucket_width, collection_size
        ),
        _CHUNK_KEY,
    )
    shifted_bounds = [
        (col(name) + col("offset")).alias(name) for name in ("low", "high")
    ]
    unskewed_repeats = _transform_collections(
        join_lookup(chunks, skewed_anchors, "anchor", "left_anti"),
        window,
        collection_size,
    )
    return unskewed_repeats.unionByName(
        subchunk_repeats.select("whole.*", *shifted_bounds)
    )


def _split_by_anchor_offset(
    chunks: DataFrame, window: int, bucket_width: int
) -> DataFrame:
    """Split chunks into subchunks by bucketing their windows on anchor offset.

    A subchunk's anchor is all the text shared by the windows in its bucket. With a ``bucket_width`` of one that is
    the window itself, so repeated splitting always resolves the skew.
    """
    lead = col("lead")
    n_windows = length("content") - window + 1

    def floor_to_bucket(value: Column) -> Column:
        return value - value % bucket_width

    bucket_starts = explode(
        sequence(
            floor_to_bucket(lead - n_windows + 1),
            floor_to_bucket(lead),
            lit(bucket_width),
        )
    )
    min_lead = col("least")
    max_lead = least(col("least") + bucket_width - 1, lit(max_anchor_offset(window)))
    offset = greatest(lead - max_lead, lit(0))
    content = substring(
        "content",
        offset + 1,
        least(lead - min_lead + 1, n_windows) - offset + window - 1,
    )
    anchor_text = substring(
        "content", greatest(lead - min_lead, lit(0)) + 1, window - (max_lead - min_lead)
    )
    return chunks.withColumn("least", bucket_starts).select(
        struct(*_CHUNK_KEY).alias("whole"),
        offset.alias("offset"),
        xxhash64(min_lead, anchor_text).alias("anchor"),
        xxhash64(lead - offset, content).alias("digest"),
        (lead - offset).alias("lead"),
        "copies",
        content.alias("content"),
    )


def _transform_collections(
    chunks: DataFrame, window: int, collection_size: int
) -> DataFrame:
    spark = chunks.sparkSession
    folder = create_folder(spark, new_intermediate_path(spark))
    partitioned = chunks.withColumn(
        "collection", pmod("anchor", lit(chunks.count() // collection_size + 1))
    )
    schema = "anchor long, digest long, low long, high long"
    repeats = apply_per_block(
        [partitioned],
        ["collection"],
        lambda table: _find_repeats(table, window, folder),
        schema,
    )
    return materialize_and_cleanup(repeats.drop("collection"))


def _find_repeats(chunks: pa.Table, window: int, folder: str) -> dict:
    """Align a collection on its anchors and find its repeats, using temporary BWT and LCP files in ``folder``."""
    max_offset = max_anchor_offset(window)
    n_chunks = len(chunks)
    offsets = max_offset - chunks["lead"].to_numpy()
    contents = chunks["content"].to_pylist()
    gap = bytes([GAP])
    aligned = b"".join(
        (gap * offset + content).ljust(max_offset + window, gap)
        for offset, content in zip(offsets, contents)
    )
    columns = np.frombuffer(aligned, np.uint8).reshape(n_chunks, -1).T.copy()

    is_repeated = np.zeros((len(columns), n_chunks), bool)
    fs, base_path = resolve_filesystem(folder)
    paths = [
        f"{base_path}/{uuid.uuid4().hex}.{extension}" for extension in ("bwt", "lcp")
    ]
    with fs.open_output_stream(paths[0]) as bwt_stream, fs.open_output_stream(
        paths[1]
    ) as lcp_stream:
        write_transform(columns, bwt_stream, lcp_stream)
    with fs.open_input_stream(paths[0]) as bwt_stream, fs.open_input_stream(
        paths[1]
    ) as lcp_stream:
        for column, chunk_indices, lcp in read_suffixes(
            bwt_stream, lcp_stream, len(columns), n_chunks
        ):
            matches = np.flatnonzero(lcp >= window)
            is_repeated[
                column, chunk_indices[np.concatenate([matches - 1, matches])]
            ] = True
    for path in paths:
        fs.delete_file(path)

    # Chunks are deduplicated, so every window of a chunk with multiple copies is also a repeat.
    is_window = (columns[: max_offset + 1] != GAP) & (columns[window - 1 :] != GAP)
    is_repeated = is_repeated[: max_offset + 1] | is_window & (
        chunks["copies"].to_numpy() > 1
    )
    rows, bounds = np.nonzero(np.diff(is_repeated.T, prepend=False, append=False))
    rows, (lows, highs) = rows[::2], bounds.reshape(-1, 2).T
    ranges = {"low": lows - offsets[rows], "high": highs - offsets[rows]}
    return {name: chunks[name].take(rows) for name in _CHUNK_KEY} | ranges


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 1 << 22):
        texts = batch["text"].to_pylist()
        merged_spans = []
        cleaned_texts = []
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            bounds: list[int] = []
            for start, end in sorted(
                (span["start"], span["end"]) for span in spans or ()
            ):
                if bounds and start <= bounds[-1]:
                    bounds[-1] = max(bounds[-1], end)
                else:
                    bounds += [start, end]
            merged_spans.append(list(zip(bounds[::2], bounds[1::2])))
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                )
            )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names[:-2]},
                "n_bytes": list(map(len, texts)),
                "spans": pa.array(merged_spans, _SPANS),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
