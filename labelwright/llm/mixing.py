"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
The mix is a sequence of slots. Slot i maps the i-th van der Corput point to a source using the sources' cumulative
shares, and the k-th slot assigned to a source gets its k-th block. Any contiguous range of the mix therefore
contains the sources in proportion, to within a few blocks, and the full mix meets each target word count exactly.

Offsets and ranks are running totals over range partitions, so no source has to fit in one task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_count,
    reverse,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from labelwright.llm.batches import text_or_empty
from labelwright.llm.frames import deduplicate_by_key
from labelwright.operators.scaling import join_lookup, materialize, running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
POINTS_PER_CELL = 4096

_DOCUMENT_KEY = ["id_hash", "content_hash"]


class MixPlan(NamedTuple):
    """A plan for mixing sources.

    ``documents`` holds each distinct row's ``size`` and number of ``rows``. ``sources`` holds each source's
    ``source_size`` and ``target``. ``schedule`` defines the mix: ordered by ``slot`` and then ``block_offset``,
    each row selects ``n_words`` words of ``doc_id`` starting at ``first_word``.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row.

        ``slots`` is the sorted list of schedule slots that contain part of the row.
        """
        slots = sort_array(collect_set("slot")).alias("slots")
        doc_usage = self.schedule.groupBy(*_DOCUMENT_KEY, "copy").agg(
            F.sum("n_words").alias("taken"), slots
        )
        rows = join_lookup(
            _restore_duplicate_rows(self.documents),
            doc_usage,
            [*_DOCUMENT_KEY, "copy"],
            "left",
        ).fillna(0, "taken")
        rows = join_lookup(
            rows,
            self.sources.select("source_key", "source_size", "target"),
            "source_key",
        )
        rows = rows.withColumn("slots", coalesce("slots", array()))
        return rows.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "slots"
        )

    def whole_documents(
        self, docs: DataFrame, position_col: str | None = None
    ) -> DataFrame:
        """Return the rows of the mix's input table ``docs`` with all their columns, once per occurrence in the mix.

        A document truncated by its source's target is included if at least half of it is used. If given,
        ``position_col`` is set to each occurrence's start offset in the schedule, so sorting by it gives the mix order.
        """
        start = F.min(col("slot") * self.block_words + col("block_offset")).alias(
            "start"
        )
        occurrences = self.schedule.groupBy(*_DOCUMENT_KEY, "copy", "epoch", "size")
        occurrences = occurrences.agg(F.sum("n_words").alias("taken"), start)
        occurrences = materialize(
            occurrences.filter("2 * taken >= size").select(*_DOCUMENT_KEY, "start")
        )
        rows = docs.select(*_document_key_columns(), struct("*").alias("row"))
        rows = join_lookup(
            deduplicate_by_key(rows, _DOCUMENT_KEY, self.documents.filter("rows > 1")),
            occurrences,
            _DOCUMENT_KEY,
        )
        row = (
            col("row").withField(position_col, col("start"))
            if position_col
            else col("row")
        )
        return rows.select(row.alias("row")).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select("source", col("source").isNull().alias("is_null")).distinct()
    ranked = running_totals(sources, [], ["is_null", "source"], rank=lit(1))
    weight = lit([float(weight) for weight in cycle])[
        pmod("rank", len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the word count of ``docs``, allocated to sources by ``weights`` (source, weight).

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed to the others by weight, up
    to their own caps. Null is treated as a regular source. Sources without a positive weight and null or blank
    texts contribute nothing. A long text spans several blocks. Rows with the same id, source and text are
    interchangeable duplicates that each count, and null ids are preserved. Empty input returns an empty mix.
    Other columns are ignored regardless of name. The result is deterministic for a given ``seed`` and input,
    regardless of row order or partitioning.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = docs.select(
        "doc_id", "source", _source_key(), *_document_key_columns(), size
    )
    documents = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    sources = _compute_source_targets(documents, weights, scale, max_epochs)
    quotas = sources.select(
        "source_key", F.round("target").cast("long").alias("quota"), "source_size"
    )
    quotas = quotas.filter("quota > 0")
    slots = schedule_slots(
        quotas.select("source_key", _ceil_div("quota", block_words).alias("blocks"))
    )
    segments = _build_shuffled_blocks(documents, quotas, block_words, seed)
    schedule = join_lookup(segments, slots, ["source_key", "block"]).drop(
        "source_key", "block"
    )
    return MixPlan(documents, sources, schedule, block_words)


def schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``source_key`` as many slots as it has ``blocks``; ``block`` is a ``slot``'s rank in its source.

    The first 2^k van der Corput points are the multiples of 2^-k in bit-reversed order. Each source is assigned a
    contiguous range of multiples, one per block. Slots whose points fall beyond the last range stay unused.
    """
    n_bits = max((sources.agg(F.sum("blocks")).first()[0] or 1) - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    ranges = running_totals(sources, [], ["source_key"], low=col("blocks"))
    ranges = ranges.withColumn("high", col("low") + col("blocks") - 1)
    # Bucket the unit interval into cells to turn the range join between points and sources into an equi-join.
    cells = explode(
        sequence(_div("low", POINTS_PER_CELL), _div("high", POINTS_PER_CELL))
    )
    assignments = join_lookup(
        points.withColumn("cell", _div("point", POINTS_PER_CELL)),
        ranges.withColumn("cell", cells),
        "cell",
    )
    assignments = assignments.filter(
        col("point").between(col("low"), col("high"))
    ).select("source_key", "slot")
    return running_totals(assignments, ["source_key"], ["slot"], block=lit(1))


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling, redistributing the excess from capped sources by weight."""
    sizes = documents.groupBy("source_key", "source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_lookup(sizes, weights, "source_key", "left").fillna(0.0, "weight")
    )
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= limit)
        remaining_words = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-14):
            return sources.withColumn("target", least(col("weight") * level, limit))
        level = next_level


def _build_shuffled_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them into blocks up to its quota, with one row per document segment."""
    epochs = explode(sequence(lit(0), _ceil_div("quota", "source_size") - 1))
    stream = join_lookup(
        _restore_duplicate_rows(documents.filter("size > 0")), quotas, "source_key"
    ).withColumn("epoch", epochs)
    stream = stream.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "copy", *_DOCUMENT_KEY)
    )
    spans = running_totals(
        stream,
        ["source_key"],
        ["epoch", "draw", *_DOCUMENT_KEY, "copy"],
        start=col("size"),
    )
    spans = spans.filter("start < quota").withColumn(
        "end", least(col("start") + col("size"), "quota")
    )
    blocks = explode(
        sequence(_div("start", block_words), _ceil_div("end", block_words) - 1)
    )
    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_end = least("end", block_start + block_words)
    return spans.withColumn("block", blocks).select(
        *(
            "source_key",
            "block",
            "source",
            "doc_id",
            *_DOCUMENT_KEY,
            "copy",
            "size",
            "epoch",
        ),
        (segment_start - block_start).alias("block_offset"),
        (segment_start - col("start")).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


def _restore_duplicate_rows(documents: DataFrame) -> DataFrame:
    return _replicate_rows(documents, "rows").drop("rows")


def _replicate_rows(df: DataFrame, count: str, chunk_size: int = 1 << 16) -> DataFrame:
    """Repeat each row ``count`` times, indexed by ``copy``. Exploding in two steps bounds the array size."""
    chunks = df.withColumn(
        "_base", explode(sequence(lit(0), col(count) - 1, lit(chunk_size)))
    )
    last_index = least(col("_base") + chunk_size, col(count)) - 1
    return chunks.withColumn("copy", explode(sequence("_base", last_index))).drop(
        "_base"
    )


def _document_key_columns() -> list[Column]:
    return [
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty(), _source_key()).alias("content_hash"),
    ]


def _source_key() -> Column:
    """Return the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "source_key"
    )


def _div(dividend: str, divisor: int | str) -> Column:
    return expr(f"`{dividend}` div {divisor}")


def _ceil_div(dividend: str, divisor: int | str) -> Column:
    return expr(f"(`{dividend}` + {divisor} - 1) div {divisor}")
