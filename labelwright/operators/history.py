"""Point-in-time mapping of rows against their scope's dictionary.

Changes split a scope's history into *epochs*, and each entry is valid over ranges of epochs. Snapshotting the
dictionary for every epoch would be quadratic, so each range is decomposed into a few aligned spans of 1, 2, 4, ...
epochs, as in a segment tree. Every span is matched as a separate scope, and a row takes the best of the
top matches from the spans that contain its epoch. An entry that never changes is in a single span.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    lit,
    shiftright,
    unix_micros,
    when,
    zeroifnull,
)

from labelwright.operators.dictionary import deduplicate_targets
from labelwright.operators.edits import ENTRY
from labelwright.operators.labels import KEY_COLS, normalize_labels
from labelwright.operators.matching import (
    select_by_vote,
    nominate,
    select_top_candidates,
)
from labelwright.operators.scaling import (
    join_lookup,
    materialize,
    rank_within,
    running_totals,
)

MIN_TIMESTAMP = -(2**63)


def map_as_of(
    rows: DataFrame, targets: DataFrame, changes: DataFrame, timestamp_col: str
) -> DataFrame:
    """Map rows like ``map_by_vote``, using the dictionary as of each row's ``timestamp_col`` (inclusive).

    Also adds that dictionary version's ``target_count``, and whether the label is ``still_listed`` after all changes.
    """
    intervals = _build_validity_intervals(targets, changes)
    starts = intervals.select(
        "scope_id", col("since").alias("_moment"), lit(1).alias("_growth")
    )
    ends = intervals.select("scope_id", "until", lit(-1)).dropna()
    size_deltas = (
        starts.union(ends)
        .groupBy("scope_id", "_moment")
        .agg(F.sum("_growth").alias("_growth"))
    )
    events = (
        normalize_labels(rows)
        .withColumn("_moment", unix_micros(timestamp_col))
        .unionByName(size_deltas, True)
    )
    is_input_row = col("_growth").isNull()
    is_change = col("_growth").isNotNull() & (col("_moment") > MIN_TIMESTAMP)
    increments = {
        "_epoch": is_change.cast("long"),
        "target_count": zeroifnull("_growth"),
    }
    events = materialize(
        running_totals(
            events,
            ["scope_id"],
            ["_moment", is_input_row, F.hash(*rows.columns)],
            **increments
        )
    )

    epoch_bits = (events.agg(F.max("_epoch") + 1).first()[0] or 0).bit_length()
    epoch_starts = events.filter(~is_input_row).select(
        "scope_id", "_moment", col("_epoch") + is_change.cast("long")
    )
    ranges = join_lookup(
        intervals, epoch_starts.toDF("scope_id", "since", "low"), ["scope_id", "since"]
    )
    ranges = join_lookup(
        ranges,
        epoch_starts.toDF("scope_id", "until", "high"),
        ["scope_id", "until"],
        "left",
    )
    rows_with_epoch = events.filter(is_input_row).withColumn(
        "_dictionary", _epoch_span_id(0, col("_epoch"))
    )
    matches = _vote_per_epoch(
        rows_with_epoch.select(*KEY_COLS, "_epoch", "_dictionary").distinct(),
        ranges.fillna({"high": 1 << epoch_bits}),
        epoch_bits,
    )

    current_entries = intervals.filter("until IS NULL").select(
        "scope_id", col("target_label").alias("mapped_label"), "since"
    )
    mapped = join_lookup(
        rows_with_epoch,
        matches.withColumnRenamed("scope_id", "_dictionary"),
        ["_dictionary", "input_key"],
        "left",
    )
    mapped = join_lookup(
        mapped.fillna({"votes": 0}),
        current_entries,
        ["scope_id", "mapped_label"],
        "left",
    )
    still_listed = when(
        col("mapped_label").isNotNull(), col("since").isNotNull()
    ).alias("still_listed")
    return mapped.select(
        *rows.columns, "target_count", "mapped_label", "votes", still_listed
    )


def _build_validity_intervals(targets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each label's validity intervals, from ``since`` to ``until`` (null if open), with their ``target_ord``."""
    initial_entries = deduplicate_targets(targets).select(
        *ENTRY, col("target_ord").alias("first_ord")
    )
    edits = changes.dropna(subset="target_label").withColumn(
        "since", unix_micros("changed_at")
    )
    edits = edits.select(*ENTRY, "since", "change_id", "is_removal").distinct()
    edits = edits.union(
        initial_entries.select(*ENTRY, lit(MIN_TIMESTAMP), lit(0), lit(False))
    )
    edits = rank_within(edits, ENTRY, ["since", "change_id"], "turn")
    next_edits = edits.select(
        *ENTRY, (col("turn") - 1).alias("turn"), col("since").alias("until")
    )
    periods = edits.filter("NOT is_removal").join(next_edits, [*ENTRY, "turn"], "left")
    periods = materialize(join_lookup(periods, initial_entries, ENTRY, "left"))
    ranked = rank_within(
        periods, ["scope_id"], [asc_nulls_last("first_ord"), "change_id"], "target_ord"
    )
    intervals = ranked.select(*ENTRY, "since", "until", "target_ord")
    return materialize(normalize_labels(intervals, "target_label", "target_key"))


def _epoch_span_id(level: int, span_index: Column) -> Column:
    """Return the ID of a scope's span of ``2 ** level`` epochs."""
    return concat_ws("/", "scope_id", lit(level), span_index)


def _vote_per_epoch(keys: DataFrame, ranges: DataFrame, epoch_bits: int) -> DataFrame:
    """Select an entry by vote for each key and epoch, among those whose range ``[low, high)`` contains the epoch."""
    entry_spans, query_spans = [], []
    for level in range(epoch_bits + 1):
        low = shiftright(col("low") + (1 << level) - 1, level)
        high = shiftright("high", level)
        entry_spans += [when((low < high) & (low % 2 == 1), _epoch_span_id(level, low))]
        entry_spans += [
            when((low < high) & (high % 2 == 1), _epoch_span_id(level, high - 1))
        ]
        query_spans += [_epoch_span_id(level, shiftright("_epoch", level))]
    entries = materialize(
        ranges.withColumn("scope_id", explode(array_compact(array(*entry_spans))))
    )
    queries = keys.select(
        "_dictionary", "input_key", explode(array(*query_spans)).alias("scope_id")
    )
    queries = materialize(
        join_lookup(
            queries, entries.select("scope_id").distinct(), "scope_id", "left_semi"
        )
    )
    span_matches = join_lookup(
        queries, nominate(queries.select(*KEY_COLS).distinct(), entries), KEY_COLS
    )
    return select_by_vote(
        select_top_candidates(span_matches.withColumn("scope_id", col("_dictionary")))
    )
