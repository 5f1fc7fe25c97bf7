"""Blocking signatures that let an equi-join find all near-duplicate keys with few false positives.

A key that allows ``k`` edits is treated as circular and split into ``k + 1`` segments, each followed by a
one-character gap. No edit, including a transposition, can affect two segments, so a near-duplicate contains some
segment intact and close to its original position (Li et al., "Pass-Join", VLDB 2011). Moreover, starting from one of
the intact segments, two segments have at most one edit, three have at most two, and so on around the ring
(Qin and Xiao, "Pigeonring", VLDB 2019).

A single segment is the cheapest signature, but a common word puts a constant fraction of all keys in one block. When
a segment's candidate pairs would cost more to compare than to prune, its keys are indexed by *chains* of several
segments instead. A chain spanning ``depth`` additional segments deletes that many characters in every possible way,
so two keys with that many edits there still share a signature. Each hot segment uses the depth with the fewest pairs.

A key has about sixty such signatures. Scopes with few keys of any one length are blocked by length band instead.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    col,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    left,
    lit,
    log,
    overlay,
    sequence,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from labelwright.functions import text
from labelwright.functions.near_entries import CHARACTERS_PER_EDIT
from labelwright.operators.scaling import (
    group_sizes,
    join_lookup,
    materialize,
    materialize_with_metric,
)

# Longer keys have too many possible segment positions to enumerate, so they are indexed by
# length band and position band instead. Their segments have one of two sizes.
MAX_POSITIONAL_KEY_LENGTH = 40
LONG_KEY_SEGMENT_SIZES = (3, 4)
AT_START = -1

# Up to this many keys of similar length, direct comparison is faster than shuffling their segments.
KEYS_PER_PLAIN_BAND = 1024

# Maximum signatures per segment at each depth, and the number of characters spanned by the deepest chain.
SIGNATURE_COUNTS_BY_DEPTH = (1, 5, 35, 285)
SUBSEQUENCE_LENGTH = CHARACTERS_PER_EDIT * len(SIGNATURE_COUNTS_BY_DEPTH) - 1


class BlockingPlan(NamedTuple):
    """The index (``filed``) and probe (``sought``) sides of a ``signature`` join, and the ``sizes`` of its groups."""

    filed: DataFrame
    sought: DataFrame
    sizes: DataFrame


def div(numerator: Column, denominator: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", numerator, lit(denominator)).cast("int")


def allowed_edits(length: Column) -> Column:
    return div(length, CHARACTERS_PER_EDIT)


def length_class(length: Column) -> Column:
    """Map lengths to consecutive class numbers: one per length for short keys, one per length band for long keys."""
    band_offset = _length_band(length) - _length_band(lit(MAX_POSITIONAL_KEY_LENGTH))
    return (
        when(length <= MAX_POSITIONAL_KEY_LENGTH, length)
        .otherwise(MAX_POSITIONAL_KEY_LENGTH + band_offset)
        .cast("int")
    )


def explode_length_classes(length: Column) -> Column:
    """Explode to one row per ``length_class`` that could contain a near-duplicate key."""
    min_length = length - allowed_edits(length)
    max_length = length + div(length, CHARACTERS_PER_EDIT - 1)
    return _explode_range(length_class(min_length), length_class(max_length))


def plan_scope_blocking(
    keys: DataFrame, keys_per_band: int = KEYS_PER_PLAIN_BAND
) -> BlockingPlan:
    """Plan each scope's self-join with ``plan_blocking``, or by length alone if no band exceeds ``keys_per_band``."""
    length = col("length")
    scope_cols = ["scope_id"]
    join_keys = ["scope_id", "signature"]
    band = _length_band(length)
    last_band = _length_band(length + div(length, CHARACTERS_PER_EDIT - 1))
    oversized_bands = (
        keys.groupBy(*scope_cols, band).count().filter(col("count") > keys_per_band)
    )
    large_scopes = materialize(oversized_bands.select(*scope_cols).distinct())

    small_scope_keys = join_lookup(keys, large_scopes, scope_cols, "left_anti")
    index_df = small_scope_keys.filter(length >= CHARACTERS_PER_EDIT).withColumn(
        "signature", band
    )
    probe_df = small_scope_keys.withColumn("signature", _explode_range(band, last_band))
    length_plan = BlockingPlan(
        index_df,
        probe_df,
        materialize(group_sizes(index_df, probe_df, join_keys).filter("rights > 1")),
    )
    if large_scopes.isEmpty():
        return length_plan
    large_scope_keys = join_lookup(keys, large_scopes, scope_cols, "left_semi")
    return BlockingPlan(
        *map(
            DataFrame.unionByName,
            length_plan,
            plan_blocking(large_scope_keys, large_scope_keys, scope_cols),
        )
    )


def plan_blocking(
    longer: DataFrame, shorter: DataFrame, group_cols: Sequence[str]
) -> BlockingPlan:
    """Plan a join that pairs each key in ``longer`` with all near-duplicates in ``shorter`` of at most its length.

    Both tables must hold distinct rows of ``group_cols``, ``key`` and ``length``, plus the same extra columns.
    """
    join_keys = [*group_cols, "signature"]
    columns = [*longer.columns, "signature"]
    index_df = _build_index_signatures(longer)
    probe_df = _build_probe_signatures(shorter)
    sizes = group_sizes(index_df, probe_df, join_keys).filter(
        col("rights") > int(longer is shorter)
    )
    counts = {
        "members": col("lefts") + col("rights"),
        "pairs": col("lefts") * col("rights"),
        "depth": lit(0),
    }
    # Chaining only helps if the hot segments' pair count exceeds the total member count of all segments.
    excess = F.sum(
        when(_is_worth_trying(1), col("pairs")).otherwise(0) - col("members")
    )
    segment_stats, excess_pairs = materialize_with_metric(
        sizes.withColumns(counts), excess
    )
    if excess_pairs <= 0:
        return BlockingPlan(
            index_df[columns], probe_df[columns], segment_stats[sizes.columns]
        )

    sides = index_df.withColumn("is_filed", lit(True)).unionByName(
        probe_df.withColumn("is_filed", lit(False)), True
    )
    hot_segments = segment_stats.filter(_is_worth_trying(1)).select(*join_keys, *counts)
    members = materialize(join_lookup(sides, hot_segments, join_keys, "left_semi"))
    hot_segments, sizes_by_depth = _choose_depths(members, hot_segments, join_keys)

    chained = hot_segments.filter("depth > 0")
    plans = [
        BlockingPlan(
            index_df[columns],
            probe_df[columns],
            segment_stats.join(chained, join_keys, "left_anti")[sizes.columns],
        )
    ]
    for depth, chain_sizes in sizes_by_depth.items():
        selected = chained.filter(col("depth") == depth).select(*join_keys, "kept")
        chains = _generate_subsequences(
            join_lookup(members, selected, join_keys), depth
        ).withColumn("signature", col("chain"))
        chain_sizes = join_lookup(
            chain_sizes, selected, join_keys, "left_semi"
        ).withColumn("signature", col("chain"))
        index_df, probe_df = (
            chains.filter(col("is_filed") == is_index)[columns]
            for is_index in (True, False)
        )
        plans.append(BlockingPlan(index_df, probe_df, chain_sizes[sizes.columns]))
    return BlockingPlan(*(reduce(DataFrame.union, tables) for tables in zip(*plans)))


def _is_worth_trying(depth: int) -> Column:
    """Check whether a segment's pairs outnumber its signatures at ``depth``, tolerating one depth with no gain."""
    return (col("pairs") > SIGNATURE_COUNTS_BY_DEPTH[depth] * col("members")) & (
        col("depth") >= depth - 2
    )


def _choose_depths(
    members: DataFrame, crowds: DataFrame, piece: list[str]
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Return the hot segments (``crowds``) with their chosen ``depth``, and the chain group sizes per depth tried.

    A depth is accepted if it at least halves the pair count. Near-duplicates share all chains, so they stay at depth 0.
    """
    length = col("length")
    first_segment = col("piece")
    chain_ends = [
        _segment_start(length, first_segment + depth + 1) - 1 - depth
        for depth in range(len(SIGNATURE_COUNTS_BY_DEPTH))
    ]
    prefix_lengths = array(
        *(F.min(end - _segment_start(length, first_segment)) for end in chain_ends)
    ).alias("kept")
    crowds = materialize(
        crowds.join(
            members.filter("is_filed").groupBy(*piece).agg(prefix_lengths), piece
        )
    )
    sizes_by_depth = {}
    side_counts = (
        count_if("is_filed").alias("lefts"),
        count_if(~col("is_filed")).alias("rights"),
    )
    for depth in range(1, len(SIGNATURE_COUNTS_BY_DEPTH)):
        chains = _generate_subsequences(
            join_lookup(members, crowds.filter(_is_worth_trying(depth)), piece), depth
        )
        chain_sizes = (
            chains.groupBy(*piece, "chain")
            .agg(*side_counts)
            .filter(least("lefts", "rights") > 0)
        )
        sizes_by_depth[depth] = materialize(chain_sizes)
        totals = (
            sizes_by_depth[depth]
            .groupBy(*piece)
            .agg(F.sum(col("lefts") * col("rights")).alias("fewer"))
        )
        pair_count = zeroifnull("fewer")
        is_better = _is_worth_trying(depth) & (2 * pair_count <= col("pairs"))
        updates = {
            name: when(is_better, value).otherwise(col(name))
            for name, value in (("pairs", pair_count), ("depth", depth))
        }
        should_continue = (
            _is_worth_trying(depth + 1)
            if depth + 1 < len(SIGNATURE_COUNTS_BY_DEPTH)
            else lit(False)
        )
        crowds = crowds.join(totals, piece, "left").withColumns(updates).drop("fewer")
        crowds, num_remaining = materialize_with_metric(
            crowds, count_if(should_continue)
        )
        if not num_remaining:
            break
    return crowds, sizes_by_depth


def _generate_subsequences(members: DataFrame, depth: int) -> DataFrame:
    """Emit one row per ``chain``, hashing the first ``kept[depth]`` characters of ``onward`` after ``depth`` deletions.

    The first ``kept[n]`` characters that two keys have in common are interrupted by at most n edits.
    """
    prefix_lengths = col("kept")
    members = members.withColumn("gap", lit(0))
    for edit in range(depth):
        members = members.withColumn(
            "gap",
            _explode_range(
                greatest("gap", prefix_lengths[edit]), prefix_lengths[depth]
            ),
        )
        members = members.withColumn(
            "onward", overlay("onward", lit(""), col("gap") + 1, 1)
        )
    return members.withColumn(
        "chain", xxhash64("signature", left("onward", prefix_lengths[depth]))
    )


def _explode_range(start: Column | int, end: Column) -> Column:
    """Explode to one row per integer from ``start`` to ``end`` inclusive, or no rows if the range is empty."""
    return explode(when(end >= start, sequence(lit(start), end)))


def _circular_key() -> Column:
    """Append a sentinel and wrap around to the start of the key, so that a chain can begin at any position."""
    terminated_key = concat("key", lit("$"))
    return call_function(
        "rpad", terminated_key, col("length") + SUBSEQUENCE_LENGTH - 1, terminated_key
    )


def _segment_start(length: Column, piece: Column) -> Column:
    return div((length.cast("long") + 1) * piece, allowed_edits(length) + 1)


def _segment_size(length: Column, piece: Column) -> Column:
    return _segment_start(length, piece + 1) - _segment_start(length, piece) - 1


def _positional_signature(length: Column, piece: Column, shift: Column | int) -> Column:
    start = _segment_start(length, piece) + shift
    return xxhash64(
        length, piece, substr("key", start + 1, _segment_size(length, piece))
    )


def _banded_signature(band: Column, position: Column, size: Column) -> Column:
    return xxhash64(band, position.cast("string"), left("onward", size))


def _length_band(length: Column) -> Column:
    return floor(log(1.25, length))


def _position_band_width(band: Column) -> Column:
    """Return the position band width for a length band. It exceeds the edits allowed for any key in that band."""
    return floor(F.pow(1.25, band + 1) / CHARACTERS_PER_EDIT) + 1


def _build_index_signatures(keys: DataFrame) -> DataFrame:
    """Emit one ``signature`` per key and segment (``piece``), with the text starting at that segment in ``onward``."""
    length, segment = col("length"), col("piece")
    band = _length_band(length)
    start = _segment_start(length, segment)
    position = when(segment == 0, AT_START).otherwise(
        div(start, _position_band_width(band))
    )
    banded = _banded_signature(band, position, _segment_size(length, segment))
    return (
        keys.filter(length >= CHARACTERS_PER_EDIT)
        .withColumn("piece", _explode_range(0, allowed_edits(length)))
        .withColumn("onward", substring(_circular_key(), start + 1, SUBSEQUENCE_LENGTH))
        .withColumn(
            "signature",
            when(length > MAX_POSITIONAL_KEY_LENGTH, banded).otherwise(
                _positional_signature(length, segment, 0)
            ),
        )
    )


def _build_probe_signatures(keys: DataFrame) -> DataFrame:
    """For each key, emit every ``signature`` that could index a near-duplicate of equal or greater length."""
    length = col("length")
    target_length = col("longer")
    segment = col("piece")
    shift = col("shift")
    max_length = length + div(length, CHARACTERS_PER_EDIT - 1)
    edits = allowed_edits(target_length)
    length_diff = target_length - length
    start = _segment_start(target_length, segment)
    # A shift must be introduced before the segment and undone by at most ``edits - segment`` edits after it.
    min_shift = greatest(
        -start, -div(edits + length_diff, 2), segment - edits - length_diff
    )
    max_shift = least(
        segment * edits, div(edits - length_diff, 2), edits - segment - length_diff
    )
    positional_probes = (
        keys.withColumn(
            "longer",
            _explode_range(length, least(max_length, lit(MAX_POSITIONAL_KEY_LENGTH))),
        )
        .withColumn("piece", _explode_range(0, edits))
        .withColumn("shift", _explode_range(min_shift, max_shift))
        .withColumn(
            "onward", substring(_circular_key(), start + shift + 1, SUBSEQUENCE_LENGTH)
        )
        .select(
            *keys.columns,
            "onward",
            _positional_signature(target_length, segment, shift).alias("signature")
        )
    )
    band = col("band")
    width = _position_band_width(band)
    band_max_length = least(max_length, ceil(F.pow(1.25, band + 1)))
    # A deletion shifts a segment forward at a cost of one edit. Any other shift costs two: one before it and one after.
    max_forward = div(allowed_edits(band_max_length) + band_max_length - length, 2)
    max_backward = div(allowed_edits(length), 2)

    def tag_with_positions(ngram: Column, start: Column) -> Column:
        first_position = when(start == 0, AT_START).otherwise(
            div(start - col("back"), col("width"))
        )
        positions = sequence(first_position, div(start + col("forward"), col("width")))
        return transform(
            positions, lambda position: concat(ngram, position.cast("string"))
        )

    tagged_ngram = explode(
        array_distinct(
            flatten(
                transform(
                    text.ngrams(_circular_key(), SUBSEQUENCE_LENGTH), tag_with_positions
                )
            )
        )
    )
    signature = _banded_signature(
        band, substr("place", lit(SUBSEQUENCE_LENGTH + 1)), col("size")
    )
    banded_probes = (
        keys.filter(max_length > MAX_POSITIONAL_KEY_LENGTH)
        .withColumn(
            "band", _explode_range(_length_band(length), _length_band(max_length))
        )
        .withColumns({"width": width, "forward": max_forward, "back": max_backward})
        .withColumn("place", tagged_ngram)
        .withColumn("size", explode(lit(list(LONG_KEY_SEGMENT_SIZES))))
        .withColumn("onward", left("place", lit(SUBSEQUENCE_LENGTH)))
        .select(*keys.columns, "onward", signature.alias("signature"))
    )
    return positional_probes.unionByName(banded_probes)
