"""Read CSV files with line breaks in quoted fields, in parallel across input splits.

Spark's ``multiLine`` mode reads each file in one task, because a task that starts mid-file cannot know whether
it is inside quotes. However, there are only two quote states at a line feed (outside and inside), and a line can only
preserve the state, toggle it, or reset it to a fixed value. These transitions compose, which allows a prefix scan:

1. Each split computes the quote state before each line, and counts its records, for both possible initial states.
2. A scan over a file's one-row split summaries gives each split its actual initial state and line and record offsets.
3. Only lines that belong to multiline records are shuffled for reassembly.

Split size is controlled by ``spark.sql.files.maxPartitionBytes`` and does not affect the result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    last,
    left,
    length,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from labelwright.operators.scaling import join_lookup, materialize
from labelwright.session import discarding_steps
from labelwright.sources.csv_files import LABEL_HEADER, CsvFiles, scan_lines
from labelwright.sources.stored import StoredTable

MAX_RECORD_BYTES = 64 << 20

# Matches a line that starts a record and ends inside quotes: any complete fields, then an unclosed quoted field.
# Text after a closing quote is treated as part of the field, so a malformed record still ends at the end of its line.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'

SPLIT_KEY_COLUMNS = ["scope_id", "split"]
RECORD_KEY_COLUMNS = ["scope_id", "record_number"]


def read_records(
    spark: SparkSession,
    paths: Mapping[int, str] | str,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read records from one file per scope (see ``scan_lines``), stripping each record's trailing LF or CRLF.

    Returns ``line_id`` (the record's first line), ``scope_id``, ``record_number``, ``line_text`` and ``is_whole``.
    Line and record numbers are 1-based. An unmatched quote can turn the rest of a file into a single record, so
    records over ``max_record_bytes`` are not reassembled. Their lines are returned separately with ``is_whole`` false.
    """
    lines = _number_lines(scan_lines(spark, paths, "\n"))
    is_single_line = col("opens_record") & col("ends_record")
    columns = ["line_id", *RECORD_KEY_COLUMNS, "line_text"]
    fragments = materialize(lines.filter(~is_single_line).select(*columns))
    within_limit = F.sum(octet_length("line_text") + 1) <= max_record_bytes
    fragments = join_lookup(
        fragments,
        fragments.groupBy(*RECORD_KEY_COLUMNS).agg(within_limit.alias("is_whole")),
        RECORD_KEY_COLUMNS,
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    assembled = fragments.filter("is_whole").groupBy(*RECORD_KEY_COLUMNS)
    assembled = assembled.agg(
        F.min("line_id").alias("line_id"),
        array_join(sorted_lines, "\n").alias("line_text"),
    )
    complete_records = (
        lines.filter(is_single_line)
        .select(*columns)
        .unionByName(assembled)
        .withColumn("is_whole", lit(True))
    )
    return materialize(complete_records.unionByName(fragments.filter("NOT is_whole")))


def ingest_records(
    spark: SparkSession,
    paths: Mapping[int, str] | str,
    output_dir: str,
    header: Mapping[str, str] = LABEL_HEADER,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load the files into the ``rows`` table under ``output_dir`` and return it.

    Each row has ``scope_id``, ``record_number``, ``start_line`` and the columns in ``header``. Headers are validated
    and repeated headers are dropped, as in ``CsvFiles``. Rejected records go to the ``rejects`` table with their
    ``text`` and a ``reason``: 'bad_header', 'broken_quoting', 'field_count' or 'too_long'.
    """
    with discarding_steps(spark):
        records = read_records(spark, paths, max_record_bytes)
        csv_files = CsvFiles.from_lines(
            records.filter("is_whole").drop("is_whole"), header
        )
        oversized = (
            records.filter("NOT is_whole")
            .drop("is_whole")
            .withColumn("reason", lit("too_long"))
        )
        position_cols = [*RECORD_KEY_COLUMNS, col("line_id").alias("start_line")]
        rejects = (
            csv_files.rejects()
            .unionByName(oversized)
            .select(*position_cols, col("line_text").alias("text"), "reason")
        )
        StoredTable(spark, f"{output_dir}/rejects").replace(rejects)
        return (
            StoredTable(spark, f"{output_dir}/rows")
            .replace(csv_files.records().select(*position_cols, *header.values()))
            .read()
        )


def _with_preceding_quote_states(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add a ``before`` column that composes the quote state transitions of all preceding rows.

    Each row's ``after`` pair says whether it ends inside quotes when starting outside and inside, respectively.
    ``before`` is the same pair for all preceding rows combined: the state after the last reset (or the initial
    state if there was none), inverted once for each toggle since.
    """
    from_outside = col("after")[0]
    from_inside = col("after")[1]
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = transitions.withColumn(
        "swapped", count_if(from_outside & ~from_inside).over(preceding_rows) % 2 == 1
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside != col("swapped")), True
    ).over(preceding_rows)
    states_before = array(
        *(
            coalesce(last_reset, lit(initial)) != col("swapped")
            for initial in (False, True)
        )
    )
    return transitions.withColumn("before", states_before).drop("swapped")


def _apply_quote_transition(pair_col: str, in_quotes: Column) -> Column:
    return col(pair_col)[in_quotes.cast("int")]


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``line_id`` and ``record_number``, and flag the first and last line of each record."""
    line = col("line_text")
    split_window = Window.partitionBy(*SPLIT_KEY_COLUMNS).orderBy("place")
    transition = array(
        line.rlike(ENDS_IN_QUOTES_PATTERN),
        concat(lit('"'), line).rlike(ENDS_IN_QUOTES_PATTERN),
    )
    lines = lines.withColumn(
        "after", when(line.contains('"'), transition).otherwise(lit([False, True]))
    )
    states = [col("before")[initial] for initial in (0, 1)]
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    scan_cols = {
        "after": array(*(_apply_quote_transition("after", state) for state in states)),
        "records": array(*(count_if(~state).over(running_window) for state in states)),
        "lines": count("*").over(running_window),
    }
    lines = materialize(
        _with_preceding_quote_states(lines, split_window)
        .withColumns(scan_cols)
        .drop("place")
    )

    file_window = Window.partitionBy("scope_id").orderBy("split")
    splits = lines.groupBy(*SPLIT_KEY_COLUMNS).agg(
        *(max_by(name, "lines").alias(name) for name in scan_cols)
    )
    splits = _with_preceding_quote_states(splits, file_window).withColumn(
        "starts_inside", col("before")[0]
    )
    initial_state = col("starts_inside")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        *SPLIT_KEY_COLUMNS,
        initial_state,
        zeroifnull(F.sum("lines").over(preceding_splits)).alias("earlier_lines"),
        zeroifnull(
            F.sum(_apply_quote_transition("records", initial_state)).over(
                preceding_splits
            )
        ).alias("earlier_records"),
    )
    ends_record = ~_apply_quote_transition("after", initial_state)
    return join_lookup(lines, materialize(offsets), SPLIT_KEY_COLUMNS).select(
        "scope_id",
        (col("earlier_lines") + col("lines")).alias("line_id"),
        (
            col("earlier_records") + _apply_quote_transition("records", initial_state)
        ).alias("record_number"),
        when(ends_record & line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
        (~_apply_quote_transition("before", initial_state)).alias("opens_record"),
        ends_record.alias("ends_record"),
    )
