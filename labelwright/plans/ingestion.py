"""Jobs that validate and ingest each scope's CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from labelwright.session import discarding_steps, new_scratch_path
from labelwright.sources import csv_files, tables
from labelwright.sources.csv_files import CsvFiles, both_kinds, store_delivery

Paths = Mapping[int, str] | str | None


def _read_csv_lines(
    spark: SparkSession, data_dir: str, table: str, paths: Paths
) -> DataFrame:
    return (
        csv_files.read_lines(spark, paths)
        if paths
        else tables.read_table(spark, data_dir, table)
    )


def _read_label_files(
    spark: SparkSession, data_dir: str, paths: Paths = None
) -> CsvFiles:
    return csv_files.label_files(
        _read_csv_lines(spark, data_dir, "label_csv_lines", paths)
    )


def _read_target_files(
    spark: SparkSession, data_dir: str, paths: Paths = None
) -> CsvFiles:
    return csv_files.target_files(
        _read_csv_lines(spark, data_dir, "target_csv_lines", paths)
    )


def ingest_label_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Paths = None,
) -> DataFrame:
    """Load the label files into a table, dropping repeated headers and quarantining malformed lines.

    Reads from ``paths`` if given (see ``read_lines``), otherwise from ``data_dir``.
    """
    with discarding_steps(spark):
        files = _read_label_files(spark, data_dir, paths)
        return store_delivery(
            files, files.records(), output_dir or new_scratch_path(spark, "labels")
        )


def ingest_target_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Paths = None,
) -> DataFrame:
    """Load the dictionary files into a table of distinct entries, with first-seen order and keys."""
    with discarding_steps(spark):
        files = _read_target_files(spark, data_dir, paths)
        return store_delivery(
            files,
            csv_files.as_dictionary(files),
            output_dir or new_scratch_path(spark, "dictionary"),
        )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status and line counts by type for each scope's label and dictionary files."""
    scopes = tables.scopes(spark, data_dir)
    return both_kinds(
        _read_label_files(spark, data_dir).report(scopes),
        _read_target_files(spark, data_dir).report(scopes),
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line rejected during ingestion, with the reason, so that the sender can fix it."""
    return both_kinds(
        _read_label_files(spark, data_dir).rejects(),
        _read_target_files(spark, data_dir).rejects(),
    )
