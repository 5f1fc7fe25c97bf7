"""Schemas and readers for the input tables, stored as Parquet at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from labelwright.operators.dictionary import deduplicate_targets
from labelwright.session import get_hadoop_fs_and_path

CSV_LINES_SCHEMA = "line_id long, scope_id long, line_text string"

SCHEMAS = {
    "mapping_scopes": "scope_id long, client string, category string",
    "input_labels": "row_id long, scope_id long, input_label string, prior_label string, manual_label string",
    "target_labels": "target_ord long, scope_id long, target_label string",
    "label_csv_lines": CSV_LINES_SCHEMA,
    "target_csv_lines": CSV_LINES_SCHEMA,
    "incoming_labels": (
        "arrival_id long, scope_id long, feed_name string, input_label string, sent_at timestamp, received_at timestamp"
    ),
    "label_reviews": (
        "review_id long, row_id long, scope_id long, input_label string, manual_label string, reviewed_at timestamp"
    ),
    "target_changes": "change_id long, scope_id long, target_label string, is_removal boolean, changed_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a file stream. The braces make the path a glob, so it may also point to a single file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client and category of each scope."""
    return read_table(spark, data_dir, "mapping_scopes")


def read_scopes_if_exists(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the scopes table, or return ``None`` if it does not exist."""
    fs, table_path = get_hadoop_fs_and_path(spark, f"{data_dir}/mapping_scopes.parquet")
    return scopes(spark, data_dir) if fs.exists(table_path) else None


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input labels with their prior and manual mappings."""
    return read_table(spark, data_dir, "input_labels")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw target dictionaries, including duplicates and nulls."""
    return read_table(spark, data_dir, "target_labels")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the target dictionaries and deduplicate their entries for matching."""
    return deduplicate_targets(targets(spark, data_dir))


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the incoming labels. Redelivered records are exact duplicates."""
    return (
        read_table(spark, data_dir, "incoming_labels")
        .drop("sent_at", "received_at")
        .distinct()
    )
