"""Jobs for near-duplicate keys, which differ by at most one edit per five characters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labelwright.operators import families, neighbours
from labelwright.operators.dictionary import find_confusable_entries
from labelwright.operators.labels import normalize_labels
from labelwright.sources import tables


def confusable_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of dictionary entries with identical or near-duplicate keys, which make matching ambiguous."""
    return find_confusable_entries(tables.dictionary(spark, data_dir))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each scope's keys into clusters of spelling variants so they can be manually mapped in bulk."""
    return families.cluster_spelling_variants(tables.labels(spark, data_dir))


def propagate_manual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate manual mappings to unmapped and incoming keys transitively through near-duplicate keys."""
    incoming_labels = tables.read_table(spark, data_dir, "incoming_labels")
    return families.propagate_labels(tables.labels(spark, data_dir), incoming_labels)


def approx_match_all_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming keys against the dictionaries of all scopes, with a minimum similarity score of 0.8."""
    keys = (
        normalize_labels(tables.read_table(spark, data_dir, "incoming_labels"))
        .select("input_key")
        .distinct()
    )
    return neighbours.match_any_dictionary(
        keys.filter(col("input_key") != ""), tables.dictionary(spark, data_dir)
    )
