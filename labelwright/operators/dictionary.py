"""Dictionaries of canonical labels. ``target_ord`` is the dictionary order, used to break all ties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from labelwright.operators.labels import normalize_labels
from labelwright.operators.neighbours import find_near_duplicate_keys
from labelwright.operators.scaling import join_lookup, tile

LABELS_PER_TILE = 2048


def deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Return each scope's distinct non-null labels with their lowest ``target_ord``, ``listed_times`` and key."""
    entries = (
        targets.filter(col("target_label").isNotNull())
        .groupBy("scope_id", "target_label")
        .agg(F.min("target_ord").alias("target_ord"), count("*").alias("listed_times"))
    )
    return normalize_labels(entries, "target_label", "target_key")


def count_key_collisions(dictionary: DataFrame) -> DataFrame:
    """Add ``labels_with_key``, the number of entries in the scope that share this entry's key."""
    key_counts = dictionary.groupBy("scope_id", "target_key").agg(
        count("*").alias("labels_with_key")
    )
    return join_lookup(dictionary, key_counts, ["scope_id", "target_key"])


def restore_target_labels(nominations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Expand each nomination to one row per dictionary entry that matches its ``mapped_key``."""
    entries = dictionary.select(
        "scope_id",
        col("target_key").alias("mapped_key"),
        col("target_label").alias("mapped_label"),
        "target_ord",
    )
    return join_lookup(
        nominations.drop("mapped_label", "target_ord"),
        entries,
        ["scope_id", "mapped_key"],
    )


def find_confusable_entries(dictionary: DataFrame) -> DataFrame:
    """Return pairs of entries with equal or near-duplicate keys, with the earlier entry first."""
    keys = dictionary.select("scope_id", col("target_key").alias("key")).distinct()
    self_pairs = keys.withColumns(
        {"other_key": col("key"), "edit_distance": lit(0).cast("long")}
    )
    entry = struct("target_ord", "target_label")
    entries = dictionary.select(
        "scope_id", col("target_key").alias("key"), entry.alias("entry")
    )
    pairs = join_lookup(
        find_near_duplicate_keys(keys).unionByName(self_pairs),
        entries,
        ["scope_id", "key"],
    )
    other_entries = entries.withColumnsRenamed({"key": "other_key", "entry": "other"})
    tiles = tile(
        pairs,
        other_entries,
        ["scope_id", "other_key"],
        LABELS_PER_TILE,
        LABELS_PER_TILE,
    )
    return (
        tiles.join()
        .filter((col("edit_distance") > 0) | (col("entry") < col("other")))
        .select(
            "scope_id",
            least("entry", "other")["target_label"].alias("first_label"),
            greatest("entry", "other")["target_label"].alias("second_label"),
            "edit_distance",
        )
    )
