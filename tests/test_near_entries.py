"""Tests that matching across all dictionaries is exact and shuffles keys rather than their signatures."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, concat, left, lit, sha2

from labelwright.functions import near_entries
from labelwright.operators import neighbours
from labelwright.operators.scaling import materialize
from tests.support import (
    make_dictionary_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)

NEAREST_ENTRIES_SQL = """
    SELECT key, entry, damerau_levenshtein(key, entry) AS edits, 1 - edits / greatest(len(key), len(entry)) AS score
    FROM unnest($1) keys(key), unnest($2) entries(entry)
    WHERE 5 * edits <= greatest(len(key), len(entry))
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY score DESC, entry) = 1
"""


def generate_keys_and_entries(seed, alphabet):
    """Generate random dictionary entries and misspelled keys close to the maximum allowed edit distance."""
    rng = random.Random(seed)

    def apply_random_edits(text):
        for _ in range(len(text) // 5 + rng.randint(-1, 1)):
            offset = rng.randrange(len(text))
            char = rng.choice(alphabet)
            chunk = text[offset : offset + 3]
            edits = [
                char + chunk,
                chunk + char,
                chunk[1:],
                char + chunk[1:],
                chunk[1::-1] + chunk[2:],
                chunk[::-2],
            ]
            text = text[:offset] + rng.choice(edits) + text[offset + 3 :] or char
        return text

    entries = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 46), *range(4, 21), 55, 56, 70]
    }
    entries = sorted(entries | {apply_random_edits(entry) for entry in sorted(entries)})
    return sorted({apply_random_edits(entry) for entry in entries * 8}), entries


@pytest.mark.parametrize(
    ("letters", "hits"),
    [("AB", 50), ("ABz09", 1 << 17), ("ABCDEFGHpqrstuvz0123456", 1 << 17)],
)
def test_find_nearest_entries_matches_brute_force(monkeypatch, letters, hits):
    monkeypatch.setattr(near_entries, "HITS_PER_STEP", hits)
    keys, entries = generate_keys_and_entries(1, letters)
    matches = near_entries.find_nearest_entries(
        np.array(keys, object), np.array(entries, object)
    )
    expected = sorted(
        row[:3]
        for row in duckdb.execute(NEAREST_ENTRIES_SQL, [keys, entries]).fetchall()
    )
    assert (
        len(expected) > 400
        and [(keys[i], entries[j], distance) for i, j, distance in zip(*matches)]
        == expected
    )


def test_small_tiles_match_brute_force(spark):
    keys, entries = generate_keys_and_entries(2, "ABCDE")
    keys_df = spark.createDataFrame([(key,) for key in keys], "input_key string")
    matches_df = neighbours.match_any_dictionary(
        keys_df, make_dictionary_df(spark, entries), characters_per_tile=150
    )
    expected = {
        key: (entry, score)
        for key, entry, _, score in duckdb.execute(
            NEAREST_ENTRIES_SQL, [keys, entries]
        ).fetchall()
    }
    assert collect_row_counts(matches_df) == {
        (key, *expected.get(key, (None, None))): 1 for key in keys
    }


def test_keys_are_shuffled_once_per_length_not_per_signature(spark):
    key_col = left(
        sha2(col("id").cast("string"), 256), (12 + col("id") % 9).cast("int")
    )
    keys_df = materialize(
        spark.range(4000).select(concat(key_col, lit("X")).alias("input_key"))
    )
    dictionary_df = spark.range(4000).withColumns(
        {"target_key": key_col, "target_label": key_col, "target_ord": col("id")}
    )
    with without_broadcasts(spark), spark_work(spark) as metrics:
        matches = neighbours.match_any_dictionary(keys_df, dictionary_df).collect()
    assert len(matches) == 4000 and all(key == f"{label}X" for key, label, _ in matches)
    assert metrics["shuffled_bytes"] < 500 * 4000
