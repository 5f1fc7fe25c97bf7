"""Test near-duplicate detection, clustering and label propagation against brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import duckdb
import pytest
from pyspark.sql.functions import base64, col, left, lit, sha2, unhex

from labelwright.operators import families, neighbours, signatures
from labelwright.operators.families import GraphLimits
from labelwright.operators.scaling import Tiles
from tests import plain
from tests.support import (
    make_dictionary_df,
    make_labels_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)

LIMITS = {
    "one block": GraphLimits(),
    "many blocks": GraphLimits(links_per_block=150),
    "crowds": GraphLimits(crowd=8),
}

NEAR_PAIRS_SQL = """
SELECT a, b FROM unnest($1) AS longer(a), unnest($1) AS shorter(b)
WHERE (length(a), a) > (length(b), b) AND 5 * damerau_levenshtein(a, b) <= length(a)
"""


def generate_key_variants(rng, lengths, variants_per_key, alphabet="ABCDEFG"):
    """Generate clusters of keys with edit counts on both sides of the threshold for their length."""
    base_keys = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    typos = [
        plain.misspell(key, rng.randint(0, len(key) // 5 + 1), rng, alphabet)
        for key in base_keys * variants_per_key
    ]
    return sorted({*base_keys, *typos})


@pytest.fixture(scope="module")
def crowded_keys():
    rng = random.Random(6)
    serial_keys = {"WATER" + "".join(rng.choices("0123", k=6)) for _ in range(70)}
    return sorted(serial_keys | set(generate_key_variants(rng, [3, 6, 10, 15], 8)))


def test_finds_all_near_duplicates_across_key_lengths(spark):
    keys = generate_key_variants(
        random.Random(5), [*range(1, 23), 31, 38, 40, 41, 44, 52, 64], 9
    )
    keys = sorted(keys + generate_key_variants(random.Random(5), [90, 135], 4))
    pairs_df = neighbours.find_near_duplicate_keys(
        spark.createDataFrame([(1, key) for key in keys], "scope_id long, key string")
    )
    assert sorted(
        (*sorted([row.key, row.other_key]), row.edit_distance)
        for row in pairs_df.collect()
    ) == [
        (a, b, plain.edit_distance(a, b))
        for a, b in combinations(keys, 2)
        if plain.is_near_duplicate(a, b)
    ]


def test_finds_long_near_duplicates_at_maximum_shift(spark):
    base_keys = [
        "".join(random.Random(length).choices("ABCDEFGHIJKLMNOP", k=length))
        for length in (44, 55, 69, 135)
    ]
    expected_pairs = set()
    for base in base_keys:
        max_edits = len(base) // 5
        substituted = "".join(
            "x" if i % 4 == 1 and i < 4 * max_edits else char
            for i, char in enumerate(base)
        )
        expected_pairs |= {
            (base, base[max_edits:]),
            ("x" * (max_edits // 2) + base[: -(max_edits // 2)], base),
            (substituted, base),
        }
    keys_df = spark.createDataFrame(
        {(1, key) for pair in expected_pairs for key in pair},
        "scope_id long, key string",
    )
    assert expected_pairs <= set(
        collect_row_counts(
            neighbours.find_near_duplicate_keys(keys_df), "key", "other_key"
        )
    )


def test_candidate_join_row_count_grows_subquadratically(spark, monkeypatch):
    rng = random.Random(8)
    sizes = (1000, 2000, 4000, 8000)
    row_counts = {}
    original_join = Tiles.join
    words = [
        "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=6)) for _ in range(300)
    ]
    keys = [
        (size, "".join(rng.choices(words, k=8))) for size in sizes for _ in range(size)
    ]

    def count_joined_rows(tiles):
        row_counts.update(original_join(tiles).groupBy("scope_id").count().collect())
        return original_join(tiles).limit(0)

    monkeypatch.setattr(Tiles, "join", count_joined_rows)
    neighbours.find_near_duplicate_keys(
        spark.createDataFrame(keys, "scope_id long, key string")
    )
    assert all(
        row_counts[larger] < 2.5 * row_counts[smaller]
        for smaller, larger in pairwise(sizes)
    )
    assert row_counts[8000] < 100 * 8000


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_blocking_covers_all_near_duplicates_at_each_signature_depth(
    spark, monkeypatch, depth
):
    alphabet = "ABCDEFGHIJKLMNOP"
    original_choose_depths = signatures._choose_depths
    keys = generate_key_variants(
        random.Random(depth), [*range(4, 22), 25, 30, 39, 40, 41, 45, 50], 14, alphabet
    )

    def force_depth(*args):
        depths_df, sizes_by_depth = original_choose_depths(*args)
        return depths_df.withColumn("depth", lit(depth)), {depth: sizes_by_depth[depth]}

    monkeypatch.setattr(
        signatures,
        "_is_worth_trying",
        lambda candidate_depth: lit(candidate_depth <= depth),
    )
    monkeypatch.setattr(signatures, "_choose_depths", force_depth)
    keys_df = spark.createDataFrame(
        [(1, key, len(key)) for key in keys], "scope_id long, key string, length int"
    )
    index_df, probe_df, sizes_df = signatures.plan_blocking(
        keys_df, keys_df, ["scope_id"]
    )
    candidates_df = index_df.join(sizes_df, "signature").join(
        probe_df.withColumnRenamed("key", "other_key"), "signature"
    )
    expected = duckdb.execute(NEAR_PAIRS_SQL, [keys]).fetchall()
    assert len(expected) > 300 and set(expected) <= set(
        collect_row_counts(candidates_df.select("key", "other_key").distinct())
    )


@pytest.mark.parametrize("limits", LIMITS)
def test_clusters_match_connected_components(spark, crowded_keys, limits):
    clusters_df = families.cluster_spelling_variants(
        make_labels_df(spark, [*crowded_keys * 2, None, "--"]), LIMITS[limits]
    )
    components = {
        key: plain.compute_hop_distances(key, crowded_keys) for key in crowded_keys
    }
    assert collect_row_counts(clusters_df) == {
        (1, key, min(component), len(component), 2 * len(component)): 1
        for key, component in components.items()
    }


@pytest.mark.parametrize("limits", LIMITS)
def test_propagation_uses_nearest_source_and_breaks_ties_by_key(
    spark, crowded_keys, limits
):
    sources = crowded_keys[::9]
    labeled_df = make_labels_df(
        spark,
        [(key, f"label of {key}") for key in sources] + [("", "label of nothing")],
    )
    propagated_df = families.propagate_labels(
        labeled_df, make_labels_df(spark, crowded_keys), LIMITS[limits]
    )
    expected = {}
    for key in crowded_keys:
        reachable = [
            (hops, other)
            for other, hops in plain.compute_hop_distances(key, crowded_keys).items()
            if other in sources
        ]
        hops, source = min(reachable, default=(None, None))
        expected[1, key, source, hops, source and f"label of {source}"] = 1
    assert collect_row_counts(propagated_df) == expected


def test_propagation_has_no_hop_limit(spark):
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    chain = [
        new * num_replaced + old * (5 - num_replaced)
        for old, new in zip(alphabet, alphabet[1:])
        for num_replaced in range(5)
    ]
    propagated_df = families.propagate_labels(
        make_labels_df(spark, [(chain[0], "START")]), make_labels_df(spark, chain)
    )
    assert collect_row_counts(propagated_df, "hops", "input_key") == dict.fromkeys(
        enumerate(chain), 1
    )


def test_matching_across_dictionaries_finds_the_best_score(spark):
    keys = [
        key
        for key in generate_key_variants(
            random.Random(7), [2, 4, 5, 9, 12, 16, 20, 45], 10
        )
        if key
    ]
    entries = keys[::3]
    dictionary_df = make_dictionary_df(spark, [*entries[:9], "", None]).union(
        make_dictionary_df(spark, entries[6:], 2)
    )
    keys_df = spark.createDataFrame([(key,) for key in keys], "input_key string")
    matches = neighbours.match_any_dictionary(keys_df, dictionary_df).collect()
    assert sorted(row.input_key for row in matches) == keys
    for key, label, score in matches:
        scores = {
            entry: 1 - plain.edit_ratio(key, entry)
            for entry in entries
            if plain.is_near_duplicate(key, entry)
        }
        assert score == max(scores.values(), default=None) == scores.get(label)


def test_segment_and_length_blocking_find_all_near_duplicates(spark):
    keys = generate_key_variants(
        random.Random(5), [*range(1, 23), 31, 38, 40, 41, 44, 52, 64, 90, 135], 9
    )
    for base in (
        "".join(random.Random(length).choices("ABCDEFGHIJKLMNOP", k=length))
        for length in (44, 55, 69, 135)
    ):
        max_edits = len(base) // 5
        substituted = "".join(
            "x" if i % 4 == 1 and i < 4 * max_edits else char
            for i, char in enumerate(base)
        )
        keys += [
            base,
            base[max_edits:],
            "x" * (max_edits // 2) + base[: -(max_edits // 2)],
            substituted,
        ]
    keys_by_scope = {1: keys, 2: [key for key in keys if len(key) in (5, 10, 20, 135)]}
    keys_df = spark.createDataFrame(
        [
            (scope_id, key)
            for scope_id in keys_by_scope
            for key in keys_by_scope[scope_id]
        ],
        "scope_id long, key string",
    )
    assert collect_row_counts(
        neighbours.find_near_duplicate_keys(keys_df, keys_per_band=20),
        "scope_id",
        "key",
        "other_key",
    ) == {
        (scope_id, *pair): 1
        for scope_id in keys_by_scope
        for pair in duckdb.execute(NEAR_PAIRS_SQL, [keys_by_scope[scope_id]]).fetchall()
    }


def make_small_scopes_df(spark):
    """Build a DataFrame of 4,000 distinct 24-character labels, 200 per scope."""
    label = left(base64(unhex(sha2(col("id").cast("string"), 256))), lit(24))
    return spark.range(4000).withColumns(
        {"scope_id": col("id") % 20, "input_label": label, "manual_label": label}
    )


def test_propagation_in_small_scopes_avoids_per_segment_shuffle(spark):
    with without_broadcasts(spark), spark_work(spark) as metrics:
        propagated = families.propagate_labels(
            make_small_scopes_df(spark), make_small_scopes_df(spark)
        ).toArrow()
    assert len(propagated) == 4000 and metrics["shuffled_bytes"] < 1200 * 4000


def test_clustering_in_small_scopes_avoids_per_segment_shuffle(spark):
    with without_broadcasts(spark), spark_work(spark) as metrics:
        clusters = families.cluster_spelling_variants(
            make_small_scopes_df(spark)
        ).toArrow()
    assert len(clusters) == 4000 and metrics["shuffled_bytes"] < 1200 * 4000
