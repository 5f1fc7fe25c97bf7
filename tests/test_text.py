"""Test column expressions on labels and keys."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from labelwright.functions import draws, similarity, text
from labelwright.operators import labels
from tests import awkward, plain
from tests.support import make_labels_df, collect_row_counts


def test_shape_features_and_catch_all_flag(spark):
    texts = [
        ("BLUE SPRING 1.5L", "ALL_OTHER"),
        ("CAFÉ", "All Other"),
        ("٣ 🍋", ""),
        ("a b", None),
        (None, "ALL OTHER"),
    ]
    labels_df = make_labels_df(spark, texts)
    features_df = labels.flag_catch_all(
        labels.add_shape_features(labels.normalize_labels(labels_df))
    ).orderBy("row_id")
    assert features_df.select(
        "input_key", *labels.SHAPE_FEATURES, "is_catch_all"
    ).collect() == [
        ("BLUESPRING15L", 16, 1, 1, 1),
        ("CAF", 4, 0, 1, 0),
        ("", 3, 0, 1, 0),
        ("ab", 3, 0, 0, None),
        ("", 0, 0, 0, 1),
    ]


def test_pairwise_expressions_match_reference_implementations(spark):
    rng = random.Random(2)
    keys = [plain.key(label) for label in awkward.EDGE_CASE_TEXTS]
    keys += ["".join(rng.choices("ABc", k=rng.randint(1, 15))) for _ in range(150)]
    pairs = [
        ("ABCDxWXYZ", "WXYZyABCD"),
        ("WXYZyABCD", "ABCDxWXYZ"),
        ("xPURE", "y" + "PURE" * 60),
        ("", ""),
    ]
    pairs_df = spark.createDataFrame(
        pairs + [tuple(rng.choices(keys, k=2)) for _ in range(400)],
        "a string, b string",
    )
    expressions = (
        text.longest_common_substring,
        similarity.jaro_winkler,
        similarity.damerau,
        similarity.jaccard,
    )
    for a, b, *values in pairs_df.select(
        "a", "b", *(expression("a", "b") for expression in expressions)
    ).collect():
        scores = [
            plain.SCORERS[name](a, b)
            for name in ("JaroWinkler", "DamerauLevenshtein", "Jaccard")
        ]
        assert values == [plain.longest_common_substring(a, b), *scores]


def test_character_mask_sets_one_bit_per_distinct_character(spark):
    keys_df = spark.createDataFrame(
        [(string.ascii_letters + string.digits,), ("",), ("aAa",)], "key string"
    )
    assert [
        bit_count
        for (bit_count,) in keys_df.select(
            F.bit_count(text.character_mask("key"))
        ).collect()
    ] == [62, 0, 2]


def test_seeded_hash_is_reproducible_outside_spark(spark):
    for value, hash_value in (
        spark.range(-3, 20).select("id", draws.seeded_hash("id", seed=7)).collect()
    ):
        assert hash_value == int.from_bytes(
            hashlib.md5(f"7:{value}".encode()).digest()[:4]
        )


def test_single_class_is_encoded_as_zero(spark):
    flagged_df = labels.flag_catch_all(
        make_labels_df(spark, [("a", "ALL OTHER"), ("b", "ALL_OTHER"), ("c", None)])
    )
    assert collect_row_counts(
        labels.encode_class(flagged_df, "is_catch_all"), "is_catch_all", "class_code"
    ) == {(1, 0): 2}


def test_projection_renames_and_validates_columns(spark):
    source_df = spark.createDataFrame(
        [(1, "x", "y")], "id long, text string, other string"
    )
    projected_df = labels.project_columns(
        source_df, {"text": "input_label", "id": "row_id"}
    )
    assert projected_df.first().asDict() == {"input_label": "x", "row_id": 1}
    with pytest.raises(ValueError, match="truth"):
        labels.project_columns(source_df, {"truth": "manual_label"})
