"""Test that token lookup is exact under any partitioning and does not shuffle a row per substring."""

import random
import string

import pytest

from labelwright.operators import containment, vocabulary
from tests.support import (
    make_labels_df,
    collect_row_counts,
    spark_work,
    without_broadcasts,
)


def tables(spark, keys, tokens):
    schemas = "scope_id long, input_key string", "scope_id long, token string"
    return map(spark.createDataFrame, (keys, tokens), schemas)


@pytest.mark.parametrize(
    ("characters", "gram_length"), [(150, 4), (150, 1), (10**6, 4)]
)
def test_each_token_is_matched_once_across_shards_and_blocks(
    spark, monkeypatch, characters, gram_length
):
    monkeypatch.setattr(containment, "CHARACTERS_PER_BLOCK", characters)
    rng = random.Random(1)
    keys = {
        (scope, "".join(rng.choices("ABa", k=rng.randint(0, 14))))
        for scope in (1, 2, 3) * 50
    }
    tokens = [
        (scope, "".join(rng.choices("ABa", k=rng.randint(0, 7))))
        for scope in (1,) * 200 + (2, 4) * 9
    ]
    matches_df = containment.find_contained_tokens(
        *tables(spark, [*keys, (1, None)], [*tokens, (1, None)]), gram_length
    )
    assert collect_row_counts(matches_df) == {
        (scope, key, token): 1
        for scope, key in keys
        for token_scope, token in tokens
        if token_scope == scope and len(token) >= gram_length and token in key
    }


def test_label_tokens_are_merged_across_shards_in_sorted_order(spark, monkeypatch):
    monkeypatch.setattr(containment, "CHARACTERS_PER_BLOCK", 20)
    tokens = sorted(string.ascii_letters[start : start + 5] for start in range(40))
    _, tokens_df = tables(spark, [], [(1, token) for token in tokens])
    assert (
        vocabulary.match_vocabulary(
            make_labels_df(spark, [string.ascii_letters]), tokens_df
        )
        .first()
        .tokens
        == tokens
    )


def test_long_key_is_not_shuffled_per_ngram(spark):
    rng = random.Random(2)
    keys = [(1, "".join(rng.choices(string.ascii_letters, k=1000))) for _ in range(100)]
    with without_broadcasts(spark), spark_work(spark) as metrics:
        matches = containment.find_contained_tokens(
            *tables(spark, keys, [(1, key[5:15]) for _, key in keys])
        ).collect()
    assert len(matches) == 100 and metrics["shuffled_bytes"] < 5 * 100 * 1000
