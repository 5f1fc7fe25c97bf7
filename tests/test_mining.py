"""Tests comparing each token mining strategy with a brute-force pairwise reference."""

import random
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelwright.functions import substrings
from labelwright.operators import mining, repeats, vocabulary, witnesses
from labelwright.operators.mining import MiningLimits
from labelwright.plans import tokens
from tests import awkward, plain
from tests.support import make_labels_df, collect_row_counts, spark_work, write_tables

WITNESS_SEARCH = MiningLimits(blocks=0)
STRATEGIES = {
    "one task": MiningLimits(),
    "pairs of blocks": MiningLimits(characters_per_block=700),
    "witnesses": WITNESS_SEARCH,
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["AQUA", "PURA", "SPRING", "RING", "500ML", "50ML", "STORE BRAND", "-", "X"]
    phrases = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(120)]
    return (
        phrases
        + ["".join(rng.choices("AB", k=rng.randint(3, 12))) for _ in range(80)]
        + awkward.EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def pairs(texts):
    return plain.shared_substrings(texts)


def mine_token_strings(keys, min_length):
    spans = zip(*substrings.mined_tokens(keys, min_length))
    return [
        (keys[key_id], keys[key_id][offset : offset + length])
        for key_id, offset, length in spans
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("AB", max_size=14) | st.text("ABC", min_size=4, max_size=25),
        unique=True,
        max_size=10,
    )
)
def test_batch_mining_matches_pairwise_reference(keys):
    assert sorted(mine_token_strings(keys, 4)) == sorted(
        {(key, token) for key, _, token in plain.shared_substrings(keys)}
    )


def test_comparison_batch_size_does_not_affect_mined_tokens(texts, monkeypatch):
    keys = sorted({plain.key(text) for text in texts})
    expected = mine_token_strings(keys, 4)
    monkeypatch.setattr(substrings, "PARTNERS_AT_ONCE", 70)
    assert mine_token_strings(keys, 4) == expected


def test_builds_vocabulary_from_water_labels(spark):
    vocabulary_df = vocabulary.build_token_vocabulary(
        make_labels_df(spark, awkward.WATER_LABELS)
    )
    assert sorted(
        collect_row_counts(vocabulary_df, "token_index", "token", "label_count")
    ) == [
        (0, "AQUAPURA", 3),
        (1, "PURA", 4),
        (2, "SPRING", 2),
        (3, "STOREBRAND", 2),
    ]


def test_salting_produces_each_pair_once(spark, texts, pairs):
    pairs_df = mining.find_shared_substrings(
        make_labels_df(spark, texts), labels_per_tile=7
    )
    assert collect_row_counts(
        pairs_df, "left_label", "right_label", "token"
    ) == dict.fromkeys(pairs, 1)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_matches_reference(spark, texts, pairs, strategy):
    labels_df = make_labels_df(spark, texts).union(
        make_labels_df(spark, ["AQUA PURA RING"], scope_id=2)
    )
    actual = collect_row_counts(mining.mine_tokens(labels_df, STRATEGIES[strategy]))
    assert actual == {(1, plain.key(label), token): 1 for label, _, token in pairs}


def make_keys_df(spark, keys):
    return spark.createDataFrame(
        [(1, *row) for row in enumerate(keys)],
        "scope_id long, key_id long, input_key string",
    )


def test_prefix_doubling_finds_all_token_occurrences_over_multiple_rounds(spark, texts):
    keys = sorted({plain.key(text)[:70] for text in texts})
    occurrences_df = repeats.find_repeat_occurrences(
        make_keys_df(spark, keys), first_stretch=5
    )
    actual = collect_row_counts(occurrences_df, "token", "key_id", "before", "after")
    candidate_tokens = {token for token, *_ in actual}
    assert candidate_tokens >= {token for *_, token in plain.shared_substrings(keys)}
    assert actual == {
        (token, key_id, key[:start][-1:], key[start + len(token) :][:1]): 1
        for key_id, key in enumerate(keys)
        for start in range(len(key))
        for token in candidate_tokens
        if key.startswith(token, start)
    }


def test_suffix_shuffle_size_scales_linearly_with_key_length(spark):
    session, shuffle_sizes = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for length in (2000, 16_000):
        rng = random.Random(length)
        keys = ["".join(rng.choices(string.ascii_letters, k=length)) for _ in range(4)]
        with spark_work(session) as metrics:
            assert (
                repeats.find_repeat_occurrences(
                    make_keys_df(session, [*keys, keys[0][100:150]])
                ).count()
                > 0
            )
        shuffle_sizes.append(metrics["shuffled_bytes"])
    assert 0 < shuffle_sizes[1] < 10 * shuffle_sizes[0]


def test_later_rounds_compare_only_first_suffix_of_shared_substring(spark, monkeypatch):
    shared_text = "".join(random.Random(0).choices("ABCDEFGH", k=120))
    suffix_counts = []
    original_ties = repeats._ties
    monkeypatch.setattr(
        repeats,
        "_ties",
        lambda df: suffix_counts.append(df.count()) or original_ties(df),
    )
    occurrences_df = repeats.find_repeat_occurrences(
        make_keys_df(spark, [f"{char}{shared_text}{char}" for char in "xyz"])
    )
    assert occurrences_df.filter(
        occurrences_df.token == shared_text
    ).count() == 3 and suffix_counts == [3 * 119, 3, 3]


def test_witness_search_vocabulary_matches_reference(spark, texts, pairs):
    vocabulary_df = mining.mine_vocabulary(make_labels_df(spark, texts), WITNESS_SEARCH)
    assert collect_row_counts(vocabulary_df, "token") == {
        (token,): 1 for *_, token in pairs
    }


@pytest.mark.parametrize("may_miss_percent", [0, 10])
def test_sampled_vocabulary_stays_within_error_bound(
    spark, texts, pairs, may_miss_percent
):
    expected = {(token,) for *_, token in pairs}
    sampled = set(
        collect_row_counts(
            mining.sample_vocabulary(make_labels_df(spark, texts), may_miss_percent),
            "token",
        )
    )
    assert sampled <= expected
    assert len(expected - sampled) <= len(expected) * may_miss_percent // 100


def test_common_phrase_search_is_subquadratic_and_cheaper_with_sampling(
    spark, tmp_path, monkeypatch
):
    labels = [f"PRIVATE LABEL WATER {i * 7919 % 10_000} PACK" for i in range(1500)]
    pair_counts = []
    original_tokens_of = witnesses._tokens_of

    def tokens_of_spy(pairs_df, keys_df):
        pair_counts.append(pairs_df.count())
        return original_tokens_of(pairs_df, keys_df)

    monkeypatch.setattr(witnesses, "_tokens_of", tokens_of_spy)
    labels_df = make_labels_df(spark, labels)
    mined = collect_row_counts(mining.mine_tokens(labels_df))
    assert collect_row_counts(mining.mine_tokens(labels_df, WITNESS_SEARCH)) == mined
    exact_comparisons = sum(pair_counts)
    assert exact_comparisons < 60 * len(labels)

    data_dir = write_tables(
        tmp_path, {"input_labels": list(collect_row_counts(labels_df))}
    )
    sampled = set(collect_row_counts(tokens.approx_token_vocabulary(spark, data_dir)))
    expected = {(1, token) for *_, token in mined}
    assert sampled <= expected and len(sampled) >= 0.9 * len(expected)
    assert 0 < sum(pair_counts) - exact_comparisons < exact_comparisons / 2


def test_long_near_duplicates_are_distributed_across_tasks(spark, monkeypatch):
    text = "".join(random.Random(1).choices("ABCDEFGH", k=2000))
    block_sizes = []
    original_apply = mining.apply_per_block

    def apply_per_block_spy(dfs, group_keys, *args):
        block_sizes.extend(
            row["count"] for row in dfs[0].groupBy(*group_keys).count().collect()
        )
        return original_apply(dfs, group_keys, *args)

    monkeypatch.setattr(mining, "apply_per_block", apply_per_block_spy)
    mining.mine_tokens(
        make_labels_df(
            spark, [f"{text[: 4 * i]}X{text[4 * i + 1 :]}" for i in range(433)]
        )
    )
    assert len(block_sizes) > 100 and max(block_sizes) < 80


def test_match_vocabulary_finds_nested_repeated_and_long_tokens(spark, texts, pairs):
    known_tokens = sorted({token for *_, token in pairs})
    vocabulary_df = spark.createDataFrame(
        [(1, token) for token in known_tokens], "scope_id long, token string"
    )
    matched_rows = (
        vocabulary.match_vocabulary(make_labels_df(spark, texts), vocabulary_df)
        .orderBy("row_id")
        .collect()
    )
    for row, label in zip(matched_rows, texts, strict=True):
        assert row.tokens == [
            token for token in known_tokens if token in plain.key(label)
        ]


def test_extend_vocabulary_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = collect_row_counts(
        tokens.extend_vocabulary(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_row_counts(tokens.extend_vocabulary(spark, awkward_dir, str(tmp_path)))
        == first_result
    )
