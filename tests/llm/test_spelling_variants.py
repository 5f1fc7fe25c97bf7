"""Test spelling variant grouping against an exhaustive single-edit reference implementation."""

import random
import re
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from labelwright.llm import spelling_variants
from labelwright.llm.sorted_scan import SortedLists
from labelwright.llm.spelling_variants import group_spelling_variants, extract_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tests.support import collect_row_counts


def reference_tokenize(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and any(
        a[prefix_len + x :] == b[prefix_len + y :] for x, y in ((0, 1), (1, 0), (1, 1))
    )


def reference_variants(words, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_keys = {
        word: {word, *(hash(word[:i] + word[i + 1 :]) for i in range(len(word) + 1))}
        for word in counts
    }
    index = {}
    for word, keys in deletion_keys.items():
        for key in keys:
            index.setdefault(key, []).append(word)
    neighbors = {
        a: {
            b
            for key in deletion_keys[a]
            for b in index[key]
            if a != b and is_one_edit_apart(a, b)
        }
        for a in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbors[word]
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return Counter(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    )


def make_words_df(spark, words):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).withColumn("n", lit("clash"))


@given(
    st.lists(
        st.sets(st.text("ab é🙂", max_size=5), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, max_examples=300)
def test_scan_finds_each_single_edit_pair_once_per_list(lists):
    entries = [
        (list_id, string)
        for list_id, strings in enumerate(lists)
        for string in sorted(strings)
    ]
    list_ids, strings = zip(*entries)
    scan = SortedLists(
        pa.array(strings), np.diff(list_ids, prepend=-1) > 0
    ).one_edit_from(np.arange(len(strings)))
    assert sorted(pair for batch in scan for pair in zip(*batch)) == [
        (a, b)
        for a, b in product(range(len(strings)), repeat=2)
        if list_ids[a] == list_ids[b]
        and len(strings[a]) <= len(strings[b])
        and is_one_edit_apart(strings[a], strings[b])
    ]


def test_scan_reuses_rows_and_prunes_prefixes():
    strings = list(map("".join, product("abcdef", repeat=6)))
    lists = SortedLists(pa.array(strings), np.arange(len(strings)) == 0)
    assert (
        sum(
            len(entries)
            for _, entries in lists.one_edit_from(np.array([strings.index("badcfe")]))
        )
        == 30
    )
    assert lists.rows_computed < len(strings) / 40


@pytest.mark.parametrize("words_per_task", [50_000, 40])
def test_dense_vocabulary_groups_are_independent_of_task_size(spark, words_per_task):
    rng = random.Random(0)
    vocabulary = {"".join(rng.choices("abÉ", k=rng.randint(1, 8))) for _ in range(900)}
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 2, 2, 4, 8, 16, 33]))
    ]
    variants_df = group_spelling_variants(
        make_words_df(spark, [*words, None, ""]), 1, 2, words_per_task=words_per_task
    )
    assert collect_row_counts(variants_df) == reference_variants(words, 1, 2)


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=5000))
    spellings = [
        long_word,
        long_word[:2499] + long_word[2500:],
        f"{long_word}s",
        f"x{long_word[1:]}",
    ]
    texts = [
        "Colour COLOUR colour-color,color9color",
        "ÉCOLE École école a×b÷c " * 3,
        f"{long_word} " * 3,
    ]
    rows = [
        *make_document_rows([*texts, " ".join(spellings * 3), "colour " * 3]),
        *EDGE_CASE_ROWS,
    ]
    expected = reference_variants(
        word for _, text, _ in rows for word in reference_tokenize(text)
    )
    assert {
        ("color", "colour", "colour", 3, 1, 6),
        ("école", "École", "École", 3, 1, 6),
    } <= set(expected)
    assert (
        collect_row_counts(
            group_spelling_variants(extract_words(documents(spark, rows)))
        )
        == expected
    )


def test_variant_chain_resolves_to_root(spark):
    chain = ["b" * num_edits + "a" * (11 - num_edits) for num_edits in range(12)]
    words = [word for i, word in enumerate(chain) for _ in range(3 << i)]
    variants_df = group_spelling_variants(make_words_df(spark, words))
    assert set(collect_row_counts(variants_df, "word", "form", "root")) == set(
        zip(chain, [*chain[1:], None], [chain[-1]] * 12)
    )


def test_words_with_common_prefix_are_split_into_bounded_lists(spark):
    words = [
        "internationalis" + "".join(suffix) for suffix in product("abcde", repeat=5)
    ]
    candidates_df = spelling_variants._build_candidate_lists(
        make_words_df(spark, words), 200
    )
    assert candidates_df.groupBy("list").count().agg(F.max("count")).first()[0] <= 200
    assert candidates_df.count() <= 4 * len(words)


def test_handles_empty_input_and_rejects_invalid_min_ratio(spark):
    assert group_spelling_variants(extract_words(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError):
        group_spelling_variants(make_words_df(spark, []), min_ratio=1)
