"""Test the column transform against a suffix sort, and passage removal against brute-force window counts."""

import io
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from labelwright.llm import repeated_passages
from labelwright.llm.anchored_pieces import split_anchored_chunks
from labelwright.llm.column_transform import GAP, read_suffixes, write_transform
from labelwright.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    make_document_rows,
    generate_text,
    recording,
)


def reference_remove_passages(rows, window_size) -> Counter:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        hash(text[start : start + window_size])
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[hash(text[start : start + window_size])] > 1:
                removed[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[
            doc_id,
            len(text),
            tuple(map(tuple, spans)),
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def run_passage_removal(spark, rows, *options) -> Counter:
    results = remove_repeated_passages(documents(spark, rows), *options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 2, GAP]), min_size=7, max_size=7),
        min_size=1,
        max_size=12,
    )
)
def test_transform_files_encode_suffix_order_and_common_prefix_lengths(strings):
    symbols, prefixes = io.BytesIO(), io.BytesIO()
    write_transform(np.array(strings, np.uint8).T, symbols, prefixes)
    preceding = np.frombuffer(symbols.getvalue(), np.uint8).reshape(7, -1)[::-1]
    files = io.BytesIO(symbols.getvalue()), io.BytesIO(prefixes.getvalue())
    for column, order, lcp_lengths in read_suffixes(*files, 7, len(strings)):
        assert list(order) == sorted(
            range(len(strings)), key=lambda index: strings[index][column:]
        )
        suffixes = [strings[index][column:] for index in order]
        assert list(lcp_lengths[1:]) == [
            [*commonprefix(pair), GAP].index(GAP)
            for pair in zip(suffixes, suffixes[1:])
        ]
        assert not column or list(preceding[column - 1]) == [
            strings[index][column - 1] for index in order
        ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=5), st.integers(1, 16))
def test_each_window_is_in_exactly_one_chunk_and_equal_windows_align(
    texts, window_size
):
    chunks = split_anchored_chunks(pa.array(texts), window_size)
    positions = []
    alignments = {}
    for row, start, anchor_offset, num_windows, repeats, anchor, _ in zip(
        *chunks.values()
    ):
        for offset in range(num_windows * repeats):
            positions.append((row, start + offset))
            alignment = anchor, anchor_offset - offset % num_windows
            assert (
                alignments.setdefault(
                    texts[row][start + offset :][:window_size], alignment
                )
                == alignment
            )
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]


def test_removes_window_length_repeats_and_keeps_shorter_ones(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=1600))
    exact = passage[:400]
    short = passage[400:799]
    split = passage[800:1400]
    texts = [
        f"{generate_text(50, 1)}1{exact}2{short}3",
        f"4{short}5{exact}",
        f"6{split}7",
        split[:300],
        split[300:],
        f"{generate_text(100, 2)} {generate_text(10, 3)} {generate_text(100, 2)}",
        "8" + "ab" * 201 + "9",
        "c" * 400,
        f"{generate_text(80, 4)}é",
        f"{generate_text(80, 4)}è",
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    assert run_passage_removal(spark, rows) == reference_remove_passages(rows, 400)


def test_skewed_anchor_is_split_into_bounded_collections(spark, monkeypatch):
    rng = random.Random(1)
    contexts = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(400)]
    rows = make_document_rows(
        f"{left}SHAREDPASSAGE!{right}"
        for left, right in zip(contexts[::2], contexts[1::2])
    )
    with recording(monkeypatch, repeated_passages, "_transform_collections") as levels:
        assert run_passage_removal(spark, rows, 20, 40) == reference_remove_passages(
            rows, 20
        )
    assert len(levels) > 1
    assert all(
        chunks_df.groupBy("anchor").count().filter("count > 40").isEmpty()
        for chunks_df in levels
    )


def test_empty_input_returns_no_rows(spark):
    assert not run_passage_removal(spark, [])


def test_repeated_word_ngrams_are_counted_regardless_of_byte_length_or_whitespace(
    spark,
):
    passages = [
        " ".join(map(str, range(first, first + count)))
        for first, count in ((0, 51), (100, 50), (200, 80))
    ]
    texts = [
        f"{generate_text(30, seed)} x{seed} {passages[seed % 3]} y{seed}"
        for seed in range(6)
    ]
    rows = [
        *make_document_rows([*texts[:5], texts[5].replace(" ", "\n")]),
        *EDGE_CASE_ROWS,
    ]
    doc_words = [split_on_whitespace(text) for _, text, _ in rows]
    doc_ngrams = [
        [hash(tuple(words[start : start + 51])) for start in range(len(words) - 50)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    covered = [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(51)
        }
        for ngrams in doc_ngrams
    ]
    actual = remove_repeated_passages(documents(spark, rows), window_words=51).collect()
    assert list(map(len, covered[:3])) == [51, 0, 80] and not any(
        row.spans for row in actual if row.doc_id in range(6)
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (row[0], len(indices)) for row, indices in zip(rows, covered)
    )
