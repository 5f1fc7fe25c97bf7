"""Test the Hamming index against brute-force search, and benchmark contamination detection on synthetic documents."""

import random
from collections import Counter

import numpy as np
import pytest

from labelwright.llm.decontamination import (
    HammingIndex,
    MatchSettings,
    drop_contaminated,
    find_benchmark_items,
    flag_contamination,
    item_windows,
    window_length,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import collect_row_counts

BENCHMARK_ITEMS = [
    generate_text(num_words, 100 + num_words) for num_words in (5, 14, 33, 59, 120, 700)
]


def make_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def replace_word_at(text, index=40):
    words = text.split()
    return " ".join([*words[:index], "CHANGED", *words[index + 1 :]])


@pytest.fixture(scope="module")
def items(spark):
    edge_cases = [
        (7, None, ""),
        (8, "", ""),
        (9, "?!", ""),
        (2, BENCHMARK_ITEMS[2], ""),
        (None, generate_text(20, 77), ""),
    ]
    return make_benchmark_df(spark, make_document_rows(BENCHMARK_ITEMS) + edge_cases)


CONTAMINATED_DOCS = {
    **{
        (item_id, f"{generate_text(50, item_id)} {text} {generate_text(9, item_id)}"): (
            item_id,
            50,
            1.0,
        )
        for item_id, text in enumerate(BENCHMARK_ITEMS)
    },
    (10, BENCHMARK_ITEMS[1]): (1, 0, 1.0),
    (11, BENCHMARK_ITEMS[2].upper().replace(" ", ",\n")): (2, 0, 1.0),
    (12, f"{generate_text(70_000, 12)} {BENCHMARK_ITEMS[3]}"): (3, 70_000, 1.0),
    (13, f"{generate_text(7, 13)} {replace_word_at(BENCHMARK_ITEMS[4])} x"): (
        4,
        7,
        round(111 / 116, 9),
    ),
    (14, " ".join(BENCHMARK_ITEMS[4].split()[:110])): (4, 0, round(106 / 116, 9)),
    (None, generate_text(20, 77)): (None, 0, 1.0),
}
ITEM_HALVES = [
    " ".join(BENCHMARK_ITEMS[3].split()[:30]),
    " ".join(BENCHMARK_ITEMS[3].split()[30:]),
]
CLEAN_ROWS = [
    (20, ITEM_HALVES[0], "a"),
    (21, ITEM_HALVES[1], "a"),
    (10, " ".join(BENCHMARK_ITEMS[2].split()[::-1]), "a"),
    *EDGE_CASE_ROWS,
]
ROWS = [(*row, "a") for row in CONTAMINATED_DOCS] + CLEAN_ROWS


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(radius + 3), False))
        for _ in range(2000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for pairs in HammingIndex(fingerprints, radius).search(queries)
        for pair in zip(*pairs)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_windows_cover_at_least_80_percent_of_item():
    assert all(0.8 * size <= window_length(size) <= size for size in range(1, 3000))


def test_every_80_percent_excerpt_contains_a_window():
    for size in range(1, 300):
        windows, excerpt_length = item_windows(size, 0.8), -(-4 * size // 5)
        assert all(offset + length <= size for length, offset in windows)
        for start in range(size - excerpt_length + 1):
            assert any(
                start <= offset <= start + excerpt_length - length
                for length, offset in windows
            )


def test_drops_only_excerpts_meeting_threshold(spark):
    originals = [generate_text(14 + seed, seed) for seed in range(60)]

    def generate_excerpts(words_below_threshold):
        for words in map(str.split, originals):
            length = -(-4 * (len(words) - 4) // 5) + 4 - words_below_threshold
            for start in range(len(words) - length + 1):
                yield " ".join(
                    [
                        *map(str, range(30)),
                        *words[start : start + length],
                        *map(str, range(30, 60)),
                    ]
                )

    at_threshold = make_document_rows(generate_excerpts(0))
    below_threshold = make_document_rows(generate_excerpts(1))
    clean_df = drop_contaminated(
        documents(spark, at_threshold + below_threshold),
        make_benchmark_df(spark, make_document_rows(originals)),
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        documents(spark, below_threshold)
    )


def test_finds_injected_items_at_expected_offsets(spark, items):
    matches = find_benchmark_items(documents(spark, ROWS), items)
    expected = Counter(
        (doc_id, *match) for (doc_id, _), match in CONTAMINATED_DOCS.items()
    )
    assert (
        collect_row_counts(matches, "doc_id", "item_id", "first_word", "similarity")
        == expected
    )


@pytest.mark.parametrize("part_size", [20, 500])
def test_classifies_every_row_regardless_of_benchmark_part_size(
    spark, items, part_size
):
    docs = documents(spark, ROWS + ROWS[:1])
    settings = MatchSettings(shingles_per_part=part_size)
    expected = [
        (doc_id, True, 1, match[0]) for (doc_id, _), match in CONTAMINATED_DOCS.items()
    ]
    expected += expected[:1] + [(doc_id, False, 0, None) for doc_id, *_ in CLEAN_ROWS]
    assert collect_row_counts(
        flag_contamination(docs, items, settings).drop("similarity")
    ) == Counter(expected)
    assert collect_row_counts(
        drop_contaminated(docs, items, settings)
    ) == collect_row_counts(documents(spark, CLEAN_ROWS))


@pytest.mark.parametrize(
    "operator", [find_benchmark_items, flag_contamination, drop_contaminated]
)
def test_scans_corpus_once_with_multiple_benchmark_parts(spark, items, operator):
    docs = documents(spark, ROWS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    operator(
        docs.mapInArrow(count_rows, docs.schema),
        items,
        MatchSettings(shingles_per_part=20),
    ).collect()
    assert rows_read.value == len(ROWS)


def test_reports_most_similar_item_and_breaks_ties_by_lowest_id(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, replace_word_at(BENCHMARK_ITEMS[4]), ""),
            (3, BENCHMARK_ITEMS[4], ""),
            (2, BENCHMARK_ITEMS[4], ""),
        ],
    )
    assert set(
        collect_row_counts(
            flag_contamination(
                documents(spark, make_document_rows([BENCHMARK_ITEMS[4]])), benchmark_df
            )
        )
    ) == {(0, True, 3, 2, 1.0)}


def test_detects_most_near_duplicates_with_one_word_changed(spark):
    originals = [generate_text(30 + seed % 30, seed) for seed in range(200)]
    near_duplicates = [
        f"{generate_text(20, 1000)} {replace_word_at(text, 15)} {generate_text(20, 1001)}"
        for text in originals
    ]
    assert (
        drop_contaminated(
            documents(spark, make_document_rows(near_duplicates)),
            make_benchmark_df(spark, make_document_rows(originals)),
        ).count()
        <= 6
    )


def test_finds_exact_matches_for_short_items_and_unspaced_scripts(spark):
    # Synthetic questions.
    chinese = "下列哪一条河流是世界上最长的河流，它流经多少个国家和地区？"
    short_items = [
        "Zugzwang",
        "Define entropy.",
        "Who wrote Emma?",
        "What is the capital?",
        chinese,
        "แม่น้ำสายใดยาวที่สุด",
    ]
    contaminated_texts = [
        f"{generate_text(9, 1)} {item} {generate_text(9, 2)}"
        for item in short_items[:4]
    ] + [f"今天{item}答案" for item in short_items[4:]]
    clean_texts = [
        "zugzwangs define the entropy",
        "who wrote it? What is the",
        "capital",
        chinese[:15],
        chinese[::-1],
    ]
    matches = find_benchmark_items(
        documents(spark, make_document_rows(contaminated_texts + clean_texts)),
        make_benchmark_df(spark, make_document_rows(short_items)),
    )
    assert collect_row_counts(matches, "doc_id", "item_id", "similarity") == {
        (index, index, 1.0): 1 for index in range(len(short_items))
    }


def test_recall_against_brute_force_sliding_window(spark):
    rng = random.Random(0)
    originals = [generate_text(20 + seed, seed).split() for seed in range(60)]
    texts = []
    for words in map(list, originals * 3):
        for index in rng.sample(range(len(words) - 3), rng.randint(1, 3)):
            words[index : index + 1] = rng.choice(
                [[], ["changed"], ["added", words[index]]]
            )
        texts.append(
            [*generate_text(10, 100).split(), *words, *generate_text(10, 101).split()]
        )

    def make_shingles(words):
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    def compute_similarity(item, text):
        windows = (
            text[start : start + len(item)]
            for start in range(len(text))
            if not set(item).isdisjoint(text)
        )
        return max(
            (
                (Counter(item) & Counter(window)).total() / len(item)
                for window in windows
            ),
            default=0,
        )

    pairs = (
        (doc, item)
        for doc in enumerate(map(make_shingles, texts))
        for item in enumerate(map(make_shingles, originals))
    )
    expected = {
        (doc[0], item[0])
        for doc, item in pairs
        if compute_similarity(item[1], doc[1]) >= 0.8
    }
    doc_rows, item_rows = (
        make_document_rows(map(" ".join, word_lists))
        for word_lists in (texts, originals)
    )
    matches = set(
        collect_row_counts(
            find_benchmark_items(
                documents(spark, doc_rows), make_benchmark_df(spark, item_rows)
            ),
            "doc_id",
            "item_id",
        )
    )
    assert matches <= expected and len(matches) >= 0.9 * len(expected) > 50


def test_shared_preamble_is_not_flagged_as_contamination(spark):
    preamble = generate_text(60, 1)
    questions = [f"{preamble} {generate_text(6, seed)}" for seed in range(2, 38)]
    docs = documents(spark, make_document_rows([preamble, questions[3]]))
    flagged_df = flag_contamination(
        docs, make_benchmark_df(spark, make_document_rows(questions))
    )
    assert set(collect_row_counts(flagged_df, "doc_id", "n_items", "item_id")) == {
        (0, 0, None),
        (1, 1, 3),
    }


def test_empty_tables(spark, items):
    assert flag_contamination(documents(spark, []), items).isEmpty()
    assert drop_contaminated(
        documents(spark, ROWS), make_benchmark_df(spark, [])
    ).count() == len(ROWS)
