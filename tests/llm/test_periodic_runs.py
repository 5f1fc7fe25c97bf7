"""Test periodic run detection against a brute-force search over every period and word position."""

import random
import time
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelwright.llm.maximal_pairs import find_nearby_maximal_pairs
from labelwright.llm.periodic_runs import (
    find_periodic_runs,
    most_repeated_run,
    find_symbol_runs,
)
from labelwright.llm.suffix_arrays import find_repeated_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    make_document_rows,
    generate_text,
)

REPEATED_UNITS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)),
    max_size=6,
)
SEQUENCES = st.builds(
    lambda units, repeats: [x for unit, n in units for x in unit * n] * repeats,
    REPEATED_UNITS,
    st.integers(1, 3),
)


def reference_periodic_runs(words, min_words=24, min_periods=3):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_periods + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_periods * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@given(SEQUENCES, st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_repeated_suffixes_are_sorted_with_lcp_lengths(sequence, min_lcp):
    symbols = [*sequence, -1]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp = [
        0,
        *(
            len(commonprefix([symbols[a:], symbols[b:]]))
            for a, b in zip(suffix_array, suffix_array[1:])
        ),
        0,
    ]
    lcp = [length if length >= min_lcp else 0 for length in lcp]
    expected = [
        (start, lcp[rank])
        for rank, start in enumerate(suffix_array)
        if lcp[rank] or lcp[rank + 1]
    ]
    assert list(zip(*find_repeated_suffixes(np.array(symbols), min_lcp))) == expected


@given(SEQUENCES, st.integers(1, 6), st.integers(1, 3))
@settings(deadline=None, max_examples=150)
def test_each_nearby_maximal_pair_is_returned_once(sequence, min_length, min_overlaps):
    symbols = [*sequence[:90], -1]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if symbols[a - 1] != symbols[b - 1]
    ]
    pairs = [(a, b, len(commonprefix([symbols[a:], symbols[b:]]))) for a, b in pairs]
    expected = [
        (a, b, length)
        for a, b, length in pairs
        if length >= max(min_length, min_overlaps * (b - a))
    ]
    assert (
        sorted(find_nearby_maximal_pairs(np.array(symbols), min_length, min_overlaps))
        == expected
    )


@given(SEQUENCES, st.integers(2, 26), st.integers(2, 4))
@settings(deadline=None, max_examples=400)
def test_symbol_runs_match_brute_force(sequence, min_words, min_periods):
    actual = find_symbol_runs(np.array([*sequence, -1]), min_words, min_periods)
    assert list(map(tuple, actual.tolist())) == reference_periodic_runs(
        sequence, min_words, min_periods
    )


def test_document_runs_match_reference_on_edge_case_rows(spark):
    line = generate_text(9, 1)
    texts = [
        *("ha " * count for count in (23, 24)),
        *(" ".join((line.split() * 4)[:count]) for count in (26, 27)),
        f"{generate_text(5, 2)}\t" + f"{line}\r\n" * 7 + generate_text(5, 3),
        ("x " * 30 + "y z " * 14 + "end\n") * 3,
        "Ha ha " * 12,
        "ha " * 40,
        fibonacci_word(700),
        f"{generate_text(2000, 4)} " * 3,
    ]
    rows = [*make_document_rows(texts), *EDGE_CASE_ROWS]
    expected = Counter()
    for doc_id, text, _ in rows:
        words = split_on_whitespace(text)
        runs = reference_periodic_runs(words)
        expected[
            doc_id, len(words), tuple(runs), reference_collapse_runs(words, runs)
        ] += 1
    actual = find_periodic_runs(documents(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.collapsed)
            for row in actual
        )
        == expected
    )
    assert [len(row.runs) for row in actual[:8]] == [0, 1, 0, 1, 1, 7, 1, 0]


def test_runs_do_not_cross_document_boundaries(spark):
    runs_df = find_periodic_runs(documents(spark, make_document_rows(["ha " * 20] * 9)))
    assert all(not row.runs for row in runs_df.collect())


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    runs_df = find_periodic_runs(
        documents(
            spark, make_document_rows(["a b c " * 9 + "d e " * 24 + "f " * 24, "none"])
        )
    )
    assert [
        run and tuple(run) for (run,) in runs_df.select(most_repeated_run()).collect()
    ] == [(27, 48, 2), None]


@pytest.mark.parametrize("kind", ["one word", "sparse matrix", "numbered lines"])
def test_runtime_is_near_linear_on_degenerate_input(kind):
    def measure_cpu_time(size):
        rng = random.Random(0)
        symbols = {
            "one word": [0] * size,
            "sparse matrix": [
                rng.randrange(1000) if rng.random() < 0.02 else 0 for _ in range(size)
            ],
            "numbered lines": [i % 20 or i + 20 for i in range(size)],
        }[kind]
        start = time.process_time()
        find_symbol_runs(np.array([*symbols, -1]), 24, 3)
        return time.process_time() - start

    assert measure_cpu_time(80_000) < 30 * measure_cpu_time(10_000)


def test_handles_empty_input_and_rejects_invalid_min_periods(spark):
    assert find_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, []), min_periods=1)
