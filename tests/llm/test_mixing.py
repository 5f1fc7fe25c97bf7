"""Test source mixing targets against exact fractions, and check that the schedule is balanced and complete."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pandas as pd
import pytest

from labelwright.llm import mixing
from labelwright.llm.jobs import standard_mix
from labelwright.operators import scaling
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    generate_text,
    recording,
)
from tests.support import collect_row_counts

SOURCES = ["hot", "hot", "a", "b", "B", "é", None]
ROWS = [
    (doc_id, generate_text(20 + doc_id * 37 % 900, doc_id), SOURCES[doc_id % 7])
    for doc_id in range(210)
] + EDGE_CASE_ROWS
BLOCK_WORDS = 100


def compute_exact_targets(rows) -> dict:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_on_whitespace(text))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source or "")),
            cycle([3, 1, 2]),
        )
    )
    targets = {}
    word_budget = Fraction(3, 2) * sum(source_sizes.values())
    while True:
        words_per_weight = (word_budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def run_mix_sources(docs_df):
    return mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df, [3, 1, 2]), 1.5, 2, BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(documents(spark, ROWS))


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_sources_meet_targets_within_two_epochs(usage):
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in ROWS
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in compute_exact_targets(ROWS).items():
        source_rows = [row for row in usage if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5


def test_schedule_has_fixed_size_blocks_and_proportional_prefixes(mix):
    schedule = mix.schedule.toPandas().fillna({"source": "null"})
    slots = schedule.groupby(["slot", "source"]).n_words.sum().reset_index()
    assert slots.slot.is_unique
    assert (slots[slots.duplicated("source", keep="last")].n_words == BLOCK_WORDS).all()
    source_one_hot = pd.get_dummies(slots.source)
    assert (source_one_hot - source_one_hot.mean()).cumsum().abs().max().max() < 5


def test_whole_documents_preserve_columns_and_match_usage(spark, mix, usage):
    docs_df = documents(spark, ROWS)
    sampled_counts = collect_row_counts(mix.whole_documents(docs_df))
    words_by_doc = Counter()
    for row in usage:
        words_by_doc[row.doc_id, row.size] += row.taken
    assert set(sampled_counts) <= set(collect_row_counts(docs_df))
    assert {
        (row[0], len(split_on_whitespace(row[1]))): count
        for row, count in sampled_counts.items()
    } == {
        key: int(n_words / key[1] + 0.5)
        for key, n_words in words_by_doc.items()
        if n_words and 2 * n_words >= key[1]
    }


def test_slots_match_van_der_corput_reference(mix, usage):
    block_counts = {
        source: -(-int(target + 0.5) // BLOCK_WORDS)
        for source, target in compute_exact_targets(ROWS).items()
    }
    block_sources = [
        source
        for source in [None, *sorted(block_counts.keys() - {None})]
        for _ in range(block_counts[source])
    ]
    n_slots = 1 << (len(block_sources) - 1).bit_length()
    expected = {}
    for slot in range(n_slots):
        point = sum(
            Fraction(slot >> bit & 1, 2 << bit) for bit in range(n_slots.bit_length())
        )
        if point * n_slots < len(block_sources):
            expected[slot] = block_sources[int(point * n_slots)]
    assert {(slot, row.source) for row in usage for slot in row.slots} == set(
        expected.items()
    )


def test_whole_document_offsets_follow_schedule_order(spark, mix, usage):
    scheduled_rows = mix.whole_documents(documents(spark, ROWS), "start").collect()
    slots = {(row.doc_id, slot) for row in usage for slot in row.slots}
    assert len({row.start for row in scheduled_rows}) == len(scheduled_rows)
    assert {(row.doc_id, row.start // BLOCK_WORDS) for row in scheduled_rows} <= slots


def test_mix_is_order_independent_and_uses_no_python_udfs(spark, usage, monkeypatch):
    with recording(monkeypatch, mixing, "materialize") as mixing_dfs, recording(
        monkeypatch, scaling, "materialize"
    ) as scaling_dfs:
        usage_df = run_mix_sources(documents(spark, ROWS[::-1]).repartition(5)).usage()
    assert sorted(map(repr, usage_df.collect())) == sorted(map(repr, usage))
    plans = " ".join(
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in [*mixing_dfs, *scaling_dfs, usage_df]
    )
    assert not any(name in plans for name in ("Python", "Pandas", "Arrow"))


def test_empty_input_returns_empty_mix(spark):
    assert standard_mix(documents(spark, [])).usage().isEmpty()
