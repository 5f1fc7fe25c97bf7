"""Test the heuristic quality rules against a Python reference, and evaluate the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, repeat, when, xxhash64

from labelwright.llm.jobs import read_table
from labelwright.llm.learning import sigmoid
from labelwright.llm.quality import (
    FEATURE_BITS,
    fit_quality_model,
    score_quality,
    filter_by_quality,
    platt_scaling,
)
from labelwright.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import collect_row_counts

# Synthetic low-quality texts, and boundary cases on either side of the rule thresholds.
TEXTS = [
    "a #b\n\na #b\n \na #b \na #b\n \n<|>",
    "spam " * 50,
    generate_text(19, 1),
    generate_text(20, 1),
    f"{generate_text(15, 2)} {generate_text(70, 3)} {generate_text(15, 2)}",
    f"{generate_text(15, 2)} {generate_text(69, 3)} {generate_text(15, 2)}",
]
ROWS = make_document_rows(TEXTS) + EDGE_CASE_ROWS


def reference_quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def labels(spark, sample_dir):
    return read_table(spark, sample_dir, "labels")


@pytest.fixture(scope="module")
def model(spark, sample_dir, labels):
    train_labels_df = labels.withColumn(
        "quality", when(col("doc_id") < 600, col("quality"))
    )
    return fit_quality_model(
        read_table(spark, sample_dir, "documents"), train_labels_df
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(
    spark, sample_dir, labels, model
):
    scored_df = score_quality(read_table(spark, sample_dir, "documents"), model).join(
        labels, "doc_id"
    )
    held_out = scored_df.where("doc_id >= 600 AND NOT base_failed").toPandas()
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
    assert ((held_out.quality_probability - held_out.quality) ** 2).mean() < 0.02


def test_oversized_documents_sampled_first_do_not_exhaust_sample_budget(
    spark, sample_dir, labels
):
    docs_df = read_table(spark, sample_dir, "documents")
    first_sampled = (
        labels.orderBy(xxhash64("doc_id", col("quality").cast("int")))
        .limit(2)
        .collect()
    )
    is_oversized = col("doc_id").isin([row.doc_id for row in first_sampled])
    train_df = docs_df.withColumn(
        "text",
        when(is_oversized, repeat(lit("a word "), 1 << 20)).otherwise(col("text")),
    )
    scored_df = (
        score_quality(docs_df, fit_quality_model(train_df, labels))
        .join(labels, "doc_id")
        .where("NOT base_failed")
    )
    assert scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).orderBy(
        "quality"
    ).collect() == [
        (0, pytest.approx(0, abs=0.1)),
        (1, pytest.approx(1, abs=0.01)),
    ]


def test_batched_probabilities_match_per_text_reference(model):
    def reference_probability(text):
        padded_bytes = f"\n{text}\n".encode()
        tokenized = TokenizedTexts(pa.array([text]))
        trigrams = (
            int.from_bytes(padded_bytes[start : start + 3], "little")
            for start in range(len(padded_bytes) - 2)
        )
        counts = Counter(
            trigram * 0x9E3779B1 % 2**32 >> 32 - FEATURE_BITS for trigram in trigrams
        )
        counts.update(
            value >> 64 - FEATURE_BITS
            for width in (1, 2)
            for value in tokenized.shingles(width)[0].tolist()
        )
        margin = sum(
            float(model.weights[bucket]) * (count / counts.total()) ** 0.5
            for bucket, count in counts.items()
        )
        return 1 / (1 + np.exp(-model.slope * margin - model.intercept))

    texts = ["", *TEXTS]
    assert model.probabilities(TokenizedTexts(pa.array(texts))) == pytest.approx(
        list(map(reference_probability, texts)), abs=1e-5
    )


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = 8 * rng.standard_normal(20_000)
    true_labels = rng.random(len(margins)) < sigmoid(0.25 * margins - 1)
    assert platt_scaling(margins, true_labels) == pytest.approx((0.25, -1), abs=0.05)


def test_scores_and_filters_edge_case_rows(spark, model):
    docs_df = documents(spark, ROWS)
    scored_rows = score_quality(docs_df, model).collect()
    assert [tuple(row)[:7] for row in scored_rows] == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text, _ in ROWS
    ]
    assert all(
        row.kept == (not row.base_failed and row.quality_probability >= 0.5)
        for row in scored_rows
    )
    expected_rows = [
        row for row, scored_row in zip(ROWS, scored_rows) if scored_row.kept
    ]
    assert expected_rows and collect_row_counts(
        filter_by_quality(docs_df, model)
    ) == collect_row_counts(documents(spark, expected_rows))


def test_falls_back_to_rules_without_labels(spark, labels, caplog):
    docs_df = documents(spark, ROWS)
    untrained_model = fit_quality_model(docs_df, labels.limit(0))
    assert "No quality model" in caplog.text
    assert all(
        row.kept != row.base_failed
        for row in score_quality(docs_df, untrained_model).collect()
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()
