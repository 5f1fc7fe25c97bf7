"""Test the containment join and the license scan against brute-force reference implementations."""

import random
import re
from collections import Counter

import pytest

from labelwright.llm.containment_join import containment_join
from labelwright.llm.license_templates import PHRASES, TEMPLATES
from labelwright.llm.licenses import find_license_blocks, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import collect_row_counts

# Synthetic documents mapped to their expected license labels.
NOTICES = {
    f"Released UNDER the MIT-License. {generate_text(300, 1)} cc_by_nc, under the mit license": [
        "cc-by-nc",
        "mit",
    ],
    f"{generate_text(50_000, 2)}\nApache License,\nVersion 2.0. All rights reserved.": [
        "all-rights-reserved",
        "apache-2",
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU General Public License version 2 or GNU General Public License version 3": [
        "gpl-2",
        "gpl-3",
    ],
    generate_text(25, 3) + " " + TEMPLATES[1].text.replace("person", "human"): ["mit"],
    "under the mit licenseé or under the": [],
    "mit license; the reserved seats are for all who know their rights": [],
}
ROWS = make_document_rows(NOTICES) + make_document_rows(NOTICES)[:1] + EDGE_CASE_ROWS


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def get_bigrams(words):
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [
        set(rng.choices(range(25), range(1, 26), k=rng.randint(0, 12)))
        for _ in range(30)
    ] + [set(range(25))]
    rows = [
        (row_id, list(set(rng.choices(range(25), range(1, 26), k=rng.randint(0, 30)))))
        for row_id in range(300)
    ]
    tokens_df = spark.createDataFrame(rows, "row int, tokens array<int>").coalesce(2)
    matches_df = containment_join(tokens_df, templates, threshold)
    scored_pairs = [
        (row_id, template_id, len(template.intersection(tokens)) / len(template))
        for row_id, tokens in rows
        for template_id, template in enumerate(templates)
        if template
    ]
    assert collect_row_counts(matches_df) == Counter(
        pair for pair in scored_pairs if pair[2] >= threshold
    )


def test_finds_all_blocks_matching_a_template(spark):
    stride = max(len(tokenize(template.text)) for template in TEMPLATES)
    template_bigrams = [get_bigrams(tokenize(template.text)) for template in TEMPLATES]
    expected = Counter()
    for doc_id, text, _ in ROWS:
        words = tokenize(text)
        for start in range(0, len(words), stride):
            block_bigrams = get_bigrams(words[start : start + 2 * stride + 1])
            scores = (
                len(bigrams & block_bigrams) / len(bigrams)
                for bigrams in template_bigrams
            )
            expected.update(
                (doc_id, start, template_id, score)
                for template_id, score in enumerate(scores)
                if score >= 0.8
            )
    assert (
        collect_row_counts(find_license_blocks(documents(spark, ROWS)).drop("label"))
        == expected
    )


def test_scan_returns_phrase_matches_and_labels_per_row(spark):
    expected = []
    for doc_id, text, _ in ROWS:
        words = tokenize(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        base_labels = sorted({label for _, label in matches})
        match_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *match_bounds,
                base_labels,
                NOTICES.get(text, []),
            )
        )
    actual = scan_licenses(documents(spark, ROWS)).collect()
    assert sorted((tuple(row)[:-1] for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert all(
        0.8 <= row.score <= 1 if row.labels else row.score == 0 for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
