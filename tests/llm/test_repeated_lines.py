"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from labelwright.llm import jobs, jobs_sql, repeated_lines
from labelwright.llm.repeated_lines import (
    LineDedupRules,
    build_keep_bitmaps,
    remove_repeated_lines,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
    recording,
)
from tests.support import assert_same_table

FOOTER = "All rights reserved by the owners of this Élan site"


def reference_remove_lines(rows, rules):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add((doc_id, text or ""))
    sort_sign = -1 if rules.keep_last else 1
    canonical_doc_by_line = {
        line: min(docs, key=lambda doc: (doc[0] is None, sort_sign * (doc[0] or 0)))
        for line, docs in docs_by_line.items()
        if len(line) >= rules.min_characters and len(docs) >= rules.min_documents
    }
    results = Counter()
    for doc_id, text, _ in rows:
        doc_key, lines = (doc_id, text or ""), (text or "").split("\n")
        keep_mask = [
            canonical_doc_by_line.get(normalize_line(line), doc_key) == doc_key
            for line in lines
        ]
        run_lengths = [0] * (not keep_mask[0]) + [
            len(list(run)) for _, run in groupby(keep_mask)
        ]
        kept_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        results[
            doc_id,
            len(lines),
            keep_mask.count(False),
            tuple(run_lengths[: len(run_lengths) // 2 * 2]),
            kept_text,
        ] += 1
    return results


def collect_results(df):
    return Counter((*row[:3], tuple(row.keep), row.text) for row in df.collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    shared_lines = [generate_text(12, seed) for seed in range(60)] + [
        "é" * 39,
        "é" * 40,
        "",
        "short",
    ]
    footer_variants = [
        FOOTER,
        FOOTER.lower(),
        f" \t{FOOTER}\r",
        FOOTER.replace("All", "ALL"),
        f" {FOOTER}",
    ]
    texts = [
        rng.choices(shared_lines, k=rng.randrange(6))
        + rng.choices(footer_variants, k=rng.randrange(3))
        for _ in range(120)
    ]
    texts = ["\n".join(rng.sample(lines, len(lines))) for lines in texts]
    long_text = "\n".join(rng.choice([FOOTER, FOOTER, str(i)]) for i in range(3000))
    return [
        *make_document_rows([*texts[:50], long_text, *texts[50:]]),
        *EDGE_CASE_ROWS,
        (None, FOOTER, None),
        *[(-9, FOOTER, "")] * 6,
    ]


@pytest.fixture(scope="module")
def finely_cut(spark):
    """Return a session that spreads a line's occurrences across many partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "23")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return session


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupRules(),
        LineDedupRules(keep_last=True),
        LineDedupRules(0, 2),
        LineDedupRules(40, 50),
    ],
    ids=str,
)
def test_matches_reference_across_partition_and_batch_boundaries(
    finely_cut, rows, rules
):
    expected = reference_remove_lines(rows, rules)
    assert any(n_dropped for _, _, n_dropped, *_ in expected)
    assert (
        collect_results(remove_repeated_lines(documents(finely_cut, rows), rules))
        == expected
    )


def test_counts_documents_by_distinct_id_and_text(spark):
    assert build_keep_bitmaps(
        documents(spark, [(1, FOOTER, "a")] * 9 + [(2, FOOTER, "a")])
    ).isEmpty()
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, f"{i}\n{FOOTER}", "a") for i in range(5)])
    )
    assert [row.keep for row in bitmaps_df.collect()] == [[1, 1]] * 4


def test_hot_key_does_not_skew_partitions(finely_cut, monkeypatch):
    docs_df = finely_cut.range(2300).select(
        col("id").alias("doc_id"), lit(FOOTER).alias("text")
    )
    with recording(monkeypatch, repeated_lines, "_stream") as recorded_dfs:
        assert build_keep_bitmaps(docs_df).count() == 2299
    range_partitioned_df, boundary_df = recorded_dfs
    assert (
        range_partitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    assert boundary_df.count() <= 23


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(jobs_sql.DEDUPLICATED_LINES).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(jobs.repeated_line_removal(spark, sample_dir).toArrow(), expected)
