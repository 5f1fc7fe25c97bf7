"""Test the built-in jobs and the corpus pipeline on a small dataset with edge cases and injected bad records."""

from collections import Counter
from hashlib import sha256
from pathlib import Path
from shutil import copytree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from labelwright.llm import jobs
from labelwright.llm.license_templates import PHRASES
from labelwright.llm.token_files import read_token_files
from labelwright.session import shared_folder
from labelwright.sources.stored import StoredTable
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.llm.test_licenses import tokenize
from tests.llm.test_near_duplicates import reference_simhash
from tests.llm.test_repeated_passages import reference_remove_passages
from tests.support import collect_row_counts

COPY, NEAR_COPY, LEAK, JUNK = range(1001, 1005)

EXPECTED_COLUMNS = {
    jobs.pseudo_likelihood_scores: "doc_id n_tokens log_pseudo_likelihood pseudo_perplexity",
    jobs.page_main_text: "page_id url text n_chars n_blocks n_kept_blocks",
    jobs.source_mix: "doc_id size source_size target taken source slots",
    jobs.benchmark_contamination: "doc_id contaminated n_items item_id similarity",
    jobs.license_labels: "doc_id n_words n_base first_word last_word base_labels labels score",
    jobs.token_id_files: "doc_id start n_tokens ids_crc32",
    jobs.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality_probability"
    ),
    jobs.repeated_passage_removal: (
        "doc_id n_bytes n_removed n_spans kept_sha256 n_repeated_words has_repeats kept_text"
    ),
    jobs.near_duplicate_components: "doc_id fingerprint component_id",
    jobs.page_archives: "page_id payload_bytes payload_digest record_type refers_to",
    jobs.repeated_line_removal: "doc_id n_lines n_dropped kept_sha256",
    jobs.periodic_runs: "doc_id n_words runs collapsed",
}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(data_root / f"sf0.001/{name}.parquet")
        for name in jobs.TABLES
    }
    docs = tables["documents"].select(DOCUMENT_SCHEMA.names)
    high_quality_ids = {
        label["doc_id"] for label in tables["labels"].to_pylist() if label["quality"]
    }
    longest, second_longest, *_ = sorted(
        (row["text"] for row in docs.to_pylist() if row["doc_id"] in high_quality_ids),
        key=len,
    )[::-1]
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    # Synthetic documents that the pipeline stages must filter out.
    junk_text = second_longest.replace(" ", "### ")
    injected_docs = {
        COPY: longest,
        NEAR_COPY: f"{longest} end",
        LEAK: f"{second_longest[:900]} {benchmark_text}",
        JUNK: junk_text,
    }
    extra_rows = [
        dict(zip(DOCUMENT_SCHEMA.names, row))
        for row in [*EDGE_CASE_ROWS, *((*row, "a") for row in injected_docs.items())]
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(extra_rows, DOCUMENT_SCHEMA)])
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat(name, len(docs)))
    edge_case_pages = [
        {"page_id": page_id, "url": url, "html": text and f"<article>{text}"}
        for page_id, text, url in EDGE_CASE_ROWS
    ]
    pages = pa.concat_tables(
        [tables["pages"], pa.Table.from_pylist(edge_case_pages, tables["pages"].schema)]
    )
    for name, table in (tables | {"documents": docs, "pages": pages}).items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir, background):
    return {
        job: background.submit(lambda job: job(spark, data_dir).toArrow(), job)
        for job in EXPECTED_COLUMNS
    }


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row(job, results, data_dir):
    result = results[job].result()
    columns = EXPECTED_COLUMNS[job].split()
    input_table = pq.read_table(
        f"{data_dir}/{'pages' if 'page_id' in columns else 'documents'}.parquet"
    )
    assert result.schema.names == columns and pa.int32() not in result.schema.types
    assert Counter(result[0].to_pylist()) == Counter(input_table[0].to_pylist())


def test_digest_columns_match_reference(results, data_dir):
    def count_result_rows(job, *columns):
        table = results[job].result()
        return Counter(
            zip(*(table.select(columns) if columns else table).to_pydict().values())
        )

    def match_license_phrases(text):
        padded_text = f" {'  '.join(tokenize(text))} "
        counts = {
            label: padded_text.count(f" {phrase.replace(' ', '  ')} ")
            for phrase, label in PHRASES.items()
        }
        return sum(counts.values()), ",".join(
            sorted(label for label, count in counts.items() if count)
        )

    rows = list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet")
            .select(DOCUMENT_SCHEMA.names)
            .to_pydict()
            .values()
        )
    )
    assert count_result_rows(
        jobs.repeated_passage_removal,
        *EXPECTED_COLUMNS[jobs.repeated_passage_removal].split()[:5],
    ) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_passages(
            rows, 400
        ).elements()
    )
    expected_fingerprints = Counter(
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text, _ in rows
    )
    assert (
        count_result_rows(jobs.near_duplicate_components, "doc_id", "fingerprint")
        == expected_fingerprints
    )
    expected_labels = Counter(
        (doc_id, *match_license_phrases(text)) for doc_id, text, _ in rows
    )
    assert (
        count_result_rows(jobs.license_labels, "doc_id", "n_base", "base_labels")
        == expected_labels
    )


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            collect_row_counts(docs)
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    encoded_counts = collect_row_counts(encoded_df, "doc_id")
    scheduled_rows = sorted(stage_inputs[-1], key=lambda row: row[-1])
    assert [row.doc_id for row in encoded_df.orderBy("start").collect()] == [
        row[0] for row in scheduled_rows
    ]
    stage_inputs[-1] = Counter(row[:-1] for row in scheduled_rows)
    assert all(
        set(downstream) <= set(upstream)
        for upstream, downstream in zip(stage_inputs, stage_inputs[1:])
    )
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(row[0] for row in rows.elements()) for rows in stage_inputs
    )
    assert {JUNK, 901, 902} <= set(raw - filtered)
    assert {COPY, NEAR_COPY} <= set(filtered - deduplicated)
    assert LEAK in deduplicated - decontaminated and len(decontaminated) > 0.6 * len(
        raw
    )
    assert (
        max(stage_inputs[-1].values()) == 2 and mixed.total() > decontaminated.total()
    )
    assert encoded_counts == {(doc_id,): count for doc_id, count in mixed.items()}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    def list_step_dirs():
        return set(Path(shared_folder(spark)).glob("*/step-*"))

    first_stage, *_, last_stage = corpus_pipeline.STAGES
    initial_step_dirs = list_step_dirs()
    data_dir = copytree(data_dir, f"{tmp_path}/input")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
        patch.setattr(corpus_pipeline, "read_token_files", interrupt)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("quality", interrupt), last_stage])
    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert list_step_dirs() == initial_step_dirs
    assert collect_row_counts(encoded_df, "doc_id") == collect_row_counts(
        StoredTable(spark, tmp_path / "quality").read(), "doc_id"
    )
    assert collect_row_counts(encoded_df) == collect_row_counts(
        read_token_files(spark, f"{tmp_path}/tokens/current", with_ids=False)
    )

    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet")[1:],
        f"{data_dir}/documents.parquet",
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))


def test_all_stages_handle_empty_input(spark, data_dir, background):
    empty_df = jobs.read_table(spark, data_dir, "documents").limit(0)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert all(
        background.map(lambda stage: stage(spark, empty_df, data_dir).isEmpty(), stages)
    )
