"""Predefined corpus jobs. Each takes a Spark session and a data directory and applies one operator to a full table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    length,
    make_valid_utf8,
    sha2,
    size,
)

from labelwright.llm.decontamination import flag_contamination
from labelwright.llm.licenses import scan_licenses
from labelwright.llm.main_text import extract_main_text, fit_block_labeller
from labelwright.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from labelwright.llm.near_duplicates import find_near_duplicate_groups
from labelwright.llm.periodic_runs import find_periodic_runs
from labelwright.llm.pseudo_likelihood import fit_window_model, score_documents
from labelwright.llm.quality import fit_quality_model, score_quality
from labelwright.llm.repeated_lines import LineDedupRules, remove_repeated_lines
from labelwright.llm.repeated_passages import remove_repeated_passages
from labelwright.llm.spelling_variants import group_spelling_variants, extract_words
from labelwright.llm.token_files import read_token_files, write_token_files
from labelwright.llm.warc import read_pages, write_archives
from labelwright.session import new_scratch_path

TABLES = ("documents", "pages", "labels", "benchmark")

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
LONG_PASSAGE_WORDS = 51
BOILERPLATE_LINES = LineDedupRules(min_characters=40, min_documents=5, keep_last=True)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``TABLES`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE, MIX_MAX_EPOCHS
    )


def standard_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer vocabulary path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_standard_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_dir: str | None = None,
    order_by: str = "doc_id",
) -> None:
    """Write token files to a new ``folder`` using the ``standard_tokenizer``."""
    write_token_files(
        docs, folder, standard_tokenizer(tokenizer_dir), END_ID, order_by=order_by
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked window model on all documents and use it to score each one."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, fit_window_model(docs))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_kept_blocks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in the standard mix, along with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions by name (the base labels) or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    folder = output_dir or new_scratch_path(spark, "tokens")
    write_standard_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_dir
    )
    return read_token_files(spark, folder, with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and predict whether to keep each document."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return per-document removal counts, the remaining text and its digest.

    Characters split by a removal become U+FFFD in the text. ``has_repeats`` is also set if a passage of more than
    50 words is duplicated, even when it has too few bytes to be removed.
    """
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=LONG_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
        (size("spans") + col("n_repeated_words") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("kept_text"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def page_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record type and payload digest."""
    folder = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    pages = read_pages(spark, folder, with_payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def run_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus vocabulary to its more frequent spelling."""
    return group_spelling_variants(
        extract_words(read_table(spark, data_dir, "documents"))
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each boilerplate line only in its last document, and return line counts and cleaned text digests."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), BOILERPLATE_LINES
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with each run collapsed to a single period."""
    return find_periodic_runs(read_table(spark, data_dir, "documents"))
