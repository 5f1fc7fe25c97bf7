"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return rows
of their input and preserve any extra columns, regardless of name. The mixing stage also sets ``mix_position``.
Every stage processes texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from labelwright.llm import jobs, near_duplicates, quality
from labelwright.llm.decontamination import MatchSettings, drop_contaminated
from labelwright.llm.frames import eager_shuffle_cleanup
from labelwright.llm.jobs import read_table, standard_mix, write_standard_tokens
from labelwright.llm.near_duplicates import drop_near_duplicates
from labelwright.llm.quality import fit_quality_model, filter_by_quality
from labelwright.llm.token_files import read_token_files
from labelwright.session import discarding_steps, new_scratch_path
from labelwright.sources.stored import StoredTable, replace_current_version

MIX_POSITION = "mix_position"
INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows failing the rules or classifier, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id (nulls last). Texts without words form a single group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row every time the mix samples it (at most twice), along with its position in the schedule.

    Null is treated as its own source, duplicate rows count separately, and texts without words are dropped.
    """
    return standard_mix(docs).whole_documents(docs, MIX_POSITION)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return each row's location, length and checksum. Null text encodes to the end id only.

    All rows, including duplicates, are written in mix order, or by id if they were not mixed. The files are
    published to ``<token_dir>/current`` once complete. ``token_dir`` defaults to a new shared directory.
    """
    write = partial(
        write_standard_tokens,
        docs,
        order_by=MIX_POSITION if MIX_POSITION in docs.columns else "doc_id",
    )
    current_dir = replace_current_version(
        spark, token_dir or new_scratch_path(spark, "tokens"), write
    )
    return read_token_files(spark, current_dir, with_ids=False)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage to read.

    ``output_dir`` holds one ``StoredTable`` per stage, plus the token files under ``tokens``. Given the directory of an
    interrupted run, the pipeline resumes after the last completed stage, unless the input files or settings changed.
    Each stage's intermediate tables are deleted when it ends.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_version = _compute_input_checksum(spark, sf_dir)
    for name, stage in STAGES:
        table, lineage = (
            StoredTable(spark, f"{output_dir}/{subdir}")
            for subdir in (name, f"receipts/{name}")
        )
        if not (
            lineage.exists()
            and table.exists()
            and lineage.read().first() == (input_version, _get_table_version(table))
        ):
            stage_kwargs = (
                {"token_dir": f"{output_dir}/tokens"} if stage is encode else {}
            )
            with discarding_steps(spark):
                result = stage(spark, docs, sf_dir, **stage_kwargs)
                with eager_shuffle_cleanup(spark):
                    table.replace(result)
            lineage_cols = lit(input_version).alias("made_from"), lit(
                _get_table_version(table)
            ).alias("version")
            lineage.replace(spark.range(0, 1, 1, 1).select(*lineage_cols))
        docs = table.read()
        input_version = _get_table_version(table)
    return docs


def _get_table_version(table: StoredTable) -> str:
    return table.current()[0].path.rpartition("/")[2]


def _compute_input_checksum(spark: SparkSession, sf_dir: str) -> str:
    """Return a checksum of the input files' paths, sizes and modification times, followed by the stage settings."""
    paths = [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    checksum = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    settings = [
        (
            quality.MIN_WORDS,
            quality.REPEAT_WINDOW,
            quality.MAX_REPEAT_PERCENT,
            quality.MIN_PROBABILITY,
        ),
        (near_duplicates.SHINGLE_WORDS, near_duplicates.MAX_DISTANCE),
        MatchSettings(),
        (jobs.MIX_WEIGHTS, jobs.MIX_SCALE, jobs.MIX_MAX_EPOCHS),
        (jobs.standard_tokenizer(), jobs.END_ID),
    ]
    return f"{checksum} {settings}"
