"""Near-duplicate detection: group documents whose SimHash fingerprints are within a small Hamming distance."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from labelwright.llm.arrays import counts_to_offsets, expand_runs
from labelwright.llm.batches import map_texts, text_or_empty
from labelwright.llm.components import find_connected_components
from labelwright.llm.frames import deduplicate_by_key
from labelwright.llm.simhash import BitCounts
from labelwright.llm.vantage_trees import find_near_duplicate_edges
from labelwright.llm.words import TokenizedTexts
from labelwright.operators.scaling import join_lookup, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash from the XXH64 hashes of its shingles, including repeated shingles.

    A shingle is ``shingle_words`` whitespace-separated words with A-Z lower-cased, joined by spaces. A shorter text
    forms a single shingle, and a text without words has a fingerprint of zero.
    """
    normalised = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = TokenizedTexts(pa.array(normalised, pa.binary()))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    rows, offsets = expand_runs(shingle_counts)
    first_words = words.bounds[rows] + offsets
    last_words = np.minimum(first_words + shingle_words, words.bounds[rows + 1]) - 1
    data, digest = words.data, xxhash.xxh64_intdigest
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    hashes = np.array(
        [digest(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )
    return BitCounts(hashes).of_stretches(
        counts_to_offsets(shingle_counts)[:-1], shingle_counts
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_representative`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and that row is its representative. Fingerprints are deduplicated first, so duplicates
    add no search cost. Null and blank texts have fingerprint zero and link normally. Long texts are not truncated.
    Duplicate rows get identical results, and rows that share only an id are separate documents. Null ids sort
    last. Other columns are ignored regardless of name. Empty input returns no rows.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": compute_fingerprints(texts, shingle_words).view(np.int64)
        }

    key_cols = ["doc_id", xxhash64(text_or_empty()).alias("text_hash")]
    fingerprints = materialize(
        map_texts(docs, fingerprint_batch, "fingerprint long", keep=key_cols)
    )
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = join_lookup(nodes, roots, "fingerprint", "left").withColumn(
        "root", coalesce("parent", "fingerprint")
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    groups = join_lookup(
        components.select("fingerprint", "root"), representatives, "root"
    )
    return join_lookup(fingerprints, groups, "fingerprint").select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one representative row, with all its columns, for each group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_cols = ["id_hash", "text_hash"]
    representatives = (
        groups.filter("is_representative")
        .groupBy(xxhash64("doc_id").alias("id_hash"), "text_hash")
        .count()
    )
    representatives = materialize(representatives)
    rows = docs.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64(text_or_empty()).alias("text_hash"),
        struct("*").alias("row"),
    )
    return join_lookup(
        deduplicate_by_key(rows, key_cols, representatives.filter("count > 1")),
        representatives,
        key_cols,
        "left_semi",
    ).select("row.*")
