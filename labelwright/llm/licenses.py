"""Licence scanning using exact phrase matching and a set-similarity join of text blocks with licence templates.

Each text is split into overlapping blocks twice as long as the longest template, so any notice fits entirely within
one block regardless of line wrapping. Blocks and templates are tokenized into word bigrams, which, unlike single
words, are unlikely to match a notice by chance.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from labelwright.llm.arrays import to_list_array, counts_to_offsets
from labelwright.llm.batches import map_texts
from labelwright.llm.containment_join import containment_join
from labelwright.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from labelwright.llm.words import ALPHANUMERIC, TokenizedTexts
from labelwright.operators.scaling import materialize

MIN_CONTAINMENT = 0.8

_SCAN_SCHEMA = (
    "n_words long, phrases array<struct<first_word: long, label: string>>, "
    "blocks array<struct<first_word: long, tokens: array<int>>>"
)


class _LicenseScan:
    """Scans the texts in a single pass and joins their blocks with the licence templates."""

    def __init__(
        self,
        docs: DataFrame,
        phrases: Mapping[str, str],
        templates: Sequence[LicenseTemplate],
        threshold: float,
    ) -> None:
        template_words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        bigrams, starts = template_words.shingles(2)
        vocabulary, tokens = np.unique(bigrams, return_inverse=True)
        token_sets = [
            set(ids.tolist())
            for ids in np.split(
                tokens, starts.searchsorted(template_words.bounds[1:-1])
            )
        ]
        stride = int(template_words.counts.max(initial=1))
        hashed_phrases = [
            (_tokenize(pa.array([phrase])).hashes, label)
            for phrase, label in phrases.items()
        ]

        def scan_batch(texts: pa.Array) -> dict:
            words = _tokenize(texts)
            matches = _find_phrase_matches(words, hashed_phrases)
            blocks = _build_token_blocks(words, vocabulary, stride)
            return {"n_words": words.counts, "phrases": matches, "blocks": blocks}

        # Row ids distinguish duplicate rows. Materialize them immediately so they cannot change on a retry.
        self.rows = materialize(
            map_texts(docs, scan_batch, _SCAN_SCHEMA).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        block_matches = containment_join(
            self.rows.select("row", "doc_id", inline("blocks")), token_sets, threshold
        )
        lookups = {
            name: lit([getattr(template, name) for template in templates])
            for name in ("label", "family")
        }
        self.matches = block_matches.withColumns(
            {
                name: values.cast("array<string>")[col("template")]
                for name, values in lookups.items()
            }
        )


def find_license_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``first_word``, ``template``, ``label`` and ``containment`` for each block-template match.

    A block matches if it contains at least ``threshold`` of the template's distinct bigrams. See ``scan_licenses``.
    """
    matches = _LicenseScan(docs, {}, templates, threshold).matches
    return matches.select("doc_id", "first_word", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Detect the licences named or quoted anywhere in each row's ``text``.

    Words are runs of letters and digits, with A-Z lower-cased. ``n_phrases`` counts the matches of ``phrases``,
    ``first_word`` and ``last_word`` are the word offsets of the first and last match, and ``phrase_labels`` lists
    their labels. ``labels`` also includes the best-matching label in each family of ``templates`` that a block matches.
    ``score`` is 1 if a phrase matches, otherwise the highest template containment, or 0 if nothing matches.

    A null or empty text has no words, no labels and null offsets. Tied templates are all reported. Duplicate rows
    and rows that share an id, including a null id, each get their own result. Other columns are ignored regardless
    of name, and empty input returns no rows.
    """
    scan = _LicenseScan(docs, phrases, templates, threshold)
    scores = scan.matches.groupBy("row", "family", "label").agg(
        F.max("containment").alias("containment")
    )
    scores = scores.withColumn(
        "best", F.max("containment").over(Window.partitionBy("row", "family"))
    )
    best_matches = scores.filter("containment = best").groupBy("row")
    best_matches = best_matches.agg(
        collect_set("label").alias("quoted"), F.max("containment").alias("containment")
    )
    phrase_labels = col("phrases.label")
    return scan.rows.join(best_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size(phrase_labels).cast("long").alias("n_phrases"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        _as_sorted_set(phrase_labels).alias("phrase_labels"),
        _as_sorted_set(concat(phrase_labels, coalesce("quoted", phrase_labels))).alias(
            "labels"
        ),
        when(size(phrase_labels) > 0, 1.0)
        .otherwise(coalesce("containment", lit(0.0)))
        .alias("score"),
    )


def _as_sorted_set(labels: Column) -> Column:
    return sort_array(array_distinct(labels))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)


def _find_phrase_matches(
    words: TokenizedTexts, phrases: list[tuple[np.ndarray, str]]
) -> pa.ListArray:
    """Return the word offset and label of every phrase match in each text. Phrases are given as word hashes."""
    matches = []
    for hashes, label in phrases:
        starts = np.flatnonzero(words.hashes == hashes[0])
        starts = starts[starts + len(hashes) <= words.bounds[words.rows[starts] + 1]]
        for offset, word_hash in enumerate(hashes):
            starts = starts[words.hashes[starts + offset] == word_hash]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts, labels = np.array([start for start, _ in matches], int), pa.array(
        [label for _, label in matches], pa.string()
    )
    rows = words.rows[starts]
    match_structs = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], labels], ["first_word", "label"]
    )
    return to_list_array(match_structs, np.bincount(rows, minlength=len(words.counts)))


def _build_token_blocks(
    words: TokenizedTexts, vocabulary: np.ndarray, stride: int
) -> pa.ListArray:
    """Return each text's blocks that contain template tokens, keeping only those, as no others affect containment.

    A block starts every ``stride`` words and covers the bigrams that start within two strides.
    """
    bigrams, starts = words.shingles(2)
    prefix_filter = (
        np.bincount((vocabulary >> 48).view(np.int64), minlength=1 << 16) > 0
    )
    match_indices = np.flatnonzero(prefix_filter.take((bigrams >> 48).view(np.int64)))
    match_indices = match_indices[np.isin(bigrams[match_indices], vocabulary)]
    tokens, rows = (
        vocabulary.searchsorted(bigrams[match_indices]),
        words.rows[starts[match_indices]],
    )
    stride_indices = (starts[match_indices] - words.bounds[rows]) // stride

    block_bounds = counts_to_offsets(words.counts // stride + 1)
    width = len(vocabulary) + 1
    keys = np.unique(
        [
            (block_bounds[rows] + np.maximum(stride_indices - lag, 0)) * width + tokens
            for lag in (0, 1)
        ]
    )
    blocks, sizes = np.unique(keys // width, return_counts=True)
    rows = block_bounds.searchsorted(blocks, "right") - 1
    columns = [
        (blocks - block_bounds[rows]) * stride,
        to_list_array((keys % width).astype(np.int32), sizes),
    ]
    blocks = pa.StructArray.from_arrays(columns, ["first_word", "tokens"])
    return to_list_array(blocks, np.bincount(rows, minlength=len(words.counts)))
