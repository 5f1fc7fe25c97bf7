"""Spelling variant grouping: map each rare spelling to a much more frequent word at edit distance one.

Neighbours are found by a ``sorted_scan`` of the vocabulary, which is split into *candidate lists* so that no task
needs all of it. A list holds the words of two consecutive lengths that are identical outside one range of positions,
and it yields exactly the pairs that first differ inside that range. The initial ranges are a word's two halves. If a
list is too large for a task, its range is halved again, which handles skew even when a third of all words share a
prefix. Each matching pair is found in exactly one list, and tasks return only counts and best neighbours, not pairs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    stack,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from labelwright.llm.arrays import is_group_start
from labelwright.llm.batches import text_or_empty
from labelwright.llm.frames import materialize_and_cleanup
from labelwright.llm.sorted_scan import SortedLists
from labelwright.operators.scaling import apply_per_block, join_lookup

# Words are runs of ASCII letters and characters from the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

WORDS_PER_TASK = 50_000
WIDEST_RANGE = 1024
QUERY_BATCH_SIZE = 1 << 14


def extract_words(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in each full text, lowercasing only A-Z.

    Null or empty texts produce no words. Rows are not deduplicated, null ids are preserved, and other columns are
    ignored regardless of name.
    """
    words = docs.select(
        "doc_id",
        explode(regexp_extract_all(text_or_empty(), lit(pattern), 0)).alias("word"),
    )
    is_ascii = octet_length("word") == F.length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(
        translate("word", CAPITALS, CAPITALS.lower())
    )
    return words.withColumn("word", lowercased)


def group_spelling_variants(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the vocabulary of column ``word``.

    The vocabulary contains words with at least ``min_length`` code points and a row count ``n`` of at least
    ``min_count``. ``n_near`` counts a word's neighbours: vocabulary words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbour, with ties broken by ascending code point order,
    provided its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the
    last word in the chain of forms, or the word itself if it has no form.

    Null words are ignored, as are other columns regardless of name. Words are compared without truncation.
    Empty input returns no rows. ``words_per_task`` only affects performance.
    """
    if min_ratio <= 1 or min_length < 1:
        raise ValueError(
            "min_ratio must exceed 1, so that chains of forms end, and min_length must be positive"
        )
    word_counts = (
        words.select("word")
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize_and_cleanup(word_counts.filter(col("n") >= min_count))
    meets_ratio = col("best_n") >= min_ratio * col("n")
    word_forms = vocabulary.join(
        summarize_similar_words(vocabulary, words_per_task), "word", "left"
    ).select(
        "word",
        when(meets_ratio, col("best")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(meets_ratio, col("best_n")).alias("form_n"),
    )
    word_forms = materialize_and_cleanup(word_forms)
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def summarize_similar_words(
    vocabulary: DataFrame, words_per_task: int = WORDS_PER_TASK
) -> DataFrame:
    """For each ``word`` with neighbours, return their number ``n_near`` and the most frequent (``best``, ``best_n``)."""
    candidates = _build_candidate_lists(vocabulary, words_per_task)
    partitioned = candidates.select(
        pmod("list", lit(candidates.count() // words_per_task + 1)).alias("block"),
        "word",
        "n",
        _blocking_key().alias("outside"),
        substring("word", col("low") + 1, _range_end() - col("low")).alias("inside"),
        (F.length("word") == col("length")).alias("is_query"),
        (col("high") > col("length")).alias("is_last_range"),
    )
    block_results = apply_per_block(
        [partitioned],
        ["block"],
        _scan_block,
        "word string, n_near long, best string, best_n long",
    )
    best = F.min(struct(-col("best_n"), "best"))["best"].alias("best")
    return block_results.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best, F.max("best_n").alias("best_n")
    )


def _range_end() -> Column:
    """Return the range's end position in the word, extended by one character for words longer than ``length``."""
    return least("high", "length") + F.length("word") - col("length")


def _blocking_key() -> Column:
    """Build a candidate list's key from its length, its range and the characters outside that range."""
    outside_range = concat(left("word", "low"), substr("word", _range_end() + 1))
    return concat_ws(" ", "length", "low", "high", outside_range)


def _build_candidate_lists(vocabulary: DataFrame, words_per_task: int) -> DataFrame:
    """Assign each word to every ``list`` where it may have a neighbour that first differs in [``low``, ``high``).

    ``length`` is the length of the list's shorter words. A single-position range is not split further, and the size
    of its list is bounded by the alphabet.
    """
    length = col("length")
    low = col("low")
    high = col("high")
    pending = vocabulary.withColumn(
        "length", explode(array(F.length("word") - 1, F.length("word")))
    )
    pending = pending.filter(length > 0).withColumns(
        {"low": lit(0), "high": length + 1}
    )
    middle = shiftright(low + high, 1)
    halves = stack(lit(2), low, middle, middle, high).alias("low", "high")
    is_large = (count("*") > words_per_task) & (F.max(high - low) > 1) | (
        F.max(high - low) > WIDEST_RANGE
    )
    has_pairs = (count("*") > 1) & bool_or(F.length("word") == length)
    finished = []
    while True:
        halved = pending.select("word", "n", "length", halves).withColumn(
            "list", xxhash64(_blocking_key())
        )
        list_flags = halved.groupBy("list").agg(
            is_large.alias("is_large"), has_pairs.alias("has_pairs")
        )
        candidates = materialize_and_cleanup(
            join_lookup(
                halved, list_flags.filter("has_pairs").drop("has_pairs"), "list"
            )
        )
        finished.append(candidates.filter("NOT is_large"))
        pending = candidates.filter("is_large")
        if pending.isEmpty():
            return reduce(DataFrame.union, finished)


def _scan_block(block: pa.Table) -> dict:
    block = (
        block.sort_by([("outside", "ascending"), ("inside", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    lists = SortedLists(
        block["inside"],
        is_group_start(block["outside"].dictionary_encode().indices.to_numpy()),
    )
    is_query, is_last_range = (
        block[name].to_numpy(zero_copy_only=False)
        for name in ("is_query", "is_last_range")
    )
    frequency_order = (
        pc.sort_indices(block, [("n", "descending"), ("word", "ascending")])
        .to_numpy()
        .astype(int)
    )
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(block), int)
    best_ranks = np.full(len(block), len(block))

    # Batch queries by list size, since lists of similar size take a similar number of steps.
    query_indices = np.flatnonzero(is_query)
    query_indices = query_indices[
        np.argsort((lists.ends - lists.firsts)[query_indices], kind="stable")
    ]
    for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
        for queries, entries in lists.one_edit_from(
            query_indices[start : start + QUERY_BATCH_SIZE]
        ):
            # An entry that only appends a character to the range first differs in a later range, if there is one.
            extends_query = (entries > queries) & (
                entries < lists.beyond[lists.starts[queries] + lists.lengths[queries]]
            )
            is_in_range = ~extends_query | is_last_range[queries]
            is_longer = is_in_range & ~is_query[entries]
            for words, neighbours in (
                (queries[is_in_range], entries[is_in_range]),
                (entries[is_longer], queries[is_longer]),
            ):
                np.add.at(n_near, words, 1)
                np.minimum.at(best_ranks, words, ranks[neighbours])
    matched = np.flatnonzero(n_near)
    best_matches = block.take(frequency_order[best_ranks[matched]])
    return {
        "word": block["word"].take(matched),
        "n_near": n_near[matched],
        "best": best_matches["word"],
        "best_n": best_matches["n"],
    }


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping, updating only unresolved chains."""
    roots = word_forms.select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    ).dropna()
    while not roots.filter("moved").isEmpty():
        next_hops = roots.select(
            col("word").alias("root"), col("root").alias("beyond"), "moved"
        )
        joined = join_lookup(
            roots.filter("moved").drop("moved"), next_hops, "root", "left"
        ).fillna({"moved": False})
        roots = materialize_and_cleanup(
            roots.filter("NOT moved").union(
                joined.select("word", coalesce("beyond", "root"), "moved")
            )
        )
    return roots.drop("moved")
