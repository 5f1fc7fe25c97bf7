"""Periodic run detection: find consecutively repeated word sequences and collapse each to a single period.

A *run* is a maximal span of words in which words one period apart are equal. The run without its last period and
the run without its first period form a maximal pair whose distance is the period. Runs can therefore be derived
from the ``maximal_pairs`` that are long enough relative to their distance, without comparing words again. A run
also appears with the same boundaries at multiples of its period, so only the smallest distance is kept.

Runs never cross documents, so the job is one scan with no shuffle. Words are compared exactly, not by hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from labelwright.llm.arrays import to_list_array, counts_to_offsets, is_group_start
from labelwright.llm.batches import map_texts
from labelwright.llm.maximal_pairs import find_nearby_maximal_pairs

MIN_WORDS = 24
MIN_PERIODS = 3

_RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a ``start``, its smallest ``period`` and a
    ``length`` of at least ``min_words`` words and ``min_periods`` periods. Runs may overlap or nest, and are sorted
    by start, then period. The collapsed text drops the words after the first period of each run and joins the
    remaining words with single spaces.

    Null or blank texts have no words. Texts are searched for every period, without truncation. Duplicate rows and
    null ids get no special handling, extra columns are ignored regardless of name, and empty input returns no rows.
    """
    if min_periods < 2 or min_words < 2:
        raise ValueError("a run needs at least two periods and two words")
    return map_texts(
        docs,
        partial(_collapse_runs, min_words=min_words, min_periods=min_periods),
        _RUNS_SCHEMA,
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact length/period ratio, or null if there is none. Ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def find_symbol_runs(
    symbols: np.ndarray, min_length: int, min_periods: int
) -> np.ndarray:
    """Return (start, length, period) rows sorted by start and period. ``symbols`` must end with a unique sentinel."""
    pairs = find_nearby_maximal_pairs(
        symbols, min_length - min_length // min_periods, min_periods - 1
    )
    left_starts, right_starts, lengths = np.fromiter(pairs, np.dtype((int, 3))).T
    runs = np.column_stack(
        [left_starts, lengths + right_starts - left_starts, right_starts - left_starts]
    )
    # When two runs share a start, the longer run has the longer period.
    runs = np.unique(runs[runs[:, 1] >= min_length], axis=0)
    return runs[is_group_start(runs[:, 0], runs[:, 1])]


def _collapse_runs(texts: pa.Array, min_words: int, min_periods: int) -> dict:
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.values, "")
    words = split.values.filter(is_word)
    rows = split.value_parent_indices().filter(is_word).to_numpy().astype(int)
    word_counts = np.bincount(rows, minlength=len(texts))

    # Concatenate the texts, giving each a disjoint range of word symbols and a unique negative end sentinel.
    text_starts = counts_to_offsets(word_counts + 1)
    positions = np.arange(len(words)) + rows
    symbols = ~np.arange(text_starts[-1])
    symbols[positions] = (
        rows * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    starts, lengths, periods = find_symbol_runs(symbols, min_words, min_periods).T
    run_rows = text_starts.searchsorted(starts, "right") - 1

    opened, closed = (
        np.bincount(starts + offsets, minlength=len(symbols))
        for offsets in (periods, lengths)
    )
    is_kept = np.cumsum(opened - closed)[positions] == 0
    kept_words = to_list_array(
        words.filter(is_kept).cast(pa.string()),
        np.bincount(rows[is_kept], minlength=len(texts)),
    )
    runs = pa.StructArray.from_arrays(
        [starts - text_starts[run_rows], lengths, periods],
        ["start", "length", "period"],
    )
    return {
        "n_words": word_counts,
        "runs": to_list_array(runs, np.bincount(run_rows, minlength=len(texts))),
        "collapsed": pc.binary_join(kept_words, " "),
    }
