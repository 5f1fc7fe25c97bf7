"""Tests that small scopes are batched together while each is matched only against its own dictionary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labelwright.functions.measures import MEASURES
from labelwright.operators import matching
from labelwright.operators.dictionary import deduplicate_targets
from tests import plain
from tests.support import make_df, collect_row_counts


def words(rng, count):
    return ["".join(rng.choices("ABCd", k=rng.randint(0, 7))) for _ in range(count)]


def test_scoring_calls_are_batched_across_small_scopes(monkeypatch):
    rng = random.Random(1)
    calls = []
    measure = MEASURES[matching.DAMERAU]
    scope_ids = np.arange(100).repeat(10)
    texts = words(rng, 1000)
    columns = {
        "scope_id": scope_ids,
        "is_key": np.arange(1000) % 2 == 0,
        "target_ord": np.arange(1000),
    }
    table = pa.table(
        columns | dict.fromkeys(["input_key", "target_label", "target_key"], texts)
    )
    measure_spy = measure._replace(
        score=lambda *args: calls.append(1) or measure.score(*args)
    )
    monkeypatch.setitem(MEASURES, matching.DAMERAU, measure_spy)

    def collect_top_matches(pairs_per_step):
        batches = matching._find_tile_top_matches(
            table, scope_ids, [matching.DAMERAU], 2, pairs_per_step
        )
        return pa.concat_tables(map(pa.table, batches))

    batched_matches = collect_top_matches(1 << 22)
    assert (
        len(batched_matches) == 2 * len(set(zip(scope_ids[::2], texts[::2])))
        and len(calls) <= 2
    )
    assert batched_matches.equals(collect_top_matches(12)) and len(calls) > 200


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_top_matches_per_scope_are_independent_of_arrow_batch_size(spark, batch_rows):
    rng = random.Random(2)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    keys = {scope_id: words(rng, scope_id % 7) * 2 for scope_id in range(60)}
    entries = {
        scope_id: list(dict.fromkeys(words(rng, scope_id % 6))) for scope_id in keys
    }
    targets = [
        (10 * scope_id + index, scope_id, entry)
        for scope_id in keys
        for index, entry in enumerate(entries[scope_id])
    ]
    dictionary_df = deduplicate_targets(make_df(spark, "target_labels", targets[::-1]))
    rows = [(scope_id, key) for scope_id in keys for key in keys[scope_id]] + [
        (None, "ABC")
    ]
    original_batch_size = spark.conf.get(conf_key)
    spark.conf.set(conf_key, batch_rows)
    try:
        keys_df = spark.createDataFrame(rows, "scope_id long, input_key string")
        matches_df = matching.find_top_entries(
            keys_df, dictionary_df, list(MEASURES), 3
        )
        actual = collect_row_counts(
            matches_df, "scope_id", "input_key", "measure", "match_rank", "mapped_label"
        )
    finally:
        spark.conf.set(conf_key, original_batch_size)
    assert actual == {
        (scope_id, key, measure, rank, entries[scope_id][index]): 1
        for scope_id in keys
        for key in keys[scope_id]
        for measure in MEASURES
        for rank, index in enumerate(
            plain.get_top_match_indices(measure, key, entries[scope_id], 3), 1
        )
    }
