"""Helpers for building small tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labelwright.operators.dictionary import deduplicate_targets
from labelwright.sources.tables import SCHEMAS

ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_parquet_file(data_dir, name: str, table: pa.Table) -> None:
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, tables: dict, on_top_of: Path | None = None) -> str:
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        if on_top_of:
            table = pa.concat_tables(
                [
                    pq.read_table(on_top_of / f"{name}.parquet", schema=table.schema),
                    table,
                ]
            )
        append_parquet_file(data_dir, name, table)
    return str(data_dir)


def make_df(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_labels_df(spark, labels, scope_id: int = 1):
    """Build an ``input_labels`` DataFrame from labels or ``(label, manual_label)`` pairs."""
    pairs = (label if isinstance(label, tuple) else (label, None) for label in labels)
    rows = [
        (row_id, scope_id, label, "", manual_label)
        for row_id, (label, manual_label) in enumerate(pairs)
    ]
    return make_df(spark, "input_labels", rows)


def make_targets_df(spark, labels, scope_id: int = 1):
    return make_df(
        spark, "target_labels", [(i, scope_id, label) for i, label in enumerate(labels)]
    )


def make_dictionary_df(spark, labels, scope_id: int = 1):
    return deduplicate_targets(make_targets_df(spark, labels, scope_id))


def run_sql(data_dir, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            expected_values = pytest.approx(expected_values, abs=1e-12)
        assert actual[field.name].to_pylist() == expected_values


def collect_row_counts(df, *columns) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def compute_roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    is_positive = y_true == 1
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        y_score.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_work(spark):
    """Yield a dict that is populated on exit with the block's Spark job count (``jobs``) and ``shuffled_bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.update(
        jobs=len(jobs),
        shuffled_bytes=sum(
            store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
        ),
    )


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable automatic broadcast joins so that small tables are joined like large ones."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
