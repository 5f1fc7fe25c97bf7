"""Tests for data skew handling and cluster execution."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, row_number

from labelwright import session
from labelwright.functions import draws
from labelwright.operators import sampling, scaling
from labelwright.plans import ingestion, matching, preparation, tokens
from labelwright.session import run_concurrently, discarding_steps, shared_folder
from tests.support import get_final_plan, collect_row_counts


def make_skewed_df(spark, num_rows):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "id"
    )


def make_session(spark, sql_conf):
    new_session = spark.newSession()
    for name, value in sql_conf.items():
        new_session.conf.set(f"spark.sql.{name}", value)
    return new_session


def test_join_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    sql_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    df = make_skewed_df(make_session(spark, sql_conf), 300_000)
    assert "skew=true" in get_final_plan(
        scaling.join_lookup(df, df.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_regular_join_without_broadcasting_left_side(spark, how):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (-5, "d")], "id long, name string"
    ).limit(4)
    lookup_df = spark.range(10_000).withColumn("twice", col("id") * 2)
    joined_df = scaling.join_lookup(df, lookup_df, "id", how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.join(lookup_df, "id", how)
    )
    assert "BuildLeft" not in get_final_plan(joined_df)


def test_tiling_bounds_tile_size_and_joins_each_pair_once(spark):
    left_df = make_skewed_df(spark, 900)
    right_df = make_skewed_df(spark, 600).withColumnRenamed("id", "other")
    tiles = scaling.tile(left_df, right_df, ["key"], 50, 40)
    joined_df = tiles.left.join(tiles.right, tiles.keys)
    assert collect_row_counts(joined_df, "id", "other") == collect_row_counts(
        left_df.join(right_df, "key"), "id", "other"
    )
    for tiled_df, tile_size in ((tiles.left, 50), (tiles.right, 40)):
        assert (
            tiled_df.groupBy(*tiles.keys).count().agg(F.max("count")).first()[0]
            < 1.5 * tile_size
        )


def test_rank_within_matches_window_row_number(spark):
    df = make_skewed_df(
        make_session(spark, {"adaptive.coalescePartitions.enabled": "false"}), 20_000
    )
    expected_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id"))) - 1
    )
    assert collect_row_counts(
        scaling.rank_within(df, ["key"], [desc("id")], "place")
    ) == collect_row_counts(expected_df)


def test_running_totals_match_window_sum(spark):
    df = make_skewed_df(
        make_session(spark, {"adaptive.coalescePartitions.enabled": "false"}), 20_000
    )
    expected_df = df.withColumn(
        "before", F.sum("id").over(Window.partitionBy("key").orderBy("id")) - col("id")
    )
    assert collect_row_counts(
        scaling.running_totals(df, ["key"], ["id"], before=col("id"))
    ) == collect_row_counts(expected_df)


def test_exact_sample_of_large_scope_handles_cutoff_within_hash_bucket(spark):
    df = spark.range(200_003).select(
        col("id").alias("row_id"), (col("id") % 3).alias("scope_id")
    )
    scope_window = Window.partitionBy("scope_id")
    rank = row_number().over(
        scope_window.orderBy(draws.seeded_hash("row_id"), "row_id")
    )
    expected_df = df.withColumn(
        "kept", rank <= floor((7 * count("*").over(scope_window) + 5) / 10)
    ).filter("kept")
    assert collect_row_counts(
        sampling.train_sample(df, exact=True)
    ) == collect_row_counts(expected_df, *df.columns)


@pytest.mark.parametrize(
    "job",
    [
        matching.nominate_candidates,
        tokens.shared_substring_pairs,
        tokens.match_vocabulary,
    ],
)
def test_jobs_use_equi_joins_and_column_pruning(spark, awkward_dir, job):
    plan = get_final_plan(job(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition|prior_label", plan
    )


def test_first_rows_per_scope_applies_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_final_plan(preparation.first_rows_per_scope(spark, awkward_dir)),
    )


@pytest.mark.parametrize("job", [matching.top_candidates, tokens.token_vocabulary])
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, awkward_dir, job
):
    result_df = job(spark, awkward_dir)
    expected = collect_row_counts(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_row_counts(result_df) == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scaling.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cleanup_deletes_only_tables_materialized_inside_context(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    retained_df = scaling.materialize(spark.range(3))
    with discarding_steps(spark):
        (temp_df,) = run_concurrently(spark, lambda: scaling.materialize(retained_df))
        assert exists_on_disk(temp_df)
    assert exists_on_disk(retained_df) and not exists_on_disk(temp_df)


@pytest.mark.parametrize("job", [ingestion.ingest_target_csv])
def test_jobs_returning_stored_table_clean_up_intermediate_tables(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    assert (
        job(spark, awkward_dir).count()
        and list(tmp_path.glob("*/*"))
        and not list(tmp_path.glob("*/step-*"))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
