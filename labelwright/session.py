"""Spark session setup and management of the shared directory that jobs use for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LISTING_TASKS_PER_CORE = 4

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_STATE_STORE_SETTINGS,
}

_intermediate_paths_to_delete: ContextVar[list[str]] = ContextVar("steps_to_discard")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also works with any existing session."""
    builder = SparkSession.builder.appName("labelwright").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    The directory is configured by ``spark.checkpoint.dir``. It is optional only in local mode, which
    falls back to a temporary directory that lasts for the lifetime of this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_temp_folder().name


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="labelwright-", ignore_cleanup_errors=True
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in applied_defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in applied_defaults:
            spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to a few tasks per core instead of one task per subdirectory."""
    num_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/labelwright-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    path = new_scratch_path(spark, "step")
    _intermediate_paths_to_delete.get([]).append(path)
    return path


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in the block on exit. Its DataFrames must not be used afterwards."""
    created_paths: list[str] = []
    token = _intermediate_paths_to_delete.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths_to_delete.reset(token)
        for path in created_paths:
            fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs to improve cluster utilization, and return their results."""
    shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
