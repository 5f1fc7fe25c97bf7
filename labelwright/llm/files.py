"""Helpers for reading and writing binary files in storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from labelwright.session import get_hadoop_fs_and_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with its filesystem scheme, so it resolves the same way on every node."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, file_path = resolve_filesystem(path)
    return fs.open_input_file(file_path)


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks cannot corrupt the output."""
    fs, base_path = resolve_filesystem(folder)
    temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{base_path}/{name}")
