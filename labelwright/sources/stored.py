"""Versioned output directories that an interrupted job cannot corrupt.

Each write goes to a new subdirectory and is committed only once a numbered manifest lists it, so writes
are atomic for readers. Nothing is ever overwritten or deleted; ``superseded`` lists the paths that a
retention job may remove. Each directory supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from labelwright.operators.scaling import top_rows
from labelwright.session import get_hadoop_fs_and_path

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
NO_BATCH = -1
MAX_PARTS = 16
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 16_384


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that can be read without launching any tasks."""
    return spark.createDataFrame([], schema).limit(0)


def replace_current_version(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging directory and publish it as ``<path>/current``, for readers without manifest support.

    Previous versions are kept under ``<path>/_earlier``. Spark, Hive and Arrow skip names with a leading underscore.
    """
    version_id = uuid.uuid4().hex
    write(f"{path}/_drafts/{version_id}")
    fs, root = get_hadoop_fs_and_path(spark, str(path))
    current_path, archive_path, staging_path = (
        root.suffix(f"/{subdir}")
        for subdir in ("current", f"_earlier/{version_id}", f"_drafts/{version_id}")
    )
    if fs.exists(current_path) and not (
        fs.mkdirs(archive_path.getParent()) and fs.rename(current_path, archive_path)
    ):
        raise OSError(f"Could not set {path}/current aside.")
    if not fs.rename(staging_path, current_path):
        raise OSError(f"Could not publish {path}/current.")
    return f"{path}/current"


def _bucket(key: Sequence[str], buckets: int) -> Column:
    """Return the bucket ID. Keys are hashed as strings so that a numeric type's width does not affect the bucket."""
    return pmod(xxhash64(*(col(name).cast("string") for name in key)), lit(buckets))


class Part(NamedTuple):
    """A subdirectory containing the rows from one or more ``writes``."""

    kind: str
    writes: int
    path: str


class VersionedFolder:
    """A directory whose latest manifest lists its current parts and the last committed micro-batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._number = 0
        self._files, self._root = get_hadoop_fs_and_path(spark, self.path)

    def current(self) -> list[Part]:
        """Return the parts from the latest replace onwards, oldest first."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored at {self.path}.")
        return [
            Part(kind, writes, f"{self.path}/{name}")
            for kind, writes, name in self._manifest()["parts"]
        ]

    def superseded(self) -> list[str]:
        """Return the subdirectories superseded by later writes or orphaned by interrupted ones."""
        part_names = (
            status.getPath().getName()
            for status in self._files.globStatus(self._root.suffix("/[0-9]*_*_*"))
        )
        return sorted(
            {f"{self.path}/{name}" for name in part_names}
            - {part.path for part in self.current()}
        )

    def exists(self) -> bool:
        return self._latest_number() > 0

    def has_batch(self, batch: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._manifest()["batch"] >= batch

    def publish(
        self,
        write: Callable[[str], None],
        kind: str = REPLACE,
        batch: int = NO_BATCH,
        num_compacted: int = 0,
        layout: dict | None = None,
    ) -> None:
        """Call ``write`` on a new subdirectory and commit it, replacing the last ``num_compacted`` parts.

        A replace may specify a ``layout``, which later manifests retain until the next replace.
        """
        manifest = self._manifest()
        version = self._number + 1
        parts = [] if kind == REPLACE else manifest["parts"]
        part_name = f"{version:08d}_{kind}_{uuid.uuid4().hex[:12]}"
        num_retained = len(parts) - num_compacted
        write(f"{self.path}/{part_name}")
        parts[num_retained:] = [
            (kind, sum(writes for _, writes, _ in parts[num_retained:]) or 1, part_name)
        ]
        staging_path = self._root.suffix(f"/_manifests/_{part_name}")
        layout = layout if kind == REPLACE else manifest.get("layout")
        stream = self._files.create(staging_path, False)
        stream.write(
            json.dumps(
                {
                    "batch": max(batch, manifest["batch"]),
                    "parts": parts,
                    "layout": layout,
                }
            ).encode()
        )
        stream.close()
        if not self._files.rename(staging_path, self._manifest_path(version)):
            raise OSError(f"Could not publish {self.path}/{part_name}.")

    def _manifest_path(self, version: int):
        return self._root.suffix(f"/_manifests/{version:08d}.json")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search from the last known one, avoiding a directory listing."""
        stride = 1
        while stride:
            if self._files.exists(self._manifest_path(self._number + stride)):
                self._number, stride = self._number + stride, 2 * stride
            else:
                stride //= 2
        return self._number

    def _manifest(self) -> dict:
        if not self.exists():
            return {"batch": NO_BATCH, "parts": []}
        stream = self._files.open(self._manifest_path(self._number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class StoredTable(VersionedFolder):
    """A Parquet table in a versioned directory. Supports upserts if it has a ``key``, and appends otherwise.

    Upserts write only the incoming rows, which take precedence on read (merge-on-read). Upserting a row
    that does not satisfy ``live`` deletes its key. Both ``key`` and ``live`` are recorded in the files, so
    readers need not supply them. Small recent writes are compacted, so readers open at most ``MAX_PARTS``
    directories regardless of the write count. The first write, usually the bulk of the table, is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        live: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.live = lit(True) if live is None else live

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Replace the table's contents with ``rows``."""
        self.publish(rows.write.parquet)
        return self

    def replace_in_buckets(self, rows: DataFrame) -> "StoredTable":
        """Replace the table's contents, bucketing by key for ``read_around``. Triggers a count of ``rows`` first."""
        if not self.key:
            raise ValueError("A table without a key has no buckets.")
        layout = {
            "key": self.key,
            "buckets": min(rows.count() // ROWS_PER_BUCKET + 1, MAX_BUCKETS),
        }
        if layout["buckets"] == 1:
            return self.replace(rows)
        bucketed_df = rows.withColumn("_bucket", _bucket(**layout)).hint(
            "rebalance", "_bucket"
        )
        self.publish(
            bucketed_df.write.partitionBy("_bucket").parquet,
            REPLACE,
            NO_BATCH,
            0,
            layout,
        )
        return self

    def start_with(self, rows: Callable[[], DataFrame]) -> "StoredTable":
        """Initialize the table with ``rows()`` unless it already exists."""
        return self if self.exists() else self.replace(rows())

    def declare(self, schema: str) -> list[str]:
        """Create an empty table if none exists, so it is readable before data arrives. Return the column names."""
        empty_df = create_empty_df(self.spark, schema)
        self.start_with(lambda: empty_df)
        return empty_df.columns

    def append(self, rows: DataFrame, batch: int = NO_BATCH) -> "StoredTable":
        """Append ``rows`` to the table."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        self.publish(rows.write.parquet, APPEND, batch)
        return self._merge_recent_parts()

    def upsert(self, rows: DataFrame, batch: int = NO_BATCH) -> "StoredTable":
        """Upsert ``rows``, which must contain one row per key."""
        if not self.key:
            raise ValueError("A table without a key takes appends, not upserts.")
        if not self.exists():
            self.publish(rows.filter(self.live).write.parquet, REPLACE, batch)
            return self
        flagged_df = rows.select(
            "*", self.live.alias("_live", metadata={"key": self.key})
        )
        self.publish(flagged_df.write.parquet, UPSERT, batch)
        return self._merge_recent_parts()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        base_part, *delta_parts = self.current()
        if all(part.kind == APPEND for part in delta_parts):
            return self._combine([base_part, *delta_parts])
        return self._overlay(self._combine([base_part]), delta_parts)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Return a subset of the table that includes every stored row whose key appears in ``rows``.

        Only the buckets for those keys are read, so a small batch does not require a full scan of a large table.
        """
        if not (layout := self._manifest().get("layout")):
            return self.read()
        base_part, *delta_parts = self.current()
        bucket_rows = rows.select(_bucket(**layout)).distinct().collect()
        bucket_dirs = (
            f"{base_part.path}/_bucket={bucket}" for (bucket,) in bucket_rows
        )
        existing_dirs = [
            path
            for path in bucket_dirs
            if self._files.exists(get_hadoop_fs_and_path(self.spark, path)[1])
        ]
        return self._overlay(
            (
                self.spark.read.parquet(*existing_dirs)
                if existing_dirs
                else self._combine([base_part]).limit(0)
            ),
            delta_parts,
        )

    def _overlay(self, base_df: DataFrame, delta_parts: list[Part]) -> DataFrame:
        """Apply the upserts in ``delta_parts`` to ``base_df``."""
        if not delta_parts:
            return base_df
        upserts = self._combine(delta_parts)
        key = upserts.schema["_live"].metadata["key"]
        return (
            upserts.filter("_live")
            .select(*base_df.columns)
            .unionByName(base_df.join(upserts, key, "left_anti"))
        )

    def _combine(self, parts: list[Part]) -> DataFrame:
        """Read consecutive parts of the same kind. For upserts, keep only the latest row per key."""
        df = self.spark.read.parquet(
            *(part.path for part in parts), recursiveFileLookup=True
        )
        if parts[-1].kind != UPSERT or len(parts) == 1:
            return df
        versioned_df = df.withColumn("_written", col("_metadata.file_path"))
        return top_rows(
            versioned_df,
            df.schema["_live"].metadata["key"],
            [desc("_written")],
            1,
            "_place",
        )[df.columns]

    def _merge_recent_parts(self) -> "StoredTable":
        """Compact recent parts once the table exceeds ``MAX_PARTS``.

        Works backwards, stopping at a part with more writes than all newer ones combined, so old rows are
        rarely rewritten.
        """
        _, *delta_parts = self.current()
        if len(delta_parts) >= MAX_PARTS:
            num_parts = 2
            while num_parts < len(delta_parts) and delta_parts[
                -num_parts - 1
            ].writes <= sum(part.writes for part in delta_parts[-num_parts:]):
                num_parts += 1
            self.publish(
                self._combine(delta_parts[-num_parts:]).write.parquet,
                delta_parts[-1].kind,
                NO_BATCH,
                num_parts,
            )
        return self
