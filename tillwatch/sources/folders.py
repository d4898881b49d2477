"""Utilities for Hadoop-compatible file systems and for staging intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import session_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PARQUET_SETTINGS = {
    # Unlike Spark's default INT96, this type has min/max statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_folder_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is not a file (e.g. a directory or glob pattern)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


@dataclass(frozen=True)
class ManifestLog:
    """A log of versioned JSON manifests listing the active directories under a path. Commits are atomic."""

    spark: SparkSession
    path: str

    def new_folder(self) -> str:
        """Return a unique directory name for a new write."""
        return f"write-{uuid.uuid4().hex}"

    def folders(self) -> list[str]:
        return list_matching_names(self.spark, f"{self.path}/write-*")

    def latest(self) -> dict | None:
        if not (version_count := self._count()):
            return None
        file_system, manifest_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/_versions/v{version_count - 1}"
        )
        stream = file_system.open(manifest_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, manifest: dict) -> None:
        file_system, temp_path = _resolve_hadoop_path(
            self.spark, f"{self.path}/_versions/draft-{uuid.uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if not file_system.rename(
            temp_path,
            _resolve_hadoop_path(self.spark, f"{self.path}/_versions/v{self._count()}")[
                1
            ],
        ):
            raise OSError(f"another job is writing to {self.path}")

    def _count(self) -> int:
        """Count versions by binary search, since listing them would be slow for a long-running stream."""
        file_system, version_prefix = _resolve_hadoop_path(
            self.spark, f"{self.path}/_versions/v"
        )

        def is_missing(version: int) -> bool:
            return not file_system.exists(version_prefix.suffix(str(version)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(range(upper_bound), True, key=is_missing)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, required on a cluster."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillwatch-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint in the shared directory. Unlike `stage`, preserves partitioning and row order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/tillwatch-{purpose}-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> None:
    """Write Parquet files to a new directory, failing if the path already exists."""
    with session_defaults(rows.sparkSession, _PARQUET_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by, compression=codec)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back.

    This truncates the lineage, survives executor loss and allows column pruning on later reads.
    The staged directory is deleted when the enclosing `staging_scope` or the application exits.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "stage")
    write_parquet(rows, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _staged_in_scope.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories `stage` created in this context, so long-running jobs don't accumulate them."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
