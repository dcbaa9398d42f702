"""Utilities for small files and working directories on any Hadoop-compatible file system.

This module handles headers, manifests and progress metadata, and allocates directories for Spark
to write to. Row data is only ever read and written by Spark itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import OptionError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def generate_unique_id() -> str:
    """Return a short random ID that is valid in directory, schema and table names."""
    return uuid.uuid4().hex[:12]


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")


def merge_into(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, merging recursively into an existing directory."""
    if not exists(spark, target):
        move(spark, path, target)
        return
    for name in list_names(spark, path):
        merge_into(spark, f"{path}/{name}", f"{target}/{name}")


def depth(spark: SparkSession, path: str) -> int:
    """Count the components of the absolute path, stopping before the first with a wildcard."""
    fs, hadoop_path = _locate(spark, re.split(r"[^/]*[*?{\[]", path)[0] or ".")
    return fs.makeQualified(hadoop_path).depth()


def get_data_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return a directory's size in bytes, excluding top-level entries that start with "_"."""
    fs, hadoop_path = _locate(spark, folder)
    hidden_paths = [
        status.getPath() for status in fs.globStatus(hadoop_path.suffix("/_*")) or []
    ]
    total_size, *hidden_sizes = (
        fs.getContentSummary(path).getLength() for path in [hadoop_path, *hidden_paths]
    )
    return total_size - sum(hidden_sizes)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Return the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, path: str, content: bytes | Iterable[bytes]
) -> None:
    """Write bytes or byte chunks to a small file, creating its parent directory if needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in [content] if isinstance(content, bytes) else content:
            stream.write(chunk)
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named directory created by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{generate_unique_id()}"
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = _locate(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the working directory shared by all executors.

    The path comes from ``spark.checkpoint.dir``. It may only be unset in local mode, which falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise OptionError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tableferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared scratch directory that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_root(spark), label)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The Parquet copy survives executor loss, allows column pruning downstream, and gives Spark
    accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{(folder or create_scratch_folder(spark, 'rows')).path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block."""
    folder = ManagedFolder(
        rows.sparkSession, get_shared_root(rows.sparkSession), "rows"
    )
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve partition and row order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()
