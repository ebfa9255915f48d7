"""Shared storage for checkpoints, saved models and result tables.

Anything that must survive executor loss is written to the folder set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from corpusml.session import SHUFFLE_PARTITIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle partitions are sized for full texts. Tables of IDs, counts or hashes are smaller by at least this factor.
SUMMARY_REDUCTION_FACTOR = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. In local mode, default to a temporary folder deleted when Python exits."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="corpusml-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit output path."""
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def n_summary_files(spark: SparkSession) -> int:
    """Return the file count for a summary table: a fraction of the shuffle partitions, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS)) // SUMMARY_REDUCTION_FACTOR,
    )


def repartition_summary(summary_df: DataFrame) -> DataFrame:
    """Repartition a summary table before writing to avoid producing many small files."""
    return summary_df.repartition(n_summary_files(summary_df.sparkSession))


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Checkpoint a table that is much smaller than the input, using a reduced number of files."""
    return materialize(repartition_summary(summary_df))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it when the ``with`` block exits."""
    folder = new_run_folder(spark, job)
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    try:
        yield folder
    finally:
        fs.delete(folder)


@contextmanager
def working_table(
    spark: SparkSession, job: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes each new version of an iteratively updated DataFrame.

    Unlike checkpoints, versions do not accumulate: each is deleted once the next is written, and
    the last is deleted when the ``with`` block exits.
    """
    with scratch_folder(spark, job) as folder:
        versions = count()

        def write_version(rows: DataFrame) -> DataFrame:
            version = next(versions)
            stored_df = write_table(rows, f"{folder}/{version}")
            if version:
                FileSystem(spark, folder).delete(f"{folder}/{version - 1}")
            return stored_df

        yield write_version


class FileSystem:
    """Wrapper around the Hadoop file system of ``root``, for file operations the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, using the cluster's default scheme if it has none."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def names_in(self, folder: str) -> Iterator[str]:
        """Return the names of a folder's entries, or an empty iterator if it does not exist."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return (entry.getPath().getName() for entry in entries)

    def size_of(self, folder: str) -> int:
        return self._files.getContentSummary(self._path(folder)).getLength()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a fully written staging folder to the target path. Fail if the target already exists."""
        if self.exists(target_path) or not self._files.rename(
            self._path(staging_path), self._path(target_path)
        ):
            raise FileExistsError(
                f"Cannot publish {target_path}; is another writer running?"
            )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file. Fail if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(content)

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def delete(self, folder: str) -> None:
        self._files.delete(self._path(folder), True)
