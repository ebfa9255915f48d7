"""Read and write binary files from Spark tasks, on local disks, HDFS, S3 or Cloud Storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corpusml.sources.storage import FileSystem
from corpusml.sources.task_files import locate

READS_PER_TASK = 8


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and return its URI for use in tasks. Raise ``FileExistsError`` if the path exists."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.make_folder(path)
    return fs.uri(path)


def repartition_reads(read_requests: DataFrame) -> DataFrame:
    """Repartition rows that each describe a large read. Spark would otherwise underestimate the work."""
    parallelism = read_requests.sparkSession.sparkContext.defaultParallelism
    return read_requests.repartition(
        max(2 * parallelism, read_requests.count() // READS_PER_TASK)
    )


@contextmanager
def output_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so a failed or retried task leaves no partial output."""
    fs, path = locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def read_file(uri: str, offset: int = 0, n_bytes: int | None = None) -> bytes:
    """Read a byte range from a file, or the whole file by default."""
    fs, path = locate(uri)
    with fs.open_input_file(path) as file:
        file.seek(offset)
        return file.read(n_bytes)
