"""Direct file I/O from tasks, bypassing the JVM, on local disk, HDFS, S3 or Cloud Storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def new_file(folder: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a unique URI in the folder and its output stream, so that task retries never overwrite a file."""
    uri = f"{folder}/{uuid.uuid4().hex}"
    filesystem, path = locate(uri)
    with filesystem.open_output_stream(path, compression=None) as stream:
        yield uri, stream


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)
