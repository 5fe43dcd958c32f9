"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from feedpulse.sinks.folders import Folder


def create_empty_dir(spark: SparkSession, path: str) -> str:
    """Create a task output directory and return its fully qualified path. Raise if it is not empty."""
    folder = Folder(spark, path)
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.address()


@contextmanager
def publish(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``address`` once complete.

    A retried task overwrites the same path, and a failed task leaves only a hidden temporary file.
    """
    fs, path = _locate(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(address)
    return fs.open_input_file(path)


def _locate(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        address if address.startswith("/") else quote(address, "/:@")
    )
