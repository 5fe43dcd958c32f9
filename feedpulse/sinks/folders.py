"""Hadoop filesystem helpers and immutable, versioned Parquet directories."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

_METADATA_FILE = "_notes.json"


class Folder:
    """A directory accessed with the session's Hadoop configuration. Deletion is not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def address(self) -> str:
        """Return the fully qualified URI, including the scheme, as executors need it."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._store.exists(self._new_path(self._path, name))

    def children(self) -> list[str]:
        """List the names of the directory's entries, or an empty list if it does not exist."""
        statuses = self._store.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return (
            self._store.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically write a small new file by renaming a temporary one."""
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._store.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not add {name} to {self.address()}")

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._store.open(self._new_path(self._path, name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of ``version=N`` subdirectories, each a complete, immutable Parquet table."""

    spark: SparkSession
    path: str

    def latest(self) -> str | None:
        """Return the path of the latest successfully written version, or None."""
        return next(self._holding("_SUCCESS"), None)

    def folder(self, number: int) -> str:
        """Return the path for a version number."""
        return f"{self.path}/version={number}"

    def taken_from(self, first: int) -> range:
        """Return the consecutive version numbers in use from ``first``, avoiding a listing."""
        parent = Folder(self.spark, self.path)
        return range(
            first, next(n for n in count(first) if not parent.holds(f"version={n}"))
        )

    def next_folder(self) -> str:
        """Return the path for the version after the highest existing one."""
        return self.folder(max(self._numbers(), default=0) + 1)

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
    ) -> str:
        """Write ``df`` to ``folder``, by default the next version, and return that path."""
        folder = folder or self.next_folder()
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(folder)
        return folder

    def annotate(self, version_path: str, metadata: dict) -> None:
        """Write a published version's metadata as a JSON file alongside its data."""
        Folder(self.spark, version_path).add_file(
            _METADATA_FILE, json.dumps(metadata).encode()
        )

    def notes(self, version_path: str) -> dict:
        """Return the metadata written by ``annotate``, or an empty dict if there is none."""
        folder = Folder(self.spark, version_path)
        return (
            json.loads(folder.read_file(_METADATA_FILE))
            if folder.holds(_METADATA_FILE)
            else {}
        )

    def annotated(self) -> Iterator[tuple[str, dict]]:
        """Yield ``(path, metadata)`` for each version that has metadata, newest first."""
        return (
            (version_path, self.notes(version_path))
            for version_path in self._holding(_METADATA_FILE)
        )

    def _holding(self, name: str) -> Iterator[str]:
        folders = map(self.folder, sorted(self._numbers(), reverse=True))
        return (folder for folder in folders if Folder(self.spark, folder).holds(name))

    def _numbers(self) -> list[int]:
        name_parts = (
            name.partition("=") for name in Folder(self.spark, self.path).children()
        )
        return [int(number) for prefix, _, number in name_parts if prefix == "version"]
