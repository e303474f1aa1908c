"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on any file system the session can resolve: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self._files.isDirectory(self._path)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._to_path(self._path, name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._to_path(self._path, pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def file_sizes(self) -> Iterator[int]:
        """Yield the size of each file at or below this path, listing files lazily."""
        listing = self._files.listFiles(self._path, True)
        while listing.hasNext():
            yield listing.next().getLen()

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the full path, size and modification time (epoch ms) of each file at or below this path."""
        listing = self._files.listFiles(self._path, True)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def file_count(self) -> int:
        """Return the number of files at or below this path."""
        return self._files.getContentSummary(self._path).getFileCount()

    def total_size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def stamp(self) -> list[int]:
        """Return a fingerprint for detecting added, removed or replaced files at or below this path."""
        summary = self._files.getContentSummary(self._path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            self._files.getFileStatus(self._path).getModificationTime(),
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file from this directory."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_path = self._to_path(self._path, f"_{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was created by another writer"
            )

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        temp_dir = self._to_path(self._path, f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
