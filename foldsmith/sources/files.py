"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession

from foldsmith.errors import UnusableData


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file, or concatenate the part files of a Spark output directory."""
        if not self.exists():
            raise UnusableData(f"{self} does not exist")
        if self._file_system.getFileStatus(self._hadoop_path).isDirectory():
            return "".join(
                (self / name).read_text()
                for name in self.names()
                if name.startswith("part-")
            )
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def discard(self) -> None:
        """Recursively delete a temporary directory created by this application."""
        self._file_system.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def publish(self, write_fn: Callable[[Location], None]) -> bool:
        """Atomically create this path if it does not exist. Return whether it was written.

        ``write_fn`` writes to a hidden sibling staging path, which is then renamed. Readers and
        restarted jobs therefore never see partial output, and existing output is never overwritten.
        If several writers publish the same directory concurrently, exactly one succeeds.
        """
        if self.exists():
            return False
        parent, separator, _ = self.path.rpartition("/")
        staging_name = f".draft-{uuid.uuid4().hex}"
        staging = Location(self.spark, f"{parent}{separator}{staging_name}")
        write_fn(staging)
        if not self.exists() and self._file_system.rename(
            staging._hadoop_path, self._hadoop_path
        ):
            # If another writer has just created the target directory, the rename moves the staging path inside it.
            staging = self / staging_name
        elif not self.exists():
            raise OSError(f"could not rename {staging} to {self}")
        if has_conflict := staging.exists():
            staging.discard_on_exit()
        return not has_conflict
