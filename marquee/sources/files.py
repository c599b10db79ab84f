"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can write to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class Location:
    """A file or folder on storage shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = path_class(path)
        self._system = self._path.getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of this file, or of each data file in this folder."""
        entries = self._system.listStatus(self._path)
        return [
            e.getLen()
            for e in entries
            if not e.getPath().getName().startswith(("_", "."))
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        entries = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(e.getPath().toString().split("/")[-depth:]) for e in entries
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri()} was written by another job")

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._system.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder.toString()
        finally:
            self._system.delete(folder, True)

    def _new_folder(self, prefix: str) -> JavaObject:
        folder = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._system.mkdirs(folder)
        return folder


class OwnedFolderRegistry:
    """Tracks uniquely named folders that this application created and can safely delete."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        self._made.update(paths)

    def remove(self, spark: SparkSession, paths: Iterable[str]) -> list[str]:
        """Delete the registered folders among `paths` and return the remaining paths."""
        remaining_paths = set(paths)
        for path in self._made & remaining_paths:
            folder = Location(spark, path)
            folder._system.delete(folder._path, True)
            self._made.remove(path)
            remaining_paths.remove(path)
        return sorted(remaining_paths)
