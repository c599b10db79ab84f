"""Helpers for accessing files on shared storage from within a Spark task.

Paths are URIs for any file system that PyArrow supports: a local mount, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

_BUFFER_BYTES = 2**20


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the file system and path for an unescaped URI, as printed by Spark."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so failed tasks never publish a partial file."""
    filesystem, path = resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing by `path`. The shuffle is cheap compared to reading the files."""
    return files.repartitionByRange(max(files.count(), 1), "path")
