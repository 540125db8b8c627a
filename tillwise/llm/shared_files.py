"""Helpers for reading and writing files in a shared folder directly from Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark.sql import SparkSession

from tillwise.sources.filesystem import list_names, get_fs_and_path


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so it resolves the same way on every node."""
    fs, path = get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return resolve_folder_uri(spark, folder)


def open_folder(uri: str) -> FileSystem:
    """Return a PyArrow filesystem rooted at ``uri``, for use inside a task."""
    fs, path = FileSystem.from_uri(uri)
    return SubTreeFileSystem(path, fs)


@contextmanager
def published(folder: FileSystem, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once the write completes.

    A failed attempt leaves a hidden temporary file behind, and a retry overwrites earlier output.
    """
    temp_name = f"_attempt-{uuid.uuid4().hex}"
    with folder.open_output_stream(
        temp_name, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    folder.move(temp_name, name)
