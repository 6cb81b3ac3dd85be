"""Direct file I/O from Spark tasks, on any file system supported by both Hadoop and Arrow.

Each output folder has an ``index`` Parquet table that Spark commits once all tasks have finished. Readers rely only
on that table, so they never see partial output or orphaned files from failed tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tunelake.sources import files

INDEX_DIR = "index"

Item = TypeVar("Item")


@dataclass(frozen=True)
class Folder:
    """A folder identified by its fully qualified URI, so it can be serialized and sent to tasks."""

    uri: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, root = fs.FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{root}/{name}")

    @contextmanager
    def write(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a unique temporary file and rename it on success, so concurrent task attempts do not conflict."""
        file_system, root = fs.FileSystem.from_uri(self.uri)
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, f"{root}/{name}")


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a ``Folder`` the same way Spark resolves it."""
    return Folder(
        re.sub("^s3[an]:", "s3:", quote(files.qualify_path(spark, path), safe=":/@"))
    )


def create_folder(spark: SparkSession, path: str) -> Folder:
    """Create a new folder. Raises ``FileExistsError`` rather than overwriting an existing one."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    folder = resolve_folder(spark, path)
    file_system, root = fs.FileSystem.from_uri(folder.uri)
    file_system.create_dir(root)
    return folder


def split_into_files(
    sized_items: Iterable[tuple[int, Item]], limit: int
) -> Iterator[tuple[str, Iterator[Item]]]:
    """Group a task's items into files, rolling over once a file's size reaches ``limit``. Names sort in write order."""

    def assign_file_indices() -> Iterator[tuple[int, Item]]:
        file_index = file_size = 0
        for size, item in sized_items:
            if file_size >= limit:
                file_index, file_size = file_index + 1, 0
            file_size += size
            yield file_index, item

    for file_index, items in groupby(assign_file_indices(), key=lambda pair: pair[0]):
        yield f"{TaskContext.get().partitionId():08d}-{file_index:06d}", (
            item for _, item in items
        )
