"""Path utilities for Hadoop-compatible file systems, and the application's shared scratch space."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tunelake.session import is_local_mode

_SCRATCH_DIR_NAME = f"tunelake-{uuid.uuid4().hex}"
_SCRATCH_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Arguments = ParamSpec("Arguments")
_working_tables: ContextVar[list[str]] = ContextVar("working_tables")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, so that it resolves the same way on every node and in the catalog."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob ``pattern``, relative to ``folder``."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches and that outlives each of them: ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset and gets a temporary folder, which
    is removed when the process ends.
    """
    context = spark.sparkContext
    with _SCRATCH_LOCK:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = tempfile.mkdtemp(prefix="tunelake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    root = f"{get_shared_dir(spark).rstrip('/')}/{_SCRATCH_DIR_NAME}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, root)
    if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
        file_system.deleteOnExit(hadoop_path)
    return f"{root}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but writes Parquet so that downstream plans get column pruning and accurate sizes."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, compression="zstd")
    _working_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialized(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to ``materialize`` its result, then delete the intermediate tables it materialized."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        token = _working_tables.set(intermediate_paths := [])
        try:
            rows = compute(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        result = materialize(rows)
        for path in intermediate_paths:
            file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
            file_system.delete(hadoop_path, True)
        return result

    return wrapper


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files as soon as it finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
