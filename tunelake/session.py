"""SparkSession setup, with helpers for concurrent actions and caching."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The settings below affect only performance and reliability, never results.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without this, a long-running stream would retain the checkpoint files of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
CLUSTER_DEFAULTS = {
    # RocksDB keeps streaming state off the executor JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tunelake", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the defaults above for keys not set by the cluster or ``conf``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(conf or {})})
        .getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    defaults = SQL_DEFAULTS if is_local_mode(spark) else SQL_DEFAULTS | CLUSTER_DEFAULTS
    for key, value in defaults.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    app_name: str = "tunelake",
    cores: int | str = "*",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    return build_session(
        app_name, {"spark.master": f"local[{cores}]", **LOCAL_SETTINGS, **(conf or {})}
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as with ``local[8]``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a small number of independent Spark actions concurrently, returning results in the order of ``items``."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
