"""Access to a job's source tables and its output warehouse."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunelake.schemas import RAW_SCHEMAS, WINDOW_COUNTS_SCHEMA
from tunelake.sources.files import new_scratch_path
from tunelake.sources.tables import Table

# Live-layer tables that streaming jobs write to extend the event history and the window log.
LANDED_EVENTS = "landed_events"
LIVE_WINDOWS = "window_counts"


class Lake:
    """Source tables at ``<source_dir>/<name>.parquet``, outputs at ``<warehouse_dir>/<layer>/<name>``.

    Sources are read-only. Without a ``warehouse_dir``, outputs go to a scratch directory under
    ``spark.checkpoint.dir`` that is deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        self.derived: dict[str, DataFrame] = {}
        self._warehouse_dir = str(warehouse_dir).rstrip("/") if warehouse_dir else None
        self._lock = threading.Lock()

    @property
    def warehouse_dir(self) -> str:
        """The warehouse directory. Defaults to a scratch path allocated on first access."""
        with self._lock:
            self._warehouse_dir = self._warehouse_dir or new_scratch_path(self.spark)
        return self._warehouse_dir

    def source(self, name: str) -> Table:
        """Return a source table."""
        return Table(self.spark, f"{self.source_dir}/{name}.parquet")

    def table(self, layer: str, name: str) -> Table:
        """Return a warehouse table, which may not exist yet."""
        return Table(self.spark, f"{self.warehouse_dir}/{layer}/{name}")

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the table's directory exists in the warehouse."""
        return self._warehouse_dir is not None and self.table(layer, name).exists()

    def raw_table(self, name: str) -> Table:
        """Return the raw table loaded into the warehouse, falling back to the source table."""
        if not self.holds("raw", name):
            return self.source(name)
        loaded = self.table("raw", name)
        if not loaded.is_complete():
            raise RuntimeError(
                f"The last load of {loaded.path} did not finish; load it again."
            )
        return loaded

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.raw_table(name).read(RAW_SCHEMAS[name])

    def events(self) -> DataFrame:
        """Return the union of historical events and those landed from the message stream."""
        return self._continued("play_events", LANDED_EVENTS, RAW_SCHEMAS["play_events"])

    def window_log(self) -> DataFrame:
        """Return the log of running window totals: the historical log plus every live count update."""
        return self._continued("play_windows", LIVE_WINDOWS, WINDOW_COUNTS_SCHEMA)

    def _continued(
        self, raw_name: str, live_name: str, live_schema: StructType
    ) -> DataFrame:
        history = self.raw(raw_name)
        if not self.holds("live", live_name):
            return history
        return history.unionByName(
            self.table("live", live_name).read(live_schema).select(*history.columns)
        )
