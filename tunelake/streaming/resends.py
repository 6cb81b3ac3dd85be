"""Event deduplication for an at-least-once message bus that may redeliver at any later time."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import sql_string_literal
from tunelake.operators.dedup import deduplicate_by_key
from tunelake.operators.sizing import estimate_size_bytes
from tunelake.operators.unions import union_all
from tunelake.session import get_shuffle_partitions
from tunelake.sources import files
from tunelake.sources.messages import ARRIVAL_ORDER
from tunelake.sources.tables import SUCCESS_MARKER_OPTIONS, Table


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for the first message to arrive per event id, and for every message with a null id."""
    # Key messages with a null id by offset and shard, so they do not form a hot key.
    key = F.coalesce(
        F.concat("event_id", F.lit("#")), F.concat_ws("/", "msg_offset", "msg_shard")
    ).alias("copy_key")
    return deduplicate_by_key(
        events.select(key, *ARRIVAL_ORDER, *columns), ["copy_key"], keep=columns
    ).drop("copy_key")


class SeenIdStore:
    """An index of event ids from ``history`` and all micro-batches so far, bucketed so lookups never shuffle it.

    Ids are stored in sorted runs with LSM-style compaction: after ``n`` batches there is one run for each set bit
    ``k`` of ``n``, holding the ids of ``2**k`` batches. Each id is therefore rewritten O(log n) times, and a batch
    only overwrites an inactive run, which makes retries idempotent.
    """

    def __init__(self, table: Table, history: DataFrame | None = None):
        self._table, self._history = table, history

    def admit(self, deduped_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the ids in a batch's cached ``deduplicate_events`` output, and return rows with a new or null id."""
        ids = deduped_df.select("event_id").dropna()
        target_level = ((batch_id + 1) & ~batch_id).bit_length() - 1
        runs_to_merge = [
            self._read(deduped_df.sparkSession, self._run(level))
            for level in range(target_level)
        ]
        self._write(union_all([ids, *runs_to_merge]), self._run(target_level))
        new_df = deduped_df.dropna(subset="event_id").join(
            self.known(ids, batch_id), "event_id", "left_anti"
        )
        return new_df.unionByName(deduped_df.filter(F.isnull("event_id")))

    def known(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """Hash join ``ids`` (the build side) to the history and earlier batches, returning one row per stored match."""
        active_runs = [
            self._run(level)
            for level in range(batch_id.bit_length())
            if batch_id >> level & 1
        ]
        run_dfs = [
            self._read(ids.sparkSession, run)
            for run in (*active_runs, *self._history_runs)
        ]
        lookup_ids = ids.repartition(self._buckets, "event_id").hint("shuffle_hash")
        return union_all(
            [
                ids.limit(0),
                *(
                    run_df.join(lookup_ids, "event_id", "left_semi")
                    for run_df in run_dfs
                ),
            ]
        )

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed to the session's shuffle partition count at the first write."""
        return int(
            next(
                iter(self._table.partition_values("buckets")),
                get_shuffle_partitions(self._table.spark),
            )
        )

    @cached_property
    def _history_runs(self) -> list[Table]:
        """The runs indexing the historical ids, built once and rebuilt only if the input files change."""
        if self._history is None:
            return []
        fingerprint = repr(
            (sorted(self._history.inputFiles()), estimate_size_bytes(self._history))
        )
        run = self._run(
            f"history-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        )
        if not run.is_complete():
            self._write(self._history.select("event_id").dropna(), run)
        return [run]

    def _run(self, name: int | str) -> Table:
        return self._table.partition(buckets=self._buckets, run=name)

    def _write(self, ids: DataFrame, run: Table) -> None:
        writer = (
            ids.repartition(self._buckets, "event_id")
            .write.bucketBy(self._buckets, "event_id")
            .sortBy("event_id")
        )
        with _temporary_table_name(ids.sparkSession) as name:
            writer.saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=files.qualify_path(run.spark, run.path),
                **SUCCESS_MARKER_OPTIONS,
            )

    def _read(self, spark: SparkSession, run: Table) -> DataFrame:
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} (event_id string) USING parquet CLUSTERED BY (event_id) SORTED BY (event_id) "
                f"INTO {self._buckets} BUCKETS LOCATION {sql_string_literal(files.qualify_path(spark, run.path))}"
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield an external table name, as bucketing requires the catalog. On exit, drop the table but keep its files."""
    name = f"tunelake_ids_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
