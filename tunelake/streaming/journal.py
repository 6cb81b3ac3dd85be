"""Exactly-once output of micro-batches to plain Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.sources.tables import Table, collect_partition_values


def hour_partition(ts: Column | str) -> Column:
    """Return the ``hour`` partition value for a timestamp, formatted as ``2024-04-22T07``."""
    return F.format_string("%sT%02d", F.to_date(ts).cast("string"), F.hour(ts)).alias(
        "hour"
    )


def explode_hour_partitions(start_ts: Column, end_ts: Column) -> Column:
    """Generate a row for each timestamp's hour partition, or one row if both fall in the same hour."""
    return F.explode(
        F.array_distinct(F.array(hour_partition(start_ts), hour_partition(end_ts)))
    ).alias("hour")


class BatchLog:
    """An append-only table partitioned by event-time ``day`` and ``batch_id``.

    Writes are idempotent: a retried batch overwrites its own partitions, so failures create no duplicates.
    An empty batch writes no files. ``columns_ddl`` declares all columns except ``day`` and ``batch_id``.
    """

    def __init__(self, table: Table, columns_ddl: str):
        self.table = table
        self.schema = f"{columns_ddl}, day date, batch_id bigint"

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. ``batch_df`` must include a ``day`` column."""
        self.table.replace_partitions(
            batch_df.withColumn("batch_id", F.lit(batch_id)), ["day", "batch_id"]
        )

    def has_rows(self) -> bool:
        """Return whether any batch has written rows."""
        return bool(self.table.partition_values("day"))

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.table.read_or_empty(self.schema)


class HourlyStateStore:
    """Job state partitioned by event-time ``hour``, compacted by every micro-batch that updates the hour.

    Each hour is double-buffered across two ``turn`` partitions. A batch reads the one most recently written by
    an earlier batch and overwrites the other, so every retry reads the same input.
    """

    def __init__(self, table: Table, columns_ddl: str):
        self.table = table
        self.schema = f"{columns_ddl}, batch_id bigint, hour string, turn int"

    def has_rows(self) -> bool:
        """Return whether any batch has written rows."""
        return bool(self.table.partition_values("hour"))

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        compact: Callable[[DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Merge a cached batch and return the full state of the affected hours, or None if the batch is empty."""
        hours = collect_partition_values(batch_df, "hour")
        if not hours:
            return None
        read_turns = self._turns_before(hours, batch_id)
        write_turns = {hour: 1 - read_turns.get(hour, 1) for hour in hours}
        merged_df = compact(self._read(read_turns).unionByName(batch_df))
        turn_col = (
            F.col("hour")
            .isin([hour for hour in hours if write_turns[hour]])
            .cast("int")
        )
        output_df = merged_df.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "turn": turn_col}
        )
        self.table.replace_partitions(output_df, ["hour", "turn"])
        return self._read(write_turns)

    def _turns_before(self, hours: list[str], batch_id: int) -> dict[str, int]:
        existing_hours = set(hours) & set(self.table.partition_values("hour"))
        if not existing_hours:
            return {}
        state_df = self.table.read_partitions(
            self.schema, [f"hour={hour}" for hour in existing_hours]
        )
        prior_state_df = state_df.filter(F.col("batch_id") < batch_id)
        return dict(
            prior_state_df.groupBy("hour").agg(F.max_by("turn", "batch_id")).collect()
        )

    def _read(self, turn_by_hour: dict[str, int]) -> DataFrame:
        partition_paths = [
            f"hour={hour}/turn={turn}" for hour, turn in turn_by_hour.items()
        ]
        return self.table.read_partitions(self.schema, partition_paths).drop(
            "batch_id", "turn"
        )
