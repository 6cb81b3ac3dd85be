"""Windowed counts with a schema shared by the batch backfill and the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.events import COUNT_WINDOW, count_by_event_type
from tunelake.functions.times import utc_window


def with_window_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``, and add its start date as ``day``."""
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[name for name in df.columns if name != "window"],
        F.to_date("window.start").alias("day"),
    )


def count_events_by_track_window(events: DataFrame, time_column: str) -> DataFrame:
    """Count plays, skips and likes per track and five-minute window of ``time_column``. Empty windows are omitted."""
    return with_window_columns(
        events.groupBy(utc_window(time_column, COUNT_WINDOW), "track_id").agg(
            *count_by_event_type()
        )
    )
