"""Streaming aggregations over event-time windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelake.functions.events import (
    ALLOWED_LATENESS,
    COUNT_COLUMNS,
    COUNT_WINDOW,
    is_event_type,
    count_by_event_type,
)
from tunelake.functions.text import has_text
from tunelake.functions.times import (
    utc_window,
    format_duration,
    timestamp_to_ntz,
    hour_start,
    ntz_to_timestamp,
)
from tunelake.operators.ranking import top_n_per_group
from tunelake.plans.marts import read_track_attributes
from tunelake.plans.staging import get_latest_window_totals
from tunelake.plans.windows import count_events_by_track_window, with_window_columns
from tunelake.schemas import WINDOW_COUNTS_SCHEMA, to_ddl
from tunelake.session import cached
from tunelake.sources.files import materialize
from tunelake.sources.lake import LIVE_WINDOWS, Lake
from tunelake.sources.messages import parse_valid_events
from tunelake.streaming.job import UpsertJob, StreamJob
from tunelake.streaming.journal import BatchLog, hour_partition, explode_hour_partitions
from tunelake.streaming.resends import SeenIdStore, deduplicate_events

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def _count_watermarked_windows(
    messages: DataFrame, group_key: str, aggs: list[Column]
) -> DataFrame:
    """Count events per five-minute window and ``group_key``, using a watermark to evict closed windows from state."""
    events = parse_valid_events(messages).withColumn(
        "instant", ntz_to_timestamp(F.col("event_ts"))
    )
    watermarked_df = events.withWatermark("instant", format_duration(ALLOWED_LATENESS))
    counts_df = watermarked_df.groupBy(
        utc_window("instant", COUNT_WINDOW), group_key
    ).agg(*aggs)
    ntz_window = F.struct(
        *[
            timestamp_to_ntz(f"window.{bound}").alias(bound)
            for bound in ("start", "end")
        ]
    )
    return with_window_columns(counts_df.withColumn("window", ntz_window))


def _sum_counts(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum ``count_cols``, grouping by all other columns."""
    return df.groupBy(*df.drop(*count_cols).columns).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


class WindowCounts(StreamJob):
    """Logs the running totals of updated windows at each trigger; events over ten minutes late may be dropped."""

    name = LIVE_WINDOWS
    schema = to_ddl(WINDOW_COUNTS_SCHEMA)

    def __init__(self, lake: Lake, checkpoint_dir: str | None = None):
        super().__init__(lake, checkpoint_dir)
        self.journal = BatchLog(self.output, self.schema)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        totals = _count_watermarked_windows(messages, "track_id", count_by_event_type())
        return totals.writeStream.outputMode("update").foreachBatch(self.journal.write)

    def result(self) -> DataFrame:
        return get_latest_window_totals(self.journal.read().drop("day", "batch_id"))


class ClosedWindows(StreamJob):
    """Appends each window's event counts by device type once, after the watermark passes the window end."""

    name = "closed_windows"
    schema = f"{_WINDOW_SCHEMA}, device_type string, event_count bigint"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        device_counts = _count_watermarked_windows(
            messages, "device_type", [F.count("*").alias("event_count")]
        )
        return (
            device_counts.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", self.output.path)
        )


class ExactWindowCounts(UpsertJob):
    """Upserts counts per window and track, deduplicating by event id regardless of lateness."""

    name = "exact_window_counts"
    schema = to_ddl(WINDOW_COUNTS_SCHEMA)
    digest_schema = schema

    def __init__(self, lake: Lake, checkpoint_dir: str | None = None):
        super().__init__(lake, checkpoint_dir)
        self.seen = SeenIdStore(lake.table("seen_ids", self.name))

    def apply_events(self, events: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_events(events, "event_id", "track_id", "event_type", "event_ts")
        ) as deduped_df:
            super().apply_events(self.seen.admit(deduped_df, batch_id), batch_id)

    def digest(self, events: DataFrame) -> DataFrame:
        return (
            count_events_by_track_window(events, "event_ts")
            .drop("day")
            .select("*", hour_partition("window_start"))
        )

    def compact(self, state_df: DataFrame) -> DataFrame:
        return _sum_counts(state_df, COUNT_COLUMNS)


class TrendingTracks(UpsertJob):
    """Maintains the top eight tracks by play count in one-hour windows that slide every 15 minutes."""

    name = "trending_tracks"
    schema = f"{_WINDOW_SCHEMA}, place int, track_id string, plays bigint"
    digest_schema = "quarter_start timestamp_ntz, track_id string, plays bigint"
    length = timedelta(hours=1)
    slide = timedelta(minutes=15)
    places = 8

    def digest(self, events: DataFrame) -> DataFrame:
        plays = events.filter(is_event_type("play")).dropna(subset="track_id")
        grouped_plays = plays.groupBy(
            utc_window("event_ts", self.slide)["start"].alias("quarter_start"),
            "track_id",
        )
        # A 15-minute interval can also belong to sliding windows that start in the previous hour partition.
        start = F.col("quarter_start")
        hours = explode_hour_partitions(start - (self.length - self.slide), start)
        return grouped_plays.agg(F.count("*").alias("plays")).select("*", hours)

    def compact(self, state_df: DataFrame) -> DataFrame:
        return _sum_counts(state_df, ["plays"])

    def summarise(self, state_df: DataFrame) -> DataFrame:
        windowed_df = state_df.select(
            "*", utc_window("quarter_start", self.length, self.slide)
        )
        in_partition_df = windowed_df.filter(
            hour_partition("window.start") == F.col("hour")
        )
        play_counts = in_partition_df.groupBy("hour", "window", "track_id").agg(
            F.sum("plays").alias("plays")
        )
        top_tracks = top_n_per_group(
            play_counts, ["window"], self.places, [F.desc("plays"), "track_id"]
        )
        return with_window_columns(top_tracks).drop("day")


class GenreCounts(UpsertJob):
    """Maintains hourly event counts by genre, using the track dimension as of job start."""

    name = "genre_counts"
    schema = "hour_start timestamp_ntz, genre string, event_count bigint, play_count bigint, skip_count bigint"
    digest_schema = schema

    @cached_property
    def genres(self) -> DataFrame:
        """A snapshot of the genre lookup, materialized so a dimension rebuild cannot affect the running job."""
        return materialize(
            read_track_attributes(self.lake)
            .filter(has_text("genre"))
            .select("track_id", "genre")
        )

    def digest(self, events: DataFrame) -> DataFrame:
        # Pre-aggregate to avoid join skew: a hot track is reduced to one row per hour.
        hour = hour_start("event_ts").alias("hour_start")
        track_counts = events.groupBy(hour, "track_id").agg(
            F.count("*").alias("event_count"), *count_by_event_type(("play", "skip"))
        )
        enriched_df = track_counts.join(self.genres, "track_id", "left").drop(
            "track_id"
        )
        return self.compact(enriched_df.select("*", hour_partition("hour_start")))

    def compact(self, state_df: DataFrame) -> DataFrame:
        return _sum_counts(state_df, ["event_count", "play_count", "skip_count"])


def stream_window_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    legs: int = 2,
) -> DataFrame:
    """Count each track's plays, skips and likes per five-minute window for the live dashboard.

    Low latency but approximate: redelivered messages count again, and events over ten minutes late may be dropped.
    """
    return WindowCounts(Lake(spark, source_dir, warehouse_dir)).replay(legs)


def stream_closed_windows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    legs: int = 2,
) -> DataFrame:
    """Append final five-minute event counts by device type, for consumers that cannot handle updates.

    A window is written once the maximum event time is ten minutes past its end.
    """
    return ClosedWindows(Lake(spark, source_dir, warehouse_dir)).replay(legs)


def stream_window_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    legs: int = 2,
) -> DataFrame:
    """Maintain an exact version of the live track counts: each event is counted once, regardless of lateness."""
    return ExactWindowCounts(Lake(spark, source_dir, warehouse_dir)).replay(legs)


def stream_trending_hourly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the top eight tracks by play count in one-hour windows that slide every 15 minutes."""
    return TrendingTracks(Lake(spark, source_dir, warehouse_dir)).catch_up()


def stream_genre_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain hourly event, play and skip counts by genre string; tracks without a genre are grouped under null."""
    return GenreCounts(Lake(spark, source_dir, warehouse_dir)).catch_up()
