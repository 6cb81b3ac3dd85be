"""Monitoring reports for data freshness, ingestion lag and stream health."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import ALLOWED_LATENESS
from tunelake.functions.numbers import total
from tunelake.functions.times import (
    hour_start,
    seconds_between,
    timestamp_literal,
    whole_seconds_between,
)
from tunelake.operators.ordered import with_preceding_max, with_preceding_sum
from tunelake.operators.sessions import END, START, aggregate_activity_spans
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.sources.files import checkpoint
from tunelake.sources.lake import Lake
from tunelake.sources.messages import MESSAGE_KEY, decode_messages, parse_valid_events
from tunelake.sources.tables import create_small_df

log = logging.getLogger(__name__)

MAX_EVENT_GAP = timedelta(minutes=10)
WARN_AGE = timedelta(hours=2)
ERROR_AGE = timedelta(hours=6)

# Default ``as_of`` values for the April 2024 archive: the end of its event data and of its message data.
# The CLI passes the current time instead.
EVENTS_ARCHIVED_UNTIL = datetime(2024, 4, 22)
MESSAGES_ARCHIVED_UNTIL = datetime(2024, 4, 24)


def check_freshness(
    source_name: str, df: DataFrame, timestamp_col: str, as_of: datetime
) -> DataFrame:
    """Return one row with a source's latest timestamp, its age and a ``status`` ('error' if it has no timestamps)."""
    latest_ts = F.max(timestamp_col)
    checked_at = timestamp_literal(as_of)
    age = checked_at - latest_ts
    return df.agg(
        F.lit(source_name).alias("source_table"),
        latest_ts.alias("newest_at"),
        whole_seconds_between(latest_ts, checked_at).alias("age_seconds"),
        F.when(age <= WARN_AGE, "pass")
        .when(age <= ERROR_AGE, "warn")
        .otherwise("error")
        .alias("status"),
    )


def compute_ingestion_lag(
    messages: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Count valid messages per shard whose event id is not yet in ``events``, and compute the age of the oldest.

    Lag is measured up to ``as_of``, so it keeps growing even on an idle shard.
    """
    decoded = decode_messages(messages)
    valid_event_id = F.when(F.isnotnull("event_ts"), F.col("event_id")).alias(
        "event_id"
    )
    # Pre-aggregate so that heavily redelivered events and null event ids do not skew the join.
    message_counts = decoded.groupBy("msg_shard", valid_event_id).agg(
        F.count("*").alias("copies"), F.min("arrived_at").alias("first_at")
    )
    joined = message_counts.join(
        events.select("event_id", F.lit(True).alias("is_landed")), "event_id", "left"
    )
    is_pending = F.isnotnull("event_id") & F.isnull("is_landed")
    oldest_pending = F.min(F.when(is_pending, F.col("first_at")))
    return joined.groupBy("msg_shard").agg(
        F.sum("copies").alias("messages"),
        total(F.when(is_pending, F.col("copies"))).alias("pending_messages"),
        oldest_pending.alias("oldest_pending_at"),
        F.greatest(
            whole_seconds_between(oldest_pending, timestamp_literal(as_of)), F.lit(0)
        ).alias("lag_seconds"),
    )


def compute_hourly_latency(messages: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum event-to-arrival latency in milliseconds per arrival hour.

    Percentiles are derived from a cumulative count over each hour's distinct latencies, so no task has
    to hold a full hour of messages.
    """
    latency_ms = F.floor(
        seconds_between(F.col("event_ts"), F.col("arrived_at")) * 1000
    ).cast("bigint")
    hour = hour_start("arrived_at")
    latency_counts = checkpoint(
        messages.groupBy(hour.alias("arrival_hour"), latency_ms.alias("ms")).count()
    )
    hourly_totals = latency_counts.groupBy("arrival_hour").agg(
        F.sum("count").alias("messages")
    )
    cumulative_counts = with_preceding_sum(
        latency_counts, ["arrival_hour"], ["ms"], F.col("count"), "faster"
    )

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(F.col("faster") * 100 < F.col("messages") * percent, F.col("ms"))
        )

    return (
        lookup_join(
            cumulative_counts, hourly_totals, ["arrival_hour"], keys_like=latency_counts
        )
        .groupBy("arrival_hour", "messages")
        .agg(
            percentile(50).alias("p50_ms"),
            percentile(95).alias("p95_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def find_event_gaps(events: DataFrame, max_gap: timedelta = MAX_EVENT_GAP) -> DataFrame:
    """Return the gaps between consecutive event timestamps that exceed ``max_gap``."""
    spans = aggregate_activity_spans(events, [], "ts", max_gap)
    gaps = with_preceding_max(
        spans.drop("window"), [], [START], F.col(END), "last_seen_at"
    )
    gap_start = F.col("last_seen_at")
    gap_end = F.col(START)
    return gaps.filter(gap_end - gap_start > max_gap).select(
        gap_start,
        gap_end.alias("resumed_at"),
        whole_seconds_between(gap_start, gap_end).alias("silent_seconds"),
    )


def find_late_arrivals(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return decoded messages more than ``allowed_lateness`` behind the maximum event time seen on arrival."""
    projected = checkpoint(
        messages.select("arrived_at", *MESSAGE_KEY, "track_id", "event_ts")
    )
    # Break arrival-time ties by latest event first, so that the other tied messages are compared against it.
    order_by = ["arrived_at", F.desc("event_ts"), *MESSAGE_KEY]
    with_max_ts = with_preceding_max(
        projected, [], order_by, F.col("event_ts"), "newest_event_ts"
    ).drop("arrived_at")
    event_ts = F.col("event_ts")
    max_ts = F.col("newest_event_ts")
    return with_max_ts.filter(max_ts - event_ts > allowed_lateness).withColumn(
        "behind_seconds", whole_seconds_between(event_ts, max_ts)
    )


def stream_health_monitor(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = EVENTS_ARCHIVED_UNTIL,
    alert: Callable[[str], None] = log.error,
) -> DataFrame:
    """Check that the topic has shards and that events landed in the ten minutes before ``as_of``.

    Calls ``alert`` if the stream is stale. The status row is returned either way.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    recent_count = F.count_if(F.col("ts") >= timestamp_literal(as_of - MAX_EVENT_GAP))
    event_counts = lake.events().agg(
        F.count("*").alias("total_events"), recent_count.alias("recent_events")
    )
    shard_count = lake.raw("play_messages").agg(F.count_distinct("msg_shard")).scalar()
    health = event_counts.select(
        shard_count.alias("shards"),
        "*",
        (F.col("recent_events") == 0).alias("is_stale"),
    )
    status = health.first()
    if status.shards == 0:
        log.warning("The topic holds no messages.")
    if status.is_stale:
        alert(f"No events have landed since {as_of - MAX_EVENT_GAP}.")
    return create_small_df(spark, [status], health.schema).select(
        timestamp_literal(as_of).alias("as_of"), "*"
    )


def stream_consumer_lag(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = MESSAGES_ARCHIVED_UNTIL,
) -> DataFrame:
    """Report the pending message count and consumer lag at ``as_of`` for each shard of the topic."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return compute_ingestion_lag(lake.raw("play_messages"), lake.events(), as_of)


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = MESSAGES_ARCHIVED_UNTIL,
) -> DataFrame:
    """Check the age of each timestamped source's latest record: 'warn' after two hours, 'error' after six."""
    lake = Lake(spark, source_dir, warehouse_dir)
    sources = [
        ("play_events", lake.events(), "ts"),
        ("play_windows", lake.window_log(), "window_end"),
        ("play_messages", lake.raw("play_messages"), "arrived_at"),
        ("landing_files", lake.raw("landing_files"), "delivered_at"),
    ]
    return union_all(check_freshness(*source, as_of) for source in sources)


def ingestion_latency(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report hourly percentiles of the latency between event time and message arrival."""
    return compute_hourly_latency(
        parse_valid_events(Lake(spark, source_dir, warehouse_dir).raw("play_messages"))
    )


def event_outages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List historical gaps of more than ten minutes in the event table."""
    return find_event_gaps(Lake(spark, source_dir, warehouse_dir).events())


def late_event_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List messages the streaming counts may drop as late: over ten minutes behind the latest event on arrival."""
    return find_late_arrivals(
        parse_valid_events(Lake(spark, source_dir, warehouse_dir).raw("play_messages"))
    )
