"""Per-listener streaming jobs: sessionization and like attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import SESSION_GAP, is_event_type, count_by_event_type
from tunelake.operators.ordered import with_as_of_time
from tunelake.operators.sessions import (
    END,
    START,
    aggregate_activity_spans,
    merge_spans,
)
from tunelake.sources.lake import Lake
from tunelake.sources.messages import MESSAGE_KEY
from tunelake.streaming.job import UpsertJob
from tunelake.streaming.journal import hour_partition, explode_hour_partitions


class ListeningSessions(UpsertJob):
    """Maintains each listener's sessions; a late event may extend a session or merge two.

    Stored sessions are split at hour boundaries, so a long-running session does not keep rewriting old partitions.
    ``result`` merges the segments.
    """

    name = "listening_sessions"
    schema = f"user_id string, {START} timestamp_ntz, {END} timestamp_ntz, event_count bigint, play_count bigint"
    digest_schema = schema
    counts = ("event_count", "play_count")

    def digest(self, events: DataFrame) -> DataFrame:
        aggs = [F.count("*").alias("event_count"), *count_by_event_type(("play",))]
        spans = aggregate_activity_spans(
            events.dropna(subset="user_id"), ["user_id"], "event_ts", SESSION_GAP, aggs
        )
        return spans.drop("window").select("*", hour_partition(START))

    def compact(self, state_df: DataFrame) -> DataFrame:
        return merge_spans(state_df, ["hour", "user_id"], SESSION_GAP, self.counts)

    def result(self) -> DataFrame:
        return merge_spans(super().result(), ["user_id"], SESSION_GAP, self.counts)


class LikeAttribution(UpsertJob):
    """Attributes each like to the listener's latest play of that track in the preceding ten minutes."""

    name = "like_attribution"
    schema = (
        "msg_shard int, msg_offset bigint, user_id string, track_id string,"
        " liked_at timestamp_ntz, played_at timestamp_ntz"
    )
    digest_schema = "msg_shard int, msg_offset bigint, user_id string, track_id string, event_type string, event_ts timestamp_ntz"
    reach = timedelta(minutes=10)

    def digest(self, events: DataFrame) -> DataFrame:
        filtered_df = events.filter(
            is_event_type("play") | is_event_type("like")
        ).dropna(subset=["user_id", "track_id"])
        ts = F.col("event_ts")
        # Replicate plays near the end of an hour into the next partition, where they may match early likes.
        hours = explode_hour_partitions(
            ts, F.when(is_event_type("play"), ts + self.reach).otherwise(ts)
        )
        return filtered_df.select(
            *MESSAGE_KEY, "user_id", "track_id", "event_type", ts, hours
        )

    def compact(self, state_df: DataFrame) -> DataFrame:
        # Any play could still match a late-arriving like, so all rows must be retained.
        return state_df

    def summarise(self, state_df: DataFrame) -> DataFrame:
        likes = state_df.filter(is_event_type("like")).drop("event_type")
        plays = state_df.filter(is_event_type("play"))
        join_keys = ["hour", "user_id", "track_id"]
        attributed_df = with_as_of_time(
            likes,
            plays,
            join_keys,
            "event_ts",
            self.reach,
            "played_at",
            row_ids=MESSAGE_KEY,
        )
        return attributed_df.withColumnRenamed("event_ts", "liked_at")


def stream_listening_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each listener's sessions from the stream; a late event may extend a session or merge two."""
    return ListeningSessions(Lake(spark, source_dir, warehouse_dir)).catch_up()


def stream_like_attribution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each like to the listener's latest play of that track within the preceding ten minutes, even if out of order."""
    return LikeAttribution(Lake(spark, source_dir, warehouse_dir)).catch_up()
