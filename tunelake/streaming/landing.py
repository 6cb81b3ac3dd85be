"""Stream ingestion: valid messages go to the event table, invalid ones to a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tunelake.schemas import RAW_SCHEMAS, to_ddl
from tunelake.session import cached
from tunelake.sources.lake import LANDED_EVENTS, Lake
from tunelake.sources.messages import decode_messages, parse_valid_events
from tunelake.streaming.job import StreamJob
from tunelake.streaming.journal import BatchLog
from tunelake.streaming.resends import SeenIdStore, deduplicate_events


class EventLanding(StreamJob):
    """Appends events to the event table, deduplicated by event id regardless of lateness; see ``Lake.events``."""

    name = LANDED_EVENTS
    schema = to_ddl(RAW_SCHEMAS["play_events"])

    def __init__(self, lake: Lake, checkpoint_dir: str | None = None):
        super().__init__(lake, checkpoint_dir)
        self.journal = BatchLog(self.output, self.schema)
        self.seen = SeenIdStore(
            lake.table("seen_ids", self.name), history=lake.raw("play_events")
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write the events whose ids are not already in the historical data or an earlier batch."""
        events = (
            parse_valid_events(messages)
            .dropna(subset="event_id")
            .withColumnRenamed("event_ts", "ts")
        )
        with cached(
            deduplicate_events(events, *RAW_SCHEMAS["play_events"].names)
        ) as deduped_df:
            self.journal.write(
                self.seen.admit(deduped_df, batch_id).withColumn(
                    "day", F.to_date("ts")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        history_df = self.lake.raw("play_events")
        landed_df = self.journal.read().select(
            *history_df.columns, F.lit(True).alias("is_new")
        )
        return history_df.withColumn("is_new", F.lit(False)).unionByName(landed_df)


class DeadLetters(StreamJob):
    """Stores every invalid message with its raw payload and rejection reason."""

    name = "dead_letters"
    schema = "msg_shard int, msg_offset bigint, arrived_at timestamp_ntz, value_bytes int, reason string"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        invalid_df = decode_messages(messages).filter(F.isnull("event_ts"))
        dead_letters_df = invalid_df.select(
            *messages.columns,
            F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
            "reason",
            F.to_date("arrived_at").alias("day"),
        )
        return (
            dead_letters_df.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", self.output.path)
        )


def stream_land_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    legs: int = 2,
) -> DataFrame:
    """Append new events from the message archive to the event table, and return the full table.

    Deduplication keeps the first message to arrive for each event id. Stored events are never updated.
    """
    return EventLanding(Lake(spark, source_dir, warehouse_dir)).replay(legs)


def stream_dead_letters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write invalid archived messages to the dead-letter table, and return them with their rejection reasons."""
    return DeadLetters(Lake(spark, source_dir, warehouse_dir)).catch_up()
