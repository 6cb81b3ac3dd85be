"""Base classes for streaming jobs, covering output and checkpoint locations and run modes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunelake.session import cached
from tunelake.sources import files
from tunelake.sources.lake import Lake
from tunelake.sources.messages import parse_valid_events
from tunelake.streaming import archive
from tunelake.streaming.journal import BatchLog, HourlyStateStore

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job from the message bus to the warehouse table ``live/<name>``, partitioned by day or hour.

    Progress is stored in ``checkpoint_dir``, by default ``checkpoints/<name>`` in the warehouse, so a job
    restarted with the same source resumes where it stopped.
    """

    name: ClassVar[str]
    schema: ClassVar[str]
    interval: ClassVar[str] = "1 minute"
    journal: BatchLog | HourlyStateStore | None = None

    def __init__(self, lake: Lake, checkpoint_dir: str | None = None):
        self.lake = lake
        self.output = lake.table("live", self.name)
        self.checkpoint_dir = (
            checkpoint_dir or lake.table("checkpoints", self.name).path
        )

    @abstractmethod
    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink for a stream of messages."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.output.read_or_empty(f"{self.schema}, day date").drop("day")

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query in the background with trigger interval ``every``, defaulting to the job's ``interval``."""
        return (
            self._checkpointed(messages)
            .trigger(processingTime=every or self.interval)
            .start()
        )

    def drain(self, messages: DataFrame) -> None:
        """Process all currently available messages, then stop."""
        query = self._checkpointed(messages).trigger(availableNow=True).start()
        query.awaitTermination()
        for progress in query.recentProgress:
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            log.info(
                "%s batch %d: %d messages, %d late updates",
                self.name,
                progress.batchId,
                progress.numInputRows,
                late_count,
            )

    def catch_up(self) -> DataFrame:
        """Process any archive files the job has not read yet, and return the result."""
        self.drain(archive.stream_in_file_order(self.lake))
        return self.result()

    def replay(self, legs: int) -> DataFrame:
        """Replay the archive in arrival order as at least ``legs`` chunks, restarting the query for each."""
        for messages in archive.stream_in_arrival_order(
            self.lake, self.lake.table("inbox", self.name), legs
        ):
            self.drain(messages)
        return self.result()

    def _checkpointed(self, messages: DataFrame) -> DataStreamWriter:
        # A new checkpoint restarts batch IDs at 0, which would overwrite existing batches in the journal.
        is_new_checkpoint = not files.exists(
            self.lake.spark, f"{self.checkpoint_dir}/offsets"
        )
        if is_new_checkpoint and self.journal and self.journal.has_rows():
            raise RuntimeError(
                f"{self.journal.table.path} was written under another checkpoint."
            )
        return self.writer(messages).option("checkpointLocation", self.checkpoint_dir)


class UpsertJob(StreamJob):
    """A streaming job that updates its output for arbitrarily late events.

    Without a watermark, Spark's streaming state would grow without bound, so these jobs keep their state in a journal
    instead. Each micro-batch is pre-aggregated and merged into the affected hourly partitions, and only those hours
    are recomputed. No other partitions are read or written, and reprocessing a batch is idempotent.
    """

    digest_schema: ClassVar[str]
    interval = "5 minutes"

    def __init__(self, lake: Lake, checkpoint_dir: str | None = None):
        super().__init__(lake, checkpoint_dir)
        self.journal = HourlyStateStore(
            lake.table("journals", self.name), self.digest_schema
        )

    @abstractmethod
    def digest(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate a batch into state rows, keyed by each ``hour`` whose output they affect."""

    @abstractmethod
    def compact(self, state: DataFrame) -> DataFrame:
        """Merge existing and new state rows into the smallest equivalent set for each ``hour``."""

    def summarise(self, state: DataFrame) -> DataFrame:
        """Compute each hour's full output, including the ``hour`` column, from its compacted state rows."""
        return state

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Update the journal and output with one micro-batch of messages."""
        self.apply_events(parse_valid_events(messages), batch_id)

    def apply_events(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch's valid events into the journal and overwrite the affected output partitions."""
        with cached(self.digest(events)) as batch_state:
            updated_state = self.journal.merge(batch_state, batch_id, self.compact)
        if updated_state is not None:
            self.output.replace_partitions(self.summarise(updated_state), ["hour"])

    def result(self) -> DataFrame:
        return self.output.read_or_empty(f"{self.schema}, hour string").drop("hour")
