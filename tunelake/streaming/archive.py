"""Stream the message archive, for backfills and for rebuilding a live table."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.ranking import sample_distinct_rows
from tunelake.operators.skew import lookup_join
from tunelake.session import get_shuffle_partitions
from tunelake.sources import files
from tunelake.sources.lake import Lake
from tunelake.sources.messages import ARRIVAL_ORDER, MESSAGE_KEY, read_parquet_stream
from tunelake.sources.tables import Table

# Micro-batch size per shuffle partition. Bounds the state size and the work lost in a crash.
_BATCH_BYTES = 128 * 1024**2
_BATCH_MESSAGES = 1_000_000
_MIN_MESSAGES_PER_TASK = 10_000
_SAMPLES_PER_CHUNK = 500

# Marker file for a chunk (a ``leg`` partition) that the job has processed.
_READ = "_READ"


def stream_in_file_order(lake: Lake) -> DataFrame:
    """Stream the archive files without sorting, for jobs whose result does not depend on message order."""
    batch_bytes = _BATCH_BYTES * get_shuffle_partitions(lake.spark)
    return read_parquet_stream(
        lake.spark,
        lake.raw_table("play_messages").location(),
        maxBytesPerTrigger=str(batch_bytes),
    )


def stream_in_arrival_order(lake: Lake, inbox: Table, legs: int) -> Iterator[DataFrame]:
    """Yield the archive as at least ``legs`` streams of similar size, which the caller drains sequentially.

    Archive files are unordered and a file stream cannot sort, so the messages are copied to ``inbox`` in one pass,
    with one partition per chunk. A later call first finishes any unread chunks, then copies new messages,
    identified by shard and offset regardless of arrival time.
    """
    yield from _stream_unread_chunks(inbox)
    copy_ids = _list_completed_copies(inbox)
    new_messages = _filter_uncopied_messages(lake.raw("play_messages"), inbox, copy_ids)
    if size := new_messages.count():
        inbox.partition(copy=len(copy_ids)).overwrite(
            _assign_chunks(new_messages, size, legs), ["leg"], rebalance=False
        )
        yield from _stream_unread_chunks(inbox)


def _list_completed_copies(inbox: Table) -> list[int]:
    return sorted(map(int, inbox.partition_values("copy", holding="_SUCCESS")))


def _stream_unread_chunks(inbox: Table) -> Iterator[DataFrame]:
    # Only the latest copy can have unread chunks, since a copy is created only after all earlier ones are read.
    for copy in (
        inbox.partition(copy=copy_id) for copy_id in _list_completed_copies(inbox)[-1:]
    ):
        unread_chunks = set(copy.partition_values("leg")) - set(
            copy.partition_values("leg", holding=_READ)
        )
        for chunk_id in sorted(unread_chunks, key=int):
            chunk_path = copy.partition(leg=chunk_id).path
            yield read_parquet_stream(
                inbox.spark, chunk_path, recursiveFileLookup="true"
            )
            files.write_marker(inbox.spark, f"{chunk_path}/{_READ}")


def _filter_uncopied_messages(
    archive: DataFrame, inbox: Table, copy_ids: list[int]
) -> DataFrame:
    if not copy_ids:
        return archive
    copied = inbox.read_partitions(
        archive.schema, [f"copy={copy_id}" for copy_id in copy_ids]
    )
    new_keys = files.materialize(
        archive.select(*MESSAGE_KEY).join(copied, list(MESSAGE_KEY), "left_anti")
    )
    return lookup_join(archive, new_keys, MESSAGE_KEY, "left_semi")


def _assign_chunks(messages: DataFrame, size: int, legs: int) -> DataFrame:
    """Add chunk ID ``leg``. Boundaries are arrival-order quantiles, so even a burst with one timestamp is split."""
    max_tasks = get_shuffle_partitions(messages.sparkSession)
    legs = max(legs, math.ceil(size / _BATCH_MESSAGES / max_tasks))
    tasks_per_chunk = min(max_tasks, math.ceil(size / legs / _MIN_MESSAGES_PER_TASK))
    preceding_starts = F.filter(
        "starts", lambda start: start <= F.struct(*ARRIVAL_ORDER)
    )
    chunked = messages.withColumn(
        "starts", _compute_chunk_boundaries(messages, legs).scalar()
    ).withColumn("leg", F.size(preceding_starts))
    partition_id = F.col("leg") * tasks_per_chunk + F.pmod(
        F.hash(*MESSAGE_KEY), F.lit(tasks_per_chunk)
    )
    return chunked.drop("starts").repartitionById(legs * tasks_per_chunk, partition_id)


def _compute_chunk_boundaries(messages: DataFrame, legs: int) -> DataFrame:
    """Return one row with the arrival-order start key of each chunk after the first. Does not read payloads."""
    sampled_keys = sample_distinct_rows(
        messages.select(*ARRIVAL_ORDER), _SAMPLES_PER_CHUNK * legs
    )
    sorted_keys = sampled_keys.agg(
        F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER))).alias("places")
    )

    def get_chunk_id(rank: Column) -> Column:
        return F.floor(rank.cast("bigint") * legs / F.size("places"))

    return sorted_keys.select(
        F.filter(
            "places",
            lambda _, rank: (rank > 0) & (get_chunk_id(rank) > get_chunk_id(rank - 1)),
        )
    )
