"""Incremental jobs that update stored tables. All jobs are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import COUNT_COLUMNS, count_by_event_type
from tunelake.functions.text import normalize_match_key
from tunelake.functions.times import ntz_to_timestamp
from tunelake.operators.dedup import SortKey, deduplicate_by_key, prefer_highest
from tunelake.operators.sizing import is_broadcastable
from tunelake.operators.skew import lookup_join
from tunelake.plans.ingest import read_accepted_records
from tunelake.plans.marts import DIM_ARTIST
from tunelake.plans.windows import count_events_by_track_window
from tunelake.schemas import RAW_SCHEMAS, to_ddl
from tunelake.session import cached
from tunelake.sources.files import materialize
from tunelake.sources.lake import Lake
from tunelake.sources.tables import Table, collect_partition_values, create_small_df
from tunelake.streaming.landing import EventLanding

_CATALOG_BASE = "catalog_base"
_CATALOG_DELTAS = "catalog_deltas"
_DELTA_SCHEMA = f"{to_ddl(RAW_SCHEMAS['catalog_tracks'])}, merge_no int"
_DAILY_COUNTS_SCHEMA = (
    "track_id string, play_count bigint, skip_count bigint, like_count bigint,"
    " in_history boolean, last_batch bigint, play_date date"
)


def read_current_catalog(lake: Lake) -> DataFrame:
    """Merge the catalog on read: return the latest delta row for each id, or its base row if it has no deltas."""
    schema = RAW_SCHEMAS["catalog_tracks"]
    deltas = lake.table("staging", _CATALOG_DELTAS).read(_DELTA_SCHEMA)
    base_only_df = lookup_join(
        lake.table("staging", _CATALOG_BASE).read(schema),
        deltas.select("id"),
        ["id"],
        "left_anti",
    )
    return base_only_df.unionByName(
        deduplicate_by_key(deltas, ["id"], prefer=[prefer_highest("merge_no")]).select(
            *schema.names
        )
    )


def detect_catalog_changes(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest record per id, with its ``change_type``, if it is new or differs from ``catalog``."""
    value_columns = [
        name for name in RAW_SCHEMAS["catalog_tracks"].names if name != "id"
    ]
    candidates = records.dropna(subset="id").drop("record_no")
    latest_df = materialize(
        deduplicate_by_key(
            candidates, ["id"], prefer=_latest_delivery_order(), keep=value_columns
        )
    )
    if is_broadcastable(ids := latest_df.select("id")):
        # Prefilter with a broadcast semi join to avoid shuffling the full catalog.
        catalog = catalog.join(F.broadcast(ids), "id", "left_semi")
    joined_df = latest_df.join(
        catalog.select("id", F.struct(*value_columns).alias("before")), "id", "left"
    )
    changes = joined_df.filter(~F.col("before").eqNullSafe(F.struct(*value_columns)))
    return changes.withColumn(
        "change_type", F.when(F.isnull("before"), "inserted").otherwise("updated")
    ).drop("before")


def apply_profile_updates(artists: DataFrame, records: DataFrame) -> DataFrame:
    """Update followers and genres from each artist's latest delivered profile and add an ``is_changed`` flag."""
    candidates = records.select(
        normalize_match_key("name").alias("artist_key"),
        "genres",
        "followers",
        "delivered_at",
        "file_id",
    )
    latest_df = deduplicate_by_key(
        candidates,
        ["artist_key"],
        prefer=[*_latest_delivery_order(), prefer_highest("followers")],
        keep=["genres", "followers"],
    )
    profile = F.struct("follower_count", "artist_genres")
    profiles = (
        latest_df.withColumnsRenamed(
            {"followers": "follower_count", "genres": "artist_genres"}
        )
        .fillna(0, "follower_count")
        .select("artist_key", profile.alias("delivered"))
    )
    joined_df = artists.withColumn(
        "artist_key", normalize_match_key("artist_name")
    ).join(profiles, "artist_key", "left")
    new_profile = F.coalesce("delivered", profile)
    updates = {name: new_profile[name] for name in ("follower_count", "artist_genres")}
    return joined_df.withColumns(
        {**updates, "is_changed": new_profile != profile}
    ).select(*artists.columns, "is_changed")


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Count events per day and track and record the highest ``batch_id``, which is null for historical events."""
    grouped = events.dropna(subset=["ts", "track_id"]).groupBy(
        F.to_date("ts").alias("play_date"), "track_id"
    )
    return grouped.agg(
        *count_by_event_type(),
        F.bool_or(F.isnull("batch_id")).alias("in_history"),
        F.max("batch_id").alias("last_batch"),
    )


def filter_unmerged_batches(
    landed_events: DataFrame, stored_counts: DataFrame
) -> DataFrame:
    """Return the events whose ``batch_id`` is above their day's high-water mark in ``stored_counts``."""
    last_batches = (
        stored_counts.dropna(subset="last_batch")
        .groupBy(F.col("play_date").cast("string"))
        .max("last_batch")
    )
    # One entry per day. A map literal lets Spark prune the partitions of merged batches, which a join would rescan.
    last_batch_by_day = F.create_map(*map(F.lit, chain(*last_batches.collect()))).cast(
        "map<date, bigint>"
    )
    return landed_events.filter(
        F.col("batch_id")
        > F.coalesce(F.try_element_at(last_batch_by_day, "day"), F.lit(-1))
    )


def merge_landed_events(table: Table, landed_events: DataFrame) -> None:
    """Add the unmerged batches of ``landed_events`` to the stored daily counts.

    Each row records its last merged batch and day partitions are overwritten in full, so a repeated or
    interrupted merge never double-counts.
    """
    stored_counts = table.read(_DAILY_COUNTS_SCHEMA)
    with cached(
        aggregate_daily_events(filter_unmerged_batches(landed_events, stored_counts))
    ) as new_counts:
        days = collect_partition_values(new_counts, "play_date")
        if not days:
            return
        combined_counts = stored_counts.filter(
            F.col("play_date").isin(days)
        ).unionByName(new_counts)
        merged_counts = combined_counts.groupBy("play_date", "track_id").agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            F.bool_or("in_history").alias("in_history"),
            F.max("last_batch").alias("last_batch"),
        )
        table.replace_partitions(merged_counts, ["play_date"])


def window_counts_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    days: Sequence[date] = (),
) -> DataFrame:
    """Backfill the five-minute track counts from the event table, for all days or only the given ``days``.

    The table is partitioned by day, and partitions outside the backfill are left untouched.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    events, empty_days = lake.events(), set()
    if days:
        # The range predicate is pushed down to the scan; the isin filter is not.
        day = F.col("ts").cast("date")
        events = events.filter(day.between(min(days), max(days)) & day.isin(list(days)))
        empty_days = set(map(str, days)) - set(
            collect_partition_values(events.withColumn("day", day), "day")
        )
    counts = count_events_by_track_window(events, "ts")
    table = lake.table("marts", "window_counts")
    table.replace_partitions(counts, ["day"])
    for empty_day in empty_days:
        table.partition(day=empty_day).overwrite(counts.drop("day").limit(0))
    return table.read_or_empty(counts.schema).drop("day")


def upsert_catalog_delivery(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    compact_every: int = 24,
) -> DataFrame:
    """Upsert the delivered catalog files into the stored catalog and return each track with its ``change_type``.

    The latest delivered row for an id replaces the entire stored row, and nothing is deleted. The table is
    initialized from the deduplicated source catalog. Each merge appends only changed rows as deltas, which are
    compacted into the base table every ``compact_every`` merges; see ``read_current_catalog``.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    base_table = lake.table("staging", _CATALOG_BASE)
    deltas_table = lake.table("staging", _CATALOG_DELTAS)
    empty_deltas = create_small_df(spark, [], _DELTA_SCHEMA)
    if not base_table.is_complete():
        catalog = lake.source("catalog_tracks").read(RAW_SCHEMAS["catalog_tracks"])
        deltas_table.replace(empty_deltas)
        base_table.replace(deduplicate_by_key(catalog.dropna(subset="id"), ["id"]))

    changes = materialize(
        detect_catalog_changes(
            read_current_catalog(lake), read_accepted_records(lake, "catalog_tracks")
        )
    )
    if not changes.isEmpty():
        merge_no = 1 + (
            deltas_table.read(_DELTA_SCHEMA).agg(F.max("merge_no")).first()[0] or 0
        )
        deltas_table.append(
            changes.drop("change_type").withColumn("merge_no", F.lit(merge_no))
        )
        if merge_no >= compact_every:
            # A failure between these two writes is safe: the leftover deltas are already reflected in the base table.
            base_table.replace(read_current_catalog(lake))
            deltas_table.replace(empty_deltas)

    unchanged_df = lookup_join(
        read_current_catalog(lake), changes.select("id"), ["id"], "left_anti"
    )
    return unchanged_df.withColumn("change_type", F.lit("unchanged")).unionByName(
        changes
    )


def refresh_dim_artist(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update follower counts and genres in the stored artist dimension from delivered profile files.

    Old values are overwritten (SCD Type 1), and profiles with no matching artist are ignored.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    artists = (
        DIM_ARTIST.read(lake)
        if DIM_ARTIST.is_stored_in(lake)
        else DIM_ARTIST.publish(lake)
    )
    refreshed_df = materialize(
        apply_profile_updates(artists, read_accepted_records(lake, "artist_profiles"))
    )
    if not refreshed_df.filter("is_changed").isEmpty():
        DIM_ARTIST.publish(lake, refreshed_df.drop("is_changed"))
    return refreshed_df


def daily_plays_increment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land new messages and merge their events into the stored daily track counts exactly once.

    The counts are initialized from the event history, and ``change_type`` is relative to that history.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    table = lake.table("marts", "daily_track_counts")
    if not table.is_complete():
        history = lake.raw("play_events").withColumn(
            "batch_id", F.lit(None).cast("bigint")
        )
        table.replace(aggregate_daily_events(history), ["play_date"])

    landing = EventLanding(lake)
    landing.replay(legs=1)
    merge_landed_events(table, landing.journal.read())

    change_type = (
        F.when(F.isnull("last_batch"), "unchanged")
        .when(F.col("in_history"), "updated")
        .otherwise("inserted")
    )
    return table.read(_DAILY_COUNTS_SCHEMA).select(
        "play_date", "track_id", *COUNT_COLUMNS, change_type.alias("change_type")
    )


def _latest_delivery_order() -> list[SortKey]:
    return [
        prefer_highest(F.unix_micros(ntz_to_timestamp(F.col("delivered_at")))),
        prefer_highest("file_id"),
    ]
