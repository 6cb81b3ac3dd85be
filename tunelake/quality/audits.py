"""Audits that identify invalid rows and explain why they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.dedup import row_fingerprint
from tunelake.operators.unions import union_all
from tunelake.plans.marts import DIM_DATE, FACT_STREAMS, read_track_attributes
from tunelake.plans.staging import (
    CHART_SONGS,
    SONG_KEY,
    read_catalog_columns,
    chart_join_key,
    track_join_key,
)
from tunelake.quality.keys import count_orphans
from tunelake.quality.rules import broken_columns, load_suite_rules
from tunelake.sources.lake import Lake

# Name of the track id column in each track source.
_TRACK_ID_COLUMNS = {
    "catalog_tracks": "id",
    "historical_tracks": "id",
    "global_tracks": "track_id",
}


def find_duplicate_tracks(tracks: DataFrame) -> DataFrame:
    """Return each duplicated ``track_id`` with its row count and number of distinct ``versions``."""
    version_counts = (
        tracks.dropna(subset="track_id")
        .groupBy("track_id", *row_fingerprint(tracks.columns))
        .count()
    )
    id_counts = version_counts.groupBy("track_id").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return id_counts.filter(F.col("row_count") > 1).withColumn(
        "is_conflicting", F.col("versions") > 1
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return events that are identical apart from ``event_id``, with their count and lowest id. Nulls compare equal."""
    payload_columns = [name for name in events.columns if name != "event_id"]
    grouped = events.groupBy(*payload_columns)
    return grouped.agg(
        F.count("*").alias("copies"), F.min("event_id").alias("first_event_id")
    ).filter(F.col("copies") > 1)


def count_chart_matches(chart: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count the chart rows and matching tracks for each song in the staged chart."""
    chart_counts = (
        chart.withColumns(chart_join_key())
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("chart_rows"))
    )
    track_counts = (
        tracks.withColumns(track_join_key())
        .groupBy(*SONG_KEY)
        .agg(F.count("*").alias("matched_tracks"))
    )
    match_count = F.col("matched_tracks")
    status = (
        F.when(match_count == 0, "unmatched")
        .when(match_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        chart_counts.join(track_counts, list(SONG_KEY), "left")
        .fillna(0, "matched_tracks")
        .withColumn("status", status)
    )


def referential_integrity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orphaned rows for every foreign key that references the track or date dimension."""
    lake = Lake(spark, source_dir, warehouse_dir)
    fact = FACT_STREAMS.read(lake)
    tracks = read_track_attributes(lake)
    child_tables = {
        "fact_streams": fact,
        "play_events": lake.events(),
        "play_windows": lake.window_log(),
        "global_tracks": lake.raw("global_tracks"),
    }
    date_orphans = count_orphans(
        "fact_streams.date_id", fact, DIM_DATE.read(lake), "date_id"
    )
    track_orphans = [
        count_orphans(f"{name}.track_id", df, tracks, "track_id")
        for name, df in child_tables.items()
    ]
    return union_all([date_orphans, *track_orphans])


def quarantine_catalog_rows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine catalog rows that violate a rule in the raw suite, and return them with their failing columns.

    A single pass writes each complete row to exactly one partition of ``quarantine/catalog_tracks``:
    ``verdict=accepted`` or ``verdict=quarantined``.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    rules = [rule for rule in load_suite_rules("raw") if rule.judges_rows]
    validated = lake.raw("catalog_tracks").withColumn(
        "broken_columns", broken_columns(rules)
    )
    verdict = F.when(F.col("broken_columns") == "", "accepted").otherwise("quarantined")
    table = lake.table("quarantine", "catalog_tracks")
    written = table.replace(
        validated.withColumn("verdict", verdict), ["verdict"], rebalance=False
    )
    checked_columns = [rule.target_column for rule in rules]
    return written.filter(F.col("verdict") == "quarantined").select(
        *checked_columns, "broken_columns"
    )


def duplicate_track_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the duplicate track ids in each source, distinguishing exact duplicates from conflicting versions."""
    lake = Lake(spark, source_dir, warehouse_dir)
    sources = {
        table: lake.raw(table).withColumnRenamed(column, "track_id")
        for table, column in _TRACK_ID_COLUMNS.items()
    }
    return union_all(
        find_duplicate_tracks(tracks).select(F.lit(table).alias("source_table"), "*")
        for table, tracks in sources.items()
    )


def duplicate_event_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List events that a client resent under a new id. Ingestion cannot detect these, so reports double-count them."""
    return find_duplicate_events(Lake(spark, source_dir, warehouse_dir).events())


def chart_match_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how well the chart, which has no track ids, matches the catalog on title and artist."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return count_chart_matches(
        CHART_SONGS.read(lake), read_catalog_columns(lake, "name", "artists")
    )
