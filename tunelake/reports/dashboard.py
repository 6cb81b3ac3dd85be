"""Queries that back the platform dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.numbers import floor_to_multiple, is_finite, total
from tunelake.functions.text import has_text
from tunelake.operators.ranking import sample_deterministically, top_n
from tunelake.operators.unions import count_table_rows
from tunelake.plans.marts import read_track_attributes
from tunelake.plans.staging import (
    ENRICHED_TRACKS,
    PLAY_WINDOWS,
    get_latest_window_totals,
)
from tunelake.sources.lake import Lake


def get_latest_window_volumes(updates: DataFrame, count: int) -> DataFrame:
    """Return total plays for each of the latest ``count`` windows in a log of running totals."""
    window_starts = updates.select("window_start").dropna().distinct()
    (min_start,) = (
        window_starts.orderBy(F.desc("window_start"))
        .limit(count)
        .agg(F.min("window_start").cast("string"))
        .first()
    )
    # A literal lower bound is pushed down to the scan, so only the latest windows are shuffled.
    windows = get_latest_window_totals(
        updates.filter(F.col("window_start") >= F.lit(min_start).cast("timestamp_ntz"))
    )
    return windows.groupBy("window_start").agg(total("play_count").alias("volume"))


def platform_kpis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row of KPI counts: catalogue tracks, logged window updates and enriched records."""
    lake = Lake(spark, source_dir, warehouse_dir)
    tables = {
        "track_catalog": read_track_attributes(lake),
        "live_stream_volume": lake.window_log(),
        "enriched_records": ENRICHED_TRACKS.read(lake),
    }
    return (
        count_table_rows(tables).groupBy().pivot("name", list(tables)).max("row_count")
    )


def top_genres(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """List the top genre strings by number of catalogue tracks."""
    tracks = read_track_attributes(Lake(spark, source_dir, warehouse_dir))
    genre_counts = (
        tracks.filter(has_text("genre"))
        .groupBy("genre")
        .agg(F.count("*").alias("volume"))
    )
    return top_n(genre_counts, count, [F.desc("volume"), "genre"])


def decade_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute track count and average popularity per decade; unknown popularity counts as 0."""
    tracks = read_track_attributes(Lake(spark, source_dir, warehouse_dir))
    decade_stats = tracks.groupBy("decade").agg(
        F.avg("popularity").alias("avg_popularity"), F.count("*").alias("track_count")
    )
    # An unpartitioned window is safe here because there is only one row per decade.
    return decade_stats.withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("decade")))
    )


def audio_sample(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 3000,
    subsample: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Deterministically sample tracks with positive popularity and flag a smaller subsample, for plotting."""
    tracks = read_track_attributes(Lake(spark, source_dir, warehouse_dir)).filter(
        F.col("popularity") > 0
    )
    features = tracks.select(
        "track_id",
        "danceability",
        "energy",
        "loudness",
        "valence",
        "tempo",
        "popularity",
    )
    sampled = sample_deterministically(features, "track_id", count, seed)
    return sampled.withColumn("in_subsample", F.col("place") <= subsample).drop("place")


def tempo_histogram(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    bin_width: int = 10,
) -> DataFrame:
    """Bin tracks with positive popularity by tempo and return each bin's count and share."""
    tracks = read_track_attributes(Lake(spark, source_dir, warehouse_dir))
    bins = (
        tracks.filter((F.col("popularity") > 0) & is_finite("tempo"))
        .groupBy(floor_to_multiple(F.col("tempo"), bin_width).alias("bin_start"))
        .agg(F.count("*").alias("track_count"))
    )
    return bins.withColumn(
        "track_share", F.col("track_count") / bins.agg(F.sum("track_count")).scalar()
    )


def live_feed_volume(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 50,
) -> DataFrame:
    """Return total plays for each of the latest five-minute windows."""
    return get_latest_window_volumes(
        Lake(spark, source_dir, warehouse_dir).window_log(), count
    )


def trending_tracks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 8,
) -> DataFrame:
    """List the most played tracks across the entire window log."""
    windows = PLAY_WINDOWS.read(Lake(spark, source_dir, warehouse_dir))
    scores = (
        windows.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(total("play_count").alias("score"))
    )
    return top_n(scores, count, [F.desc("score"), "track_id"])
