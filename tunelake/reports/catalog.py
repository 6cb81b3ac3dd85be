"""Catalogue reports built on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.numbers import is_finite
from tunelake.functions.text import has_text, normalize_match_key
from tunelake.functions.times import parse_partial_date
from tunelake.plans.marts import (
    DIM_DATE,
    DIM_PLATFORM,
    daily_track_counts,
    aggregate_windows_by_day,
    read_track_attributes,
)
from tunelake.plans.staging import PLAY_WINDOWS, read_catalog_columns
from tunelake.schemas import AUDIO_FEATURES
from tunelake.sources.lake import Lake

# Platform dimension columns that hold stream or view counts.
PLATFORM_REACH_COLUMNS = (
    "service_streams",
    "video_views",
    "clip_views",
    "webradio_streams",
    "upload_streams",
)


def aggregate_reach_by_platform(songs: DataFrame) -> DataFrame:
    """Aggregate song count, reach and share of the artist's total reach per artist and platform, ignoring nulls."""
    keyed_songs = songs.withColumn(
        "artist_key", normalize_match_key("artist_name")
    ).filter(has_text("artist_key"))
    unpivoted = keyed_songs.unpivot(
        "artist_key", list(PLATFORM_REACH_COLUMNS), "platform", "figure"
    ).dropna(subset="figure")
    # Sum as decimals so that an extreme outlier cannot overflow and fail the report.
    platform_totals = unpivoted.groupBy("artist_key", "platform").agg(
        F.count("*").alias("songs"),
        F.sum(F.col("figure").cast("decimal(20, 0)")).alias("reach"),
    )
    total_reach = F.sum("reach").over(Window.partitionBy("artist_key"))
    share = F.try_divide(F.col("reach").cast("double"), total_reach.cast("double"))
    return platform_totals.withColumns(
        {"reach": F.col("reach").try_cast("bigint"), "reach_share": share}
    )


def aggregate_monthly_plays(
    daily_counts: DataFrame, calendar: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Aggregate daily fact rows that have plays by month, weekend flag and track release decade."""
    dates = calendar.withColumnsRenamed({"year": "play_year", "month": "play_month"})
    track_decades = tracks.select("track_id", F.col("decade").alias("release_decade"))
    # The calendar is safe to broadcast: it is fixed at one row per day for about a century.
    daily_plays = (
        daily_counts.filter(F.col("play_count") > 0)
        .join(F.broadcast(dates), "date_id")
        .join(track_decades, "track_id")
    )
    return daily_plays.groupBy(
        "play_year", "play_month", "is_weekend", "release_decade"
    ).agg(
        F.sum("play_count").alias("plays"),
        F.sum("skip_count").alias("skips"),
        F.sum("like_count").alias("likes"),
        F.count_distinct("track_id").alias("tracks_played"),
    )


def aggregate_daily_activity(
    calendar: DataFrame, tracks: DataFrame, windows: DataFrame
) -> DataFrame:
    """Count tracks released, tracks played and plays for every date in ``calendar``, filling gaps with 0."""
    release_date = parse_partial_date(F.col("release_date")).alias("date_id")
    releases = (
        tracks.dropna(subset="track_id")
        .groupBy(release_date)
        .agg(F.count("*").alias("tracks_released"))
    )
    plays = (
        aggregate_windows_by_day(windows, "date_id")
        .groupBy("date_id")
        .agg(
            F.count_if(F.col("play_count") > 0).alias("tracks_played"),
            F.sum("play_count").alias("plays"),
        )
    )
    daily_activity = calendar.join(releases, "date_id", "left").join(
        plays, "date_id", "left"
    )
    return daily_activity.fillna(0, ["tracks_released", "tracks_played", "plays"])


def compute_popularity_correlations(tracks: DataFrame) -> DataFrame:
    """Compute each audio feature's mean and Pearson correlation with popularity per decade, using finite values."""
    rated_tracks = tracks.filter(F.col("popularity") > 0).dropna(subset="decade")
    feature_values = rated_tracks.unpivot(
        ["decade", "popularity"], list(AUDIO_FEATURES), "feature", "value"
    )
    value, popularity = (
        F.when(is_finite("value"), F.col(name)) for name in ("value", "popularity")
    )
    both_have_variance = (F.min(value) < F.max(value)) & (
        F.min(popularity) < F.max(popularity)
    )
    # Computed manually because the built-in corr fails in ANSI mode when either column is constant.
    pearson = F.try_divide(
        F.covar_pop(value, popularity), F.stddev_pop(value) * F.stddev_pop(popularity)
    )
    return feature_values.groupBy("decade", "feature").agg(
        F.count(value).alias("track_count"),
        F.avg(value).alias("mean_value"),
        F.when(both_have_variance, pearson).alias("correlation"),
    )


def platform_reach_share(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Break down each charting artist's reach by platform."""
    return aggregate_reach_by_platform(
        DIM_PLATFORM.read(Lake(spark, source_dir, warehouse_dir))
    )


def calendar_play_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare monthly weekday and weekend plays by release decade."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return aggregate_monthly_plays(
        daily_track_counts(lake), DIM_DATE.read(lake), read_track_attributes(lake)
    )


def calendar_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a gap-filled daily time series of releases and plays over the date dimension, for charting."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return aggregate_daily_activity(
        DIM_DATE.read(lake),
        read_catalog_columns(lake, "release_date"),
        PLAY_WINDOWS.read(lake),
    )


def audio_popularity_correlation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate each audio feature with popularity by release decade."""
    return compute_popularity_correlations(
        read_track_attributes(Lake(spark, source_dir, warehouse_dir))
    )
