"""Star schema: the stream fact table and its track, artist, date and platform dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.events import COUNT_COLUMNS
from tunelake.functions.numbers import total
from tunelake.functions.text import distinct_items, normalize_match_key, surrogate_key
from tunelake.functions.times import parse_partial_date
from tunelake.operators.calendar import calendar_days
from tunelake.operators.dedup import deduplicate_by_key, prefer_highest
from tunelake.operators.unions import union_all
from tunelake.plans.model import Model
from tunelake.plans.staging import (
    CHART_SONGS,
    ENRICHED_TRACKS,
    GLOBAL_TRACKS,
    PLAY_WINDOWS,
    TRACKS_WITH_CHART,
    with_chart_metrics,
)
from tunelake.schemas import AUDIO_FEATURES
from tunelake.session import run_concurrently
from tunelake.settings import get_setting
from tunelake.sources.lake import Lake

LAYERS = ("staging", "intermediate", "marts")

# Range of the date dimension: start inclusive, end exclusive.
CALENDAR_START = date(1921, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Chart metric columns, mapped to their names in the platform dimension.
_PLATFORM_METRICS = {
    "service_playlist_count": "in_service_playlists",
    "service_streams": "service_streams",
    "store_playlist_count": "in_store_playlists",
    "rival_playlist_count": "in_rival_playlists",
    "lookup_counts": "in_lookup_charts",
    "clip_views": "clip_views",
    "clip_posts": "clip_posts",
    "video_views": "video_views",
    "video_likes": "video_likes",
    "webradio_streams": "webradio_streams",
    "upload_streams": "upload_streams",
    "hifi_popularity": "hifi_popularity",
}


def with_genre(tracks: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the genre of each enriched track's most popular listing, and fill null popularity with 0.

    Listings with null popularity rank first; ties are broken by genre in ascending order.
    """
    genres = deduplicate_by_key(
        listings.select(
            "track_id", F.col("artist_genres").alias("genre"), "track_popularity"
        ),
        ["track_id"],
        prefer=[prefer_highest("track_popularity", nulls_first=True)],
        keep=["genre"],
    )
    return tracks.join(genres, "track_id", "left").fillna(0, "popularity")


def build_track_dimension(
    tracks: DataFrame,
    listings: DataFrame,
    chart: DataFrame,
    raw_catalog: DataFrame | None = None,
) -> DataFrame:
    """Return one row per enriched track, with its audio features, genre, chart flag and popularity."""
    # Join genres before the chart, while the tracks are still partitioned by track_id.
    return with_chart_metrics(with_genre(tracks, listings), chart, raw_catalog).select(
        "track_id",
        "track_name",
        "explicit",
        *AUDIO_FEATURES,
        "duration_ms",
        "time_signature",
        "energy_dance_ratio",
        "decade",
        "genre",
        "is_charting",
        "popularity",
    )


def aggregate_artist_credits(tracks: DataFrame) -> DataFrame:
    """Return one row per artist name variant, with the artist's overall track count and mean popularity in ``credits``."""

    def artist_struct(key: Column, name: Column) -> Column:
        return F.struct(
            key.alias("artist_key"), name.cast("string").alias("artist_name")
        )

    # Explode both arrays in one pass: name variants produce the output rows, and keys count each track once per artist.
    name_entries = F.transform(
        distinct_items("artists"), lambda name: artist_struct(F.lower(name), name)
    )
    key_entries = F.transform(
        distinct_items(F.lower("artists")), lambda key: artist_struct(key, F.lit(None))
    )
    credit_stats = (
        tracks.select(
            "track_id", "popularity", F.inline(F.concat(name_entries, key_entries))
        )
        .groupBy("artist_key", "artist_name")
        .agg(
            F.struct(
                F.count("track_id").alias("tracks"),
                F.avg("popularity").alias("popularity"),
            ).alias("credits")
        )
    )
    artist_credits = F.max(F.when(F.isnull("artist_name"), F.col("credits"))).over(
        Window.partitionBy("artist_key")
    )
    return credit_stats.withColumn("credits", artist_credits).dropna(
        subset="artist_name"
    )


def build_artist_dimension(tracks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per artist name variant, with the artist's most followed profile and track statistics."""
    top_profiles = deduplicate_by_key(
        profiles.withColumn("artist_key", normalize_match_key("name")),
        ["artist_key"],
        prefer=[prefer_highest("followers")],
    )
    artists = aggregate_artist_credits(tracks).join(top_profiles, "artist_key", "left")
    return artists.select(
        surrogate_key("artist_name").alias("artist_id"),
        "artist_name",
        F.coalesce("followers", F.lit(0)).alias("follower_count"),
        F.col("genres").alias("artist_genres"),
        F.coalesce("credits.popularity", "popularity", F.lit(0)).alias(
            "avg_popularity"
        ),
        F.col("credits.tracks").alias("track_count"),
    )


def build_platform_dimension(chart: DataFrame) -> DataFrame:
    """Deduplicate the staged chart by title and artist, keeping the platform metrics of the most streamed row."""
    song_key = ["track_name", "artist_name"]
    songs = deduplicate_by_key(
        chart,
        song_key,
        prefer=[prefer_highest("service_streams")],
        keep=list(_PLATFORM_METRICS),
    )
    return songs.select(
        surrogate_key(*song_key).alias("platform_id"), "*"
    ).withColumnsRenamed(_PLATFORM_METRICS)


def build_release_fact(tracks_with_chart: DataFrame) -> DataFrame:
    """Return one fact row per track on its release date; ``date_id`` is null if the date cannot be parsed."""
    tracks = tracks_with_chart.dropna(subset="track_id")
    return tracks.withColumn(
        "date_id", parse_partial_date(F.col("release_date"))
    ).select(
        surrogate_key("track_id", "date_id").alias("stream_id"),
        "track_id",
        "date_id",
        F.col("artists").alias("artist_name"),
        F.lit(1).alias("play_count"),
        F.coalesce("service_streams", F.lit(0)).alias("total_streams"),
        F.coalesce("chart_popularity", "popularity", F.lit(0)).alias("popularity"),
        F.lit(0).alias("chart_position"),
        "is_charting",
    )


def aggregate_windows_by_day(windows: DataFrame, date_column: str) -> DataFrame:
    """Sum staged window counts per non-null track and day, with the day in ``date_column``."""
    grouped = windows.dropna(subset=["track_id", "window_start"]).groupBy(
        "track_id", F.to_date("window_start").alias(date_column)
    )
    return grouped.agg(*[total(name).alias(name) for name in COUNT_COLUMNS])


def build_stream_fact(tracks_with_chart: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one fact row per track for its release date and each day with window counts, dropping unmatched tracks."""
    metric_columns = ("total_streams", "popularity", "chart_position", "is_charting")
    track_struct = F.struct("artist_name", *metric_columns).alias("track")
    releases = build_release_fact(tracks_with_chart).select(
        "track_id", "date_id", track_struct
    )
    track_days = releases.unionByName(
        aggregate_windows_by_day(windows, "date_id"), allowMissingColumns=True
    )

    # The window function and groupBy share one shuffle on track_id; a track has at most one row per calendar day.
    matched_df = track_days.withColumn(
        "track", F.max("track").over(Window.partitionBy("track_id"))
    ).dropna(subset="track")
    facts = matched_df.groupBy("track_id", "date_id", "track").agg(
        *[total(name).alias(name) for name in COUNT_COLUMNS]
    )
    return facts.select(
        surrogate_key("track_id", "date_id").alias("stream_id"),
        "track_id",
        "date_id",
        "track.artist_name",
        *COUNT_COLUMNS,
        *[f"track.{name}" for name in metric_columns],
    )


DIM_TRACK = Model(
    layer="marts",
    name="dim_track",
    build=lambda lake: build_track_dimension(
        ENRICHED_TRACKS.read(lake),
        GLOBAL_TRACKS.read(lake),
        CHART_SONGS.read(lake),
        lake.raw("catalog_tracks"),
    ),
    stored=True,
    key="track_id",
)
DIM_ARTIST = Model(
    layer="marts",
    name="dim_artist",
    build=lambda lake: build_artist_dimension(
        ENRICHED_TRACKS.read(lake), lake.raw("artist_profiles")
    ),
    stored=True,
    key="artist_id",
    required=("artist_name",),
)
DIM_DATE = Model(
    layer="marts",
    name="dim_date",
    build=lambda lake: calendar_days(
        lake.spark, CALENDAR_START, _get_calendar_end(lake.spark)
    ),
    stored=True,
    key="date_id",
)
DIM_PLATFORM = Model(
    layer="marts",
    name="dim_platform",
    build=lambda lake: build_platform_dimension(CHART_SONGS.read(lake)),
    stored=True,
    key="platform_id",
)
FACT_STREAMS = Model(
    layer="marts",
    name="fact_streams",
    build=lambda lake: build_stream_fact(
        TRACKS_WITH_CHART.read(lake), PLAY_WINDOWS.read(lake)
    ),
    stored=True,
    key="stream_id",
    required=("track_id",),
)
FACT_TRACKS_ONLY = Model(
    layer="marts",
    name="fact_tracks_only",
    build=lambda lake: build_release_fact(TRACKS_WITH_CHART.read(lake)),
    stored=True,
    key="stream_id",
)

STAR_SCHEMA = (
    ENRICHED_TRACKS,
    CHART_SONGS,
    GLOBAL_TRACKS,
    PLAY_WINDOWS,
    TRACKS_WITH_CHART,
    DIM_TRACK,
    DIM_ARTIST,
    DIM_DATE,
    DIM_PLATFORM,
    FACT_STREAMS,
)


def _get_calendar_end(spark: SparkSession) -> date:
    return date.fromisoformat(
        get_setting(spark, "calendar.end", CALENDAR_END.isoformat())
    )


def read_track_attributes(lake: Lake) -> DataFrame:
    """Read the track dimension for callers that do not need ``is_charting``, avoiding the chart join."""
    if DIM_TRACK.is_stored_in(lake):
        return DIM_TRACK.read(lake)
    return with_genre(ENRICHED_TRACKS.read(lake), GLOBAL_TRACKS.read(lake))


def daily_track_counts(lake: Lake) -> DataFrame:
    """Read the stream fact's counts per track and day, for callers that join them to the track dimension.

    If the fact table is not stored, only the counts are computed. They include unmatched tracks, which that join drops.
    """
    if FACT_STREAMS.is_stored_in(lake):
        return FACT_STREAMS.read(lake).select("track_id", "date_id", *COUNT_COLUMNS)
    return aggregate_windows_by_day(PLAY_WINDOWS.read(lake), "date_id")


def publish_layers(
    lake: Lake, layers: Sequence[str] = LAYERS, up_to_date: Sequence[Model] = ()
) -> DataFrame:
    """Publish the models in ``layers`` and return their row counts. Models in ``up_to_date`` are not rebuilt.

    Models depend only on upstream layers, so layers run sequentially and the models within a layer run concurrently.
    """
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"Choose layers from {LAYERS}, not {layers}.")

    def publish_model(model: Model) -> DataFrame:
        df = model.register(lake) if model in up_to_date else model.publish(lake)
        return df.agg(
            F.lit(model.name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit("table" if model.layer == "marts" else "view").alias(
                "materialized_as"
            ),
            F.count("*").alias("row_count"),
        )

    summaries = []
    for layer in sorted(set(layers), key=LAYERS.index):
        summaries += run_concurrently(
            lake.spark,
            publish_model,
            [model for model in STAR_SCHEMA if model.layer == layer],
        )
    return union_all(summaries)


def build_star_schema(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    layers: Sequence[str] = LAYERS,
) -> DataFrame:
    """Build the staging, intermediate and mart models, or only the given ``layers``, and return their row counts.

    Marts are published as tables and the other models as views. The enriched tracks view is backed by
    a stored table, so deduplication runs once for all marts.
    """
    return publish_layers(Lake(spark, source_dir, warehouse_dir), layers)


def dim_track(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the track dimension: audio features, genre, chart flag and popularity of each track."""
    return DIM_TRACK.publish(Lake(spark, source_dir, warehouse_dir))


def dim_artist(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the artist dimension: each credited name with its profile and track statistics.

    Names that differ only in case get separate rows with the same metrics.
    """
    return DIM_ARTIST.publish(Lake(spark, source_dir, warehouse_dir))


def dim_platform(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the platform dimension: each charting song's platform metrics, from its most streamed chart row."""
    return DIM_PLATFORM.publish(Lake(spark, source_dir, warehouse_dir))


def fact_tracks_only(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the release fact table, which needs no play counts: one row per track, on its release date."""
    return FACT_TRACKS_ONLY.publish(Lake(spark, source_dir, warehouse_dir))


def fact_streams(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the stream fact table: one row per track for its release date and each day with play counts."""
    return FACT_STREAMS.publish(Lake(spark, source_dir, warehouse_dir))
