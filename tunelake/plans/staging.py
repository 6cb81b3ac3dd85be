"""Staging and intermediate layers: deduplicated, typed and joined versions of the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import COUNT_COLUMNS
from tunelake.functions.numbers import (
    parse_double,
    parse_rounded,
    divide_if_positive,
    round_to_float32,
    without_separators,
)
from tunelake.functions.text import lead_artist_key, normalize_match_key
from tunelake.functions.times import decade_of, leading_year
from tunelake.operators.dedup import deduplicate_by_key, prefer_highest
from tunelake.operators.projection import convert_columns
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import count_table_rows
from tunelake.plans.model import Model
from tunelake.schemas import AUDIO_FEATURES, CHART_METRIC_TYPES, DOUBLE, INT, LONG
from tunelake.sources.lake import Lake
from tunelake.sources.messages import parse_valid_events

log = logging.getLogger(__name__)

SONG_KEY = ("title_key", "artist_key")

TRACK_RENAMES = {"id": "track_id", "name": "track_name", "id_artists": "artist_ids"}
CHART_RENAMES = {"track": "track_name", "artist": "artist_name"}

# Target types for the numeric columns of global_tracks that arrive as strings.
GLOBAL_NUMERIC_TYPES = {
    "track_number": INT,
    "track_popularity": INT,
    "artist_popularity": INT,
    "artist_followers": LONG,
    "album_total_tracks": INT,
}

# Chart metrics joined onto each matching track.
TRACK_CHART_METRICS = (
    "service_streams",
    "service_popularity",
    "video_views",
    "clip_views",
    "lookup_counts",
    "store_playlist_count",
    "rival_playlist_count",
)


def clean_tracks(tracks: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a raw track source by id, standardize column names and round audio features to float32.

    The row that sorts first is kept for each id, so reruns are deterministic. Pass ``columns`` to read only a subset.
    """
    deduplicated = deduplicate_by_key(tracks, ["id"], keep=columns or None)
    features = [name for name in AUDIO_FEATURES if name in deduplicated.columns]
    return deduplicated.withColumns(
        {name: round_to_float32(name) for name in features}
    ).withColumnsRenamed(TRACK_RENAMES)


def clean_historical(historical: DataFrame, *columns: str) -> DataFrame:
    """Apply ``clean_tracks`` and parse ``release_year`` from the date string, as this source has no year column."""
    return clean_tracks(historical, *columns).withColumn(
        "release_year", leading_year("release_date")
    )


def enrich_catalog(catalog: DataFrame, historical: DataFrame) -> DataFrame:
    """Clean the catalog and add historical popularity, the energy-to-danceability ratio and the decade."""
    tracks = clean_tracks(catalog)
    popularity_lookup = clean_tracks(historical, "popularity").withColumn(
        "known", F.lit(True)
    )
    return tracks.join(popularity_lookup, "track_id", "left").select(
        *tracks.columns,
        "popularity",
        divide_if_positive("energy", "danceability").alias("energy_dance_ratio"),
        decade_of(F.col("release_year")).alias("decade"),
        F.isnotnull("known").alias("in_both_sources"),
    )


def merge_sources(catalog: DataFrame, historical: DataFrame) -> DataFrame:
    """Full outer join the cleaned sources on ``track_id``. For tracks in both, all details come from the catalog."""
    details = F.struct("track_name", "artists", "duration_ms", "release_year")
    catalog_details = catalog.dropna(subset="track_id").select(
        "track_id", details.alias("catalog")
    )
    historical_details = historical.dropna(subset="track_id").select(
        "track_id", details.alias("history"), "popularity"
    )
    merged = catalog_details.join(historical_details, "track_id", "full").withColumn(
        "details", F.coalesce("catalog", "history")
    )
    return merged.select(
        "track_id",
        "details.*",
        "popularity",
        F.isnotnull("catalog").alias("in_catalog"),
        F.isnotnull("history").alias("in_historical"),
    )


def cast_chart_columns(chart: DataFrame) -> DataFrame:
    """Cast the chart metrics to numeric types. Unparseable values become null."""
    integer_columns = [
        name for name, data_type in CHART_METRIC_TYPES.items() if data_type != DOUBLE
    ]
    typed = convert_columns(
        chart,
        integer_columns,
        without_separators,
        lambda text: parse_rounded(text, LONG),
    )
    casts = {
        name: F.col(name).try_cast(INT)
        for name in integer_columns
        if CHART_METRIC_TYPES[name] == INT
    }
    casts["track_score"] = parse_double(without_separators("track_score"))
    return typed.withColumns(casts).withColumnsRenamed(CHART_RENAMES)


def cast_global_track_columns(tracks: DataFrame) -> DataFrame:
    """Cast the numeric columns of ``global_tracks`` and uppercase ``album_type``."""
    casts = {
        name: parse_rounded(F.trim(name), data_type)
        for name, data_type in GLOBAL_NUMERIC_TYPES.items()
    }
    return tracks.withColumns({**casts, "album_type": F.upper("album_type")})


def get_latest_window_totals(updates: DataFrame) -> DataFrame:
    """Return the latest totals per window and track. Counts are cumulative, so the maximum is the latest."""
    max_exprs = [F.max(name).alias(name) for name in ("window_end", *COUNT_COLUMNS)]
    return (
        updates.groupBy("window_start", "track_id")
        .agg(*max_exprs)
        .select(*updates.columns)
    )


def track_join_key() -> dict[str, Column]:
    """Return the title and artist key columns for joining tracks to the chart, which has no track ids."""
    return {
        "title_key": normalize_match_key("track_name"),
        "artist_key": lead_artist_key("artists"),
    }


def chart_join_key() -> dict[str, Column]:
    """Return the staged chart's join key columns, matching ``track_join_key``."""
    return {
        "title_key": normalize_match_key("track_name"),
        "artist_key": normalize_match_key("artist_name"),
    }


def with_chart_metrics(
    tracks: DataFrame, chart: DataFrame, raw_catalog: DataFrame | None = None
) -> DataFrame:
    """Add the metrics from each track's most streamed row in the staged ``chart``, and an ``is_charting`` flag.

    If ``raw_catalog`` is given, skewed join keys are detected from it, so ``tracks`` is computed only once.
    """
    songs = deduplicate_by_key(
        chart.withColumns(chart_join_key()),
        SONG_KEY,
        prefer=[prefer_highest("service_streams")],
        keep=TRACK_CHART_METRICS,
    )
    songs = songs.withColumnRenamed(
        "service_popularity", "chart_popularity"
    ).withColumn("is_charting", F.lit(True))
    join_key = track_join_key()
    catalog_keys = (
        None
        if raw_catalog is None
        else raw_catalog.withColumnsRenamed(TRACK_RENAMES).withColumns(join_key)
    )
    joined = lookup_join(
        tracks.withColumns(join_key), songs, SONG_KEY, keys_like=catalog_keys
    )
    return joined.withColumn("is_charting", F.isnotnull("is_charting")).drop(*SONG_KEY)


def explode_artist_credits(tracks: DataFrame) -> DataFrame:
    """Explode ``artists`` to one row per track and artist, keeping the first occurrence's spelling and position."""
    exploded = tracks.dropna(subset="track_id").select(
        "track_id", F.posexplode(F.split("artists", ",")).alias("place", "piece")
    )
    grouped = exploded.filter(F.trim("piece") != "").groupBy(
        "track_id", normalize_match_key("piece").alias("artist_key")
    )
    return grouped.agg(
        F.trim(F.min_by("piece", "place")).alias("artist_name"),
        (F.min("place") + 1).alias("credit_no"),
    )


ENRICHED_TRACKS = Model(
    layer="staging",
    name="enrich_tracks",
    build=lambda lake: enrich_catalog(
        lake.raw("catalog_tracks"), lake.raw("historical_tracks")
    ),
    stored=True,
    stamp="loaded_at",
    key="track_id",
)
CHART_SONGS = Model(
    layer="staging",
    name="stage_chart_songs",
    build=lambda lake: cast_chart_columns(lake.raw("chart_songs")),
    required=("track_name",),
)
GLOBAL_TRACKS = Model(
    layer="staging",
    name="stage_global_tracks",
    build=lambda lake: cast_global_track_columns(lake.raw("global_tracks")),
    required=("track_id",),
)
PLAY_WINDOWS = Model(
    layer="staging",
    name="stage_play_windows",
    build=lambda lake: get_latest_window_totals(lake.window_log()),
    required=("window_start", "window_end", "track_id"),
)
TRACKS_WITH_CHART = Model(
    layer="intermediate",
    name="tracks_with_chart",
    build=lambda lake: with_chart_metrics(
        ENRICHED_TRACKS.read(lake).drop("track_number", "disc_number"),
        CHART_SONGS.read(lake),
        lake.raw("catalog_tracks"),
    ),
    required=("track_id",),
)


def read_catalog_columns(lake: Lake, *columns: str) -> DataFrame:
    """Read only ``track_id`` and the given catalog ``columns``, from the enriched table if it is materialized."""
    if ENRICHED_TRACKS.is_stored_in(lake):
        return ENRICHED_TRACKS.read(lake).select(
            "track_id", *[TRACK_RENAMES.get(name, name) for name in columns]
        )
    return clean_tracks(lake.raw("catalog_tracks"), *columns)


def publish_enriched_tracks(lake: Lake) -> DataFrame:
    """Overwrite the enriched track table and log the input, cleaned and written row counts."""
    tracks = ENRICHED_TRACKS.publish(lake)
    catalog = lake.raw("catalog_tracks")
    historical = lake.raw("historical_tracks")
    counts = count_table_rows(
        {
            "catalog": catalog,
            "historical": historical,
            "cleaned": historical.select("id").distinct(),
            "written": tracks,
        }
    )
    log.info(
        "catalog_tracks: %(catalog)d read, %(written)d after cleaning; "
        "historical_tracks: %(historical)d read, %(cleaned)d after cleaning; %(written)d written",
        dict(counts.collect()),
    )
    return tracks


def enrich_tracks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate both track sources, add popularity, ratio and decade, and publish the enriched tracks."""
    return publish_enriched_tracks(Lake(spark, source_dir, warehouse_dir))


def stage_chart_songs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the chart as a view with its string metrics cast to numeric types."""
    return CHART_SONGS.publish(Lake(spark, source_dir, warehouse_dir))


def stage_global_tracks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish ``global_tracks``, the source with genres, as a view with typed numbers and normalized album types."""
    return GLOBAL_TRACKS.publish(Lake(spark, source_dir, warehouse_dir))


def stage_play_windows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the latest totals from the window log as a view, to avoid double-counting plays."""
    return PLAY_WINDOWS.publish(Lake(spark, source_dir, warehouse_dir))


def tracks_with_chart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a view of the enriched tracks joined to their chart metrics on title and lead artist."""
    return TRACKS_WITH_CHART.publish(Lake(spark, source_dir, warehouse_dir))


def clean_historical_tracks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the historical tracks, standardize column names and add the release year."""
    return clean_historical(
        Lake(spark, source_dir, warehouse_dir).raw("historical_tracks")
    )


def merge_tracks_full(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge both track sources with a full outer join. Catalog values take precedence."""
    lake = Lake(spark, source_dir, warehouse_dir)
    common_columns = ("name", "artists", "duration_ms")
    return merge_sources(
        read_catalog_columns(lake, *common_columns, "release_year"),
        clean_historical(
            lake.raw("historical_tracks"), *common_columns, "release_date", "popularity"
        ),
    )


def track_artist_credits(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the track-to-artist bridge table, with one row per track and credited artist."""
    return explode_artist_credits(
        read_catalog_columns(Lake(spark, source_dir, warehouse_dir), "artists")
    )


def parse_play_messages(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the archived bus messages into typed events, dropping those without a valid timestamp."""
    return parse_valid_events(
        Lake(spark, source_dir, warehouse_dir).raw("play_messages")
    )
