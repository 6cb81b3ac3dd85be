"""Declared schemas of the raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)


def to_ddl(schema: StructType) -> str:
    """The schema as text such as ``id string, followers bigint``. Unlike ``toDDL``, it needs no session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_AUDIO_COLUMN_TYPES = {
    "danceability": DOUBLE,
    "energy": DOUBLE,
    "musical_key": INT,
    "loudness": DOUBLE,
    "musical_mode": INT,
    "speechiness": DOUBLE,
    "acousticness": DOUBLE,
    "instrumentalness": DOUBLE,
    "liveness": DOUBLE,
    "valence": DOUBLE,
    "tempo": DOUBLE,
}

# The chart delivers its figures as text; these are the types they take in staging.
CHART_METRIC_TYPES = {
    "all_time_rank": INT,
    "track_score": DOUBLE,
    "service_streams": LONG,
    "service_playlist_count": INT,
    "service_playlist_reach": LONG,
    "service_popularity": INT,
    "video_views": LONG,
    "video_likes": LONG,
    "clip_posts": LONG,
    "clip_likes": LONG,
    "clip_views": LONG,
    "video_playlist_reach": LONG,
    "store_playlist_count": INT,
    "airplay_spins": INT,
    "satellite_spins": INT,
    "rival_playlist_count": INT,
    "rival_playlist_reach": LONG,
    "retail_playlist_count": INT,
    "webradio_streams": LONG,
    "webradio_track_stations": INT,
    "upload_streams": LONG,
    "lookup_counts": LONG,
    "hifi_popularity": INT,
}

RAW_SCHEMAS = {
    "catalog_tracks": _build_schema(
        id=TEXT,
        name=TEXT,
        album=TEXT,
        album_id=TEXT,
        artists=TEXT,
        artist_ids=TEXT,
        track_number=INT,
        disc_number=INT,
        explicit=FLAG,
        **_AUDIO_COLUMN_TYPES,
        duration_ms=INT,
        time_signature=INT,
        release_year=INT,
        release_date=TEXT,
    ),
    "historical_tracks": _build_schema(
        id=TEXT,
        name=TEXT,
        popularity=INT,
        duration_ms=INT,
        explicit=FLAG,
        artists=TEXT,
        id_artists=TEXT,
        release_date=TEXT,
        **_AUDIO_COLUMN_TYPES,
        time_signature=INT,
    ),
    "chart_songs": _build_schema(
        track=TEXT,
        album_name=TEXT,
        artist=TEXT,
        release_date=TEXT,
        isrc=TEXT,
        **dict.fromkeys(CHART_METRIC_TYPES, TEXT),
        explicit_track=TEXT,
    ),
    "global_tracks": _build_schema(
        track_id=TEXT,
        track_name=TEXT,
        track_number=TEXT,
        track_popularity=TEXT,
        explicit=FLAG,
        artist_name=TEXT,
        artist_popularity=TEXT,
        artist_followers=TEXT,
        artist_genres=TEXT,
        album_id=TEXT,
        album_name=TEXT,
        album_release_date=TEXT,
        album_total_tracks=TEXT,
        album_type=TEXT,
        track_duration_min=DOUBLE,
    ),
    "artist_profiles": _build_schema(
        id=TEXT, followers=LONG, genres=TEXT, name=TEXT, popularity=INT
    ),
    "play_windows": _build_schema(
        window_start=TIME,
        window_end=TIME,
        track_id=TEXT,
        play_count=INT,
        skip_count=INT,
        like_count=INT,
    ),
    "play_events": _build_schema(
        event_id=TEXT,
        user_id=TEXT,
        track_id=TEXT,
        event_type=TEXT,
        duration_played=INT,
        device_type=TEXT,
        country=TEXT,
        ts=TIME,
    ),
    "play_messages": _build_schema(
        msg_offset=LONG, msg_shard=INT, msg_key=TEXT, msg_value=BYTES, arrived_at=TIME
    ),
    "landing_files": _build_schema(
        file_id=LONG, dataset=TEXT, file_name=TEXT, delivered_at=TIME, file_bytes=BYTES
    ),
    "export_blocks": _build_schema(
        block_id=LONG, dataset=TEXT, export_id=LONG, block_bytes=BYTES
    ),
    "quality_rules": _build_schema(
        rule_id=LONG,
        target_table=TEXT,
        rule_type=TEXT,
        target_column=TEXT,
        min_value=DOUBLE,
        max_value=DOUBLE,
        mostly=DOUBLE,
        expected_type=TEXT,
    ),
}

# The live counts continue play_windows, with wider counters.
WINDOW_COUNTS_SCHEMA = _build_schema(
    window_start=TIME,
    window_end=TIME,
    track_id=TEXT,
    play_count=LONG,
    skip_count=LONG,
    like_count=LONG,
)
