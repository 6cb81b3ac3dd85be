"""Spark SQL definitions of the staging models over the ``raw`` schema.

The Spark catalog stores persistent views as SQL text, which cannot be generated from a DataFrame. These queries are
built from the same column lists as ``tunelake.plans.staging``, and tests verify that both return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import DataType

from tunelake.functions.events import COUNT_COLUMNS
from tunelake.functions.numbers import DECIMAL_NUMBER, SHORT_EXPONENT_NUMBER
from tunelake.plans.staging import (
    CHART_RENAMES,
    GLOBAL_NUMERIC_TYPES,
    TRACK_CHART_METRICS,
    TRACK_RENAMES,
)
from tunelake.schemas import AUDIO_FEATURES, CHART_METRIC_TYPES, DOUBLE, RAW_SCHEMAS


def build_staging_views() -> dict[str, str]:
    """Return the query for each view in the ``staging`` schema, in dependency order."""
    chart_casts = {
        name: _parse_number_sql(f"trim(replace({name}, ','))", data_type)
        for name, data_type in CHART_METRIC_TYPES.items()
    }
    global_casts = {
        name: _parse_number_sql(f"trim({name})", data_type)
        for name, data_type in GLOBAL_NUMERIC_TYPES.items()
    }
    max_exprs = {name: f"max({name})" for name in ("window_end", *COUNT_COLUMNS)}
    return {
        "enrich_tracks": _enriched_tracks_sql(),
        "stage_chart_songs": f"SELECT {_select_list_sql('chart_songs', chart_casts, CHART_RENAMES)} FROM raw.chart_songs",
        "stage_global_tracks": (
            f"SELECT {_select_list_sql('global_tracks', global_casts | {'album_type': 'upper(album_type)'})} FROM raw.global_tracks"
        ),
        "stage_play_windows": (
            f"SELECT {_select_list_sql('play_windows', max_exprs)} FROM raw.play_windows GROUP BY window_start, track_id"
        ),
        "tracks_with_chart": _tracks_with_chart_sql(),
    }


def _enriched_tracks_sql() -> str:
    rounded_features = {name: f"double(float({name}))" for name in AUDIO_FEATURES}
    catalog_sql = _deduplicate_sql(
        "raw.catalog_tracks", "id", RAW_SCHEMAS["catalog_tracks"].names[1:]
    )
    historical_sql = _deduplicate_sql(
        "raw.historical_tracks", "id AS known_id", ["name", "popularity"]
    )
    return f"""
        SELECT {_select_list_sql("catalog_tracks", rounded_features, TRACK_RENAMES)}, popularity,
            CASE WHEN float(danceability) > 0 THEN try_divide(float(energy), float(danceability)) END
                AS energy_dance_ratio,
            try_cast(floor(release_year / 10) * 10 AS INT) AS decade,
            known_id IS NOT NULL AS in_both_sources
        FROM ({catalog_sql}) LEFT JOIN (SELECT known_id, popularity FROM ({historical_sql})) ON id = known_id"""


def _tracks_with_chart_sql() -> str:
    columns = [
        CHART_RENAMES.get(name, name) for name in RAW_SCHEMAS["chart_songs"].names
    ]
    join_keys = (
        "lower(trim(track_name)) AS title_key, lower(trim(artist_name)) AS artist_key"
    )
    songs_sql = _deduplicate_sql(
        "staging.stage_chart_songs",
        join_keys,
        columns,
        ["service_streams IS NULL", "~service_streams"],
    )
    aliases = {name: name for name in TRACK_CHART_METRICS} | {
        "service_popularity": "chart_popularity"
    }
    metric_exprs = [f"songs.{metric} AS {alias}" for metric, alias in aliases.items()]
    return f"""
        SELECT tracks.* EXCEPT (track_number, disc_number), {", ".join(metric_exprs)}, title_key IS NOT NULL AS is_charting
        FROM staging.enrich_tracks AS tracks LEFT JOIN ({songs_sql}) AS songs
            ON title_key = lower(trim(tracks.track_name))
            AND artist_key = lower(trim(substring_index(tracks.artists, ',', 1)))"""


def _select_list_sql(
    table: str, overrides: Mapping[str, str], renames: Mapping[str, str] | None = None
) -> str:
    """Build the SELECT list for a raw table, applying expression ``overrides`` and column ``renames``."""
    columns = RAW_SCHEMAS[table].names
    return ", ".join(
        f"{overrides.get(name, name)} AS {(renames or {}).get(name, name)}"
        for name in columns
    )


def _deduplicate_sql(
    table: str, keys: str, columns: Sequence[str], order_by: Iterable[str] = ()
) -> str:
    """Build the SQL equivalent of ``deduplicate_by_key``."""
    sort_fields = ", ".join(
        [*order_by, *(f"{name} IS NULL, {name}" for name in columns)]
    )
    select_list = ", ".join(f"best.{name}" for name in columns)
    subquery = (
        f"SELECT {keys}, min(struct({sort_fields})) AS best FROM {table} GROUP BY ALL"
    )
    return f"SELECT * EXCEPT (best), {select_list} FROM ({subquery})"


def _parse_number_sql(expr: str, data_type: DataType) -> str:
    """Build the SQL equivalent of ``parse_double`` for doubles, or ``parse_rounded`` for integer types."""
    is_number = f"{expr} RLIKE r'{DECIMAL_NUMBER}'"
    as_double = f"try_cast({expr} AS DOUBLE)"
    if data_type == DOUBLE:
        return f"CASE WHEN {is_number} AND abs({as_double}) < double('Infinity') THEN {as_double} END"
    as_decimal = (
        f"CASE WHEN {expr} RLIKE r'{SHORT_EXPONENT_NUMBER}' THEN try_cast({expr} AS DECIMAL(38, 18)) "
        f"WHEN {is_number} THEN try_cast({as_double} AS DECIMAL(38, 18)) END"
    )
    return f"try_cast(bround({as_decimal}) AS {data_type.simpleString()})"
