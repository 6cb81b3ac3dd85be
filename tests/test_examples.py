"""Small test cases with hand-computed results for the most error-prone business rules."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, make_timestamp
from tunelake.plans import marts, staging
from tunelake.reports import listening, monitoring, networks
from tunelake.schemas import RAW_SCHEMAS
from tunelake.sources.tables import create_small_df


@pytest.fixture
def raw(spark):
    """Return a factory that builds a raw table DataFrame from a subset of its columns, leaving the rest null."""

    def make_raw_df(table_name, columns="", *rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = RAW_SCHEMAS[table_name]
        return create_small_df(
            spark,
            [[record.get(name) for name in schema.names] for record in records],
            schema,
        )

    return make_raw_df


def test_null_ids_are_deduplicated_and_never_join(raw):
    catalog_df = raw(
        "catalog_tracks",
        "id energy danceability",
        ("a", 0.5, 0.25),
        (None, 0.5, 0.0),
        (None, 0.5, None),
    )
    history_df = raw(
        "historical_tracks",
        "id popularity",
        ("a", None),
        ("a", 80),
        ("a", 60),
        (None, 99),
        ("gone", 1),
    )
    enriched_df = staging.enrich_catalog(catalog_df, history_df)
    assert_same_rows(
        enriched_df.select(
            "track_id", "energy_dance_ratio", "popularity", "in_both_sources"
        ),
        [("a", 2.0, 60, True), (None, None, None, False)],
    )


def test_joins_most_streamed_chart_row_on_title_and_lead_artist(raw):
    catalog_df = raw(
        "catalog_tracks",
        "id name artists",
        ("a", " Song", "X ,Y"),
        ("b", "Sóng", "X"),
        ("c", "Song", "Y,X"),
    )
    chart_df = raw(
        "chart_songs",
        "track artist service_streams",
        ("SONG", "x", "1,000"),
        ("song ", " X", "999"),
    )
    joined_df = staging.with_chart_metrics(
        staging.clean_tracks(catalog_df), staging.cast_chart_columns(chart_df)
    )
    assert_same_rows(
        joined_df.select("track_id", "service_streams", "is_charting"),
        [("a", 1000, True), ("b", None, False), ("c", None, False)],
    )


def test_listing_with_null_popularity_takes_precedence_for_genre(raw):
    tracks_df = staging.enrich_catalog(
        raw("catalog_tracks", "id", "a", "b"), raw("historical_tracks")
    )
    listings = [
        ("a", "99", "pop"),
        ("a", "n/a", "rock"),
        ("b", "56.5", "soul"),
        ("b", "56", "jazz"),
        ("b", "56", None),
    ]
    staged_df = staging.cast_global_track_columns(
        raw("global_tracks", "track_id track_popularity artist_genres", *listings)
    )
    assert_same_rows(
        marts.with_genre(tracks_df, staged_df).select("track_id", "genre"),
        [("a", "rock"), ("b", "jazz")],
    )


def test_artist_name_variants_share_metrics_and_count_each_track_once(raw):
    catalog_df = raw(
        "catalog_tracks", "id artists", ("1", "A,,B, a"), ("2", "A"), (None, "C")
    )
    tracks_df = staging.enrich_catalog(
        catalog_df, raw("historical_tracks", "id popularity", ("1", 10), ("2", 40))
    )
    profiles_df = raw(
        "artist_profiles",
        "name followers popularity",
        (" a", 5, 1),
        ("A", 7, 2),
        ("c", None, 3),
    )
    assert_same_rows(
        marts.build_artist_dimension(tracks_df, profiles_df).drop(
            "artist_id", "artist_genres"
        ),
        [("A", 7, 25.0, 2), ("a", 7, 25.0, 2), ("B", 0, 10.0, 1), ("C", 0, 3.0, 0)],
    )
    assert_same_rows(
        staging.explode_artist_credits(tracks_df),
        [("1", "a", "A", 1), ("1", "b", "B", 3), ("2", "a", "A", 1)],
    )


def test_release_and_plays_on_same_day_produce_one_fact_row(raw):
    catalog_df = raw(
        "catalog_tracks", "id release_date", ("a", "2024-04-22"), ("b", "2019-02-30")
    )
    tracks_df = staging.enrich_catalog(catalog_df, raw("historical_tracks"))
    window_updates = [
        ("a", make_timestamp("10:00"), 1),
        ("a", make_timestamp("10:00"), 3),
        ("a", make_timestamp("10:05"), 2),
        ("unknown", make_timestamp("10:00"), 9),
    ]
    fact_df = marts.build_stream_fact(
        staging.with_chart_metrics(
            tracks_df, staging.cast_chart_columns(raw("chart_songs"))
        ),
        staging.get_latest_window_totals(
            raw("play_windows", "track_id window_start play_count", *window_updates)
        ),
    )
    assert_same_rows(
        fact_df.select("track_id", "date_id", "play_count"),
        [("a", date(2024, 4, 22), 5), ("b", None, 0)],
    )


def test_gap_of_exactly_ten_minutes_is_not_an_outage(raw):
    events_df = raw(
        "play_events",
        "ts",
        (make_timestamp("10:00"),),
        (make_timestamp("10:10"),),
        (make_timestamp("10:20:00.5"),),
        (None,),
    )
    assert_same_rows(
        monitoring.find_event_gaps(events_df),
        [(make_timestamp("10:10"), make_timestamp("10:20:00.5"), 600)],
    )


def test_latency_percentiles_are_not_interpolated(spark):
    delays_us = [-500, 2_000, 2_999, 10_000]
    rows = [
        (
            make_timestamp("10:30"),
            make_timestamp("10:30") - timedelta(microseconds=delay),
        )
        for delay in delays_us
    ]
    rows.append((make_timestamp("11:00"), make_timestamp("11:00:00.0005")))
    arrivals_df = create_small_df(
        spark, rows, "arrived_at timestamp_ntz, event_ts timestamp_ntz"
    )
    assert_same_rows(
        monitoring.compute_hourly_latency(arrivals_df),
        [
            (make_timestamp("10:00"), 4, 2, 10, 10),
            (make_timestamp("11:00"), 1, -1, -1, -1),
        ],
    )


def test_previous_chart_position_looks_back_exactly_one_week(raw):
    country_by_day = {"2024-04-07": "us ", "2024-04-08": "US", "2024-04-22": "US"}
    plays = [
        ("play", country, "t", make_timestamp(day))
        for day, country in country_by_day.items()
    ]
    charts_df = listening.build_weekly_charts(
        raw("play_events", "event_type country track_id ts", *plays), count=10
    )
    assert_same_rows(
        charts_df.select("country", "week_start", "previous_position"),
        [
            ("US", date(2024, 4, 1), None),
            ("US", date(2024, 4, 8), 1),
            ("US", date(2024, 4, 22), None),
        ],
    )


def test_transition_share_denominator_includes_transitions_outside_top_n(raw):
    track_by_time = {
        "10:00": "a",
        "10:30": "c",
        "10:31": "a",
        "10:32": "a",
        "10:33": "b",
        "11:03:01": "c",
    }
    plays = [
        (time_str, "u", "play", track_id, make_timestamp(time_str))
        for time_str, track_id in track_by_time.items()
    ]
    events_df = raw("play_events", "event_id user_id event_type track_id ts", *plays)
    assert_same_rows(
        listening.find_top_transitions(events_df, count=1),
        [("a", 1, "b", 1, 0.5), ("c", 1, "a", 1, 1.0)],
    )


def test_retitled_track_merges_two_song_groups(spark):
    rows = [
        ("3", "Song", "X"),
        ("2", "song ", "x, Y"),
        ("2", "Live", "X"),
        ("1", "Live", "X"),
    ]
    rows += [("4", "", "X"), ("5", "", "X"), (None, "Song", "X")]
    listings_df = create_small_df(
        spark, rows, "track_id string, track_name string, artists string"
    )
    expected = [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]
    assert_same_rows(networks.group_tracks_by_song(listings_df), expected)
