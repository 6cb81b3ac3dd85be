"""End-to-end job tests on small synthetic inputs, with expected results computed by hand from each job's spec."""

from __future__ import annotations

import hashlib
import math
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, make_timestamp, write_tables
from tunelake.jobs import JOBS

NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
MONDAY = date(2024, 4, 22)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def events(columns, *values):
    timestamped_rows = [
        {**row, "ts": row.get("ts") and make_timestamp(row["ts"])}
        for row in rows(columns, *values)
    ]
    return [
        {"event_id": f"e{index:03}", **row}
        for index, row in enumerate(timestamped_rows)
    ]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def test_clean_historical_tracks(run):
    tracks = rows(
        "id name release_date energy",
        ("a", "b", "1999", 0.5),
        ("a", "Z", "2019-02-30", 0.1),
        ("a", None, "2001", 0.5),
        (None, "x", "0000", None),
        (None, "y", "2005", None),
        ("A", "x", "unknown", None),
    )
    cleaned_df = run("clean_historical_tracks", historical_tracks=tracks)
    assert_same_rows(
        cleaned_df.select("track_id", "track_name", "release_year", "energy"),
        [
            ("a", "Z", 2019, 0.10000000149011612),
            (None, "x", 0, None),
            ("A", "x", None, None),
        ],
    )


def test_dim_platform(run):
    chart = rows(
        "track artist service_streams lookup_counts",
        ("Song", "Ana", "900", "7"),
        ("Song", "Ana", "1,000", None),
        ("Song", "Ana", None, "9"),
        ("Song", "", "n/a", "1"),
        ("Song", None, "5", "2"),
    )
    assert_same_rows(
        run("dim_platform", chart_songs=chart).select(
            "platform_id", "service_streams", "in_lookup_charts"
        ),
        [
            (md5("Song-Ana"), 1000, None),
            (md5("Song-"), None, 1),
            (md5(f"Song-{NULL_KEY_PLACEHOLDER}"), 5, 2),
        ],
    )


def test_fact_tracks_only(run):
    tracks = [
        ("a", "Hit", "Ana, Bo", "2020-05"),
        ("b", "B", "Bo", "2019-02-30"),
        ("c", "C", None, "1999"),
        (None,) * 4,
    ]
    fact_df = run(
        "fact_tracks_only",
        catalog_tracks=rows("id name artists release_date", *tracks),
        historical_tracks=rows("id popularity", ("a", 10), ("b", 20)),
        chart_songs=rows(
            "track artist service_streams service_popularity",
            ("hit", "ANA", "1,500", "90"),
        ),
    )
    expected = [
        (md5("a-2020-05-01"), "a", date(2020, 5, 1), "Ana, Bo", 1, 1500, 90, 0, True),
        (md5(f"b-{NULL_KEY_PLACEHOLDER}"), "b", None, "Bo", 1, 0, 20, 0, False),
        (md5("c-1999-01-01"), "c", date(1999, 1, 1), None, 1, 0, 0, 0, False),
    ]
    assert_same_rows(fact_df, expected)


def test_quality_staging_suite(run):
    tracks = rows(
        "id energy danceability",
        *[(track_id, 0.5, 0.5) for track_id in "aabcdefghi"],
        (None, 0.5, 0.0),
    )
    type_checks = enumerate(["danceability", "energy", "loudness", "valence"], start=3)
    expected = [
        (1, "not_null", "track_id", 10, 1, False),
        (2, "not_null", "energy_dance_ratio", 10, 1, True),
        *[
            (check_number, "column_type", column, None, None, True)
            for check_number, column in type_checks
        ],
        (7, "unique", "track_id", 9, 0, True),
        (8, "row_count", None, 10, None, False),
    ]
    assert_same_rows(run("quality_staging_suite", catalog_tracks=tracks), expected)


def test_quality_fact_suite(run):
    counts = {
        "2024-01-01T00:00": 10_000_000,
        "2024-01-02T00:00": 10_000_001,
        "2024-01-03T00:00": -1,
    }
    windows = rows(
        "track_id window_start play_count",
        *[("a", make_timestamp(day), count) for day, count in counts.items()],
    )
    expected = [
        (1, "not_null", "stream_id", 4, 0, True),
        (2, "not_null", "track_id", 4, 0, True),
        (3, "between", "play_count", 4, 2, False),
        (4, "row_count", None, 4, None, False),
    ]
    assert_same_rows(
        run("quality_fact_suite", catalog_tracks=[{"id": "a"}], play_windows=windows),
        expected,
    )


def test_duplicate_track_report(run):
    report_df = run(
        "duplicate_track_report",
        catalog_tracks=rows(
            "id energy",
            ("a", math.nan),
            ("a", math.nan),
            ("A", 1.0),
            (None, 1.0),
            (None, 1.0),
        ),
        historical_tracks=rows(
            "id name artists", ("a", "x", None), ("a", None, "x"), ("a", "x", None)
        ),
        global_tracks=rows("track_id track_name", ("a", "x"), ("b", "x"), ("b", "x ")),
    )
    assert_same_rows(
        report_df,
        [
            ("catalog_tracks", "a", 2, 1, False),
            ("historical_tracks", "a", 3, 2, True),
            ("global_tracks", "b", 2, 2, True),
        ],
    )


def test_duplicate_event_audit(run):
    duplicate_keys = [("u", "t", "10:00"), (None, "t", "10:00"), ("u", "t", None)]
    unique_keys = [("u", "t", "10:00:01"), ("U", "t", "10:00")]
    input_events = events(
        "user_id track_id ts",
        *duplicate_keys,
        *duplicate_keys,
        duplicate_keys[0],
        *unique_keys,
    )
    assert_same_rows(
        run("duplicate_event_audit", play_events=input_events).select(
            "user_id", "ts", "copies", "first_event_id"
        ),
        [
            ("u", make_timestamp("10:00"), 3, "e000"),
            (None, make_timestamp("10:00"), 2, "e001"),
            ("u", None, 2, "e002"),
        ],
    )


def test_chart_match_audit(run):
    audit_df = run(
        "chart_match_audit",
        catalog_tracks=rows(
            "id name artists",
            *[("a", "ÉTÉ", "Ana,Bo")] * 2,
            ("b", "Two", "Bo"),
            ("c", " two", "BO ,x"),
            ("d", None, "Bo"),
        ),
        chart_songs=rows(
            "track artist",
            ("été ", "ana"),
            ("Été", "Ana"),
            ("ete", "Ana"),
            ("Two", "Bo"),
            (None, "Bo"),
        ),
    )
    expected = [
        ("été", "ana", 2, 1, "matched"),
        ("ete", "ana", 1, 0, "unmatched"),
        ("two", "bo", 1, 2, "ambiguous"),
        (None, "bo", 1, 0, "unmatched"),
    ]
    assert_same_rows(audit_df, expected)


def test_source_freshness(run):
    at_threshold_ts = make_timestamp("2024-04-23T22:00")
    stale_ts = make_timestamp("2024-04-23T21:59:59.5")
    future_ts = make_timestamp("2024-04-24T00:00:00.5")
    freshness_df = run(
        "source_freshness",
        play_events=rows(
            "event_id ts",
            ("a", at_threshold_ts),
            ("b", make_timestamp("00:00")),
            ("c", None),
        ),
        play_windows=[{"window_end": stale_ts}],
        play_messages=[{"arrived_at": future_ts}],
    )
    expected = [
        ("play_events", at_threshold_ts, 7200, "pass"),
        ("play_windows", stale_ts, 7200, "warn"),
        ("play_messages", future_ts, -1, "pass"),
        ("landing_files", None, None, "error"),
    ]
    assert_same_rows(freshness_df, expected)


def test_platform_kpis(run):
    tracks = [{"id": track_id} for track_id in ("a", "a", "A", None, None)]
    windows = [*[{"track_id": "a"}] * 3, {}]
    assert_same_rows(
        run("platform_kpis", catalog_tracks=tracks, play_windows=windows), [(3, 4, 3)]
    )


def test_decade_trend(run):
    trend_df = run(
        "decade_trend",
        catalog_tracks=rows(
            "id release_year",
            ("a", 1990),
            ("b", 1999),
            ("c", 2000),
            ("d", None),
            ("e", 0),
        ),
        historical_tracks=rows("id popularity", ("a", 45), ("c", 80), ("d", 7)),
    )
    assert_same_rows(
        trend_df,
        [(0, 0.0, 1, 1), (1990, 22.5, 2, 2), (2000, 80.0, 1, 3), (None, 7.0, 1, 4)],
    )


def test_tempo_histogram(run):
    tempos = dict(
        a=120.0,
        b=129.9,
        c=119.9,
        d=0.0,
        e=math.inf,
        f=None,
        unpopular=60.0,
        unrated=60.0,
    )
    popularity_rows = rows(
        "id popularity", *[(track_id, 1) for track_id in "abcdef"], ("unpopular", 0)
    )
    histogram_df = run(
        "tempo_histogram",
        catalog_tracks=rows("id tempo", *tempos.items()),
        historical_tracks=popularity_rows,
    )
    assert_same_rows(histogram_df, [(0, 1, 0.25), (110, 1, 0.25), (120, 2, 0.5)])


def test_artist_leaderboard(run):
    plays = [
        ("u", "duet"),
        ("v", "duet"),
        ("u", "solo"),
        (None, "other"),
        ("u", "last"),
        ("u", "unknown"),
        ("u", None),
    ]
    leaderboard_df = run(
        "artist_leaderboard",
        catalog_tracks=rows(
            "id artists",
            ("duet", "Ana, Bo,ANA"),
            ("solo", "ana"),
            ("other", "Bo"),
            ("last", "Cy"),
        ),
        play_events=events(
            "user_id track_id event_type",
            *[(*play, "play") for play in plays],
            ("w", "last", "PLAY"),
        ),
    )
    assert_same_rows(
        leaderboard_df, [("ana", 3, 2, 2, 1), ("bo", 3, 2, 2, 1), ("cy", 1, 1, 1, 3)]
    )


def test_genre_daily_engagement(run):
    engagement_df = run(
        "genre_daily_engagement",
        catalog_tracks=[{"id": "a"}, {"id": "b"}],
        global_tracks=rows(
            "track_id artist_genres",
            ("a", "Pop, rock,,POP"),
            ("b", "pop"),
            ("unknown", "jazz"),
        ),
        play_events=events(
            "user_id track_id event_type ts",
            ("u", "a", "play", "00:00"),
            (None, "b", "skip", "23:59:59"),
            ("v", "b", "share", "12:00"),
            ("u", "b", "like", "2024-04-23T00:00"),
            ("u", "a", "play", None),
            ("u", "unknown", "play", "12:00"),
        ),
    )
    tuesday_row = (date(2024, 4, 23), "pop", 0, 0, 1, 1, None)
    assert_same_rows(
        engagement_df,
        [
            (MONDAY, "pop", 1, 1, 0, 2, 0.5),
            (MONDAY, "rock", 1, 0, 0, 1, 0.0),
            tuesday_row,
        ],
    )


def test_track_engagement(run):
    input_events = events(
        "user_id track_id event_type duration_played",
        ("u", "a", "play", 50),
        ("u", "a", "play", 86_400),
        (None, "a", "play", -1),
        ("v", "a", "skip", 5),
        ("u", "unknown", "play", 50),
        ("u", "liked", "like", None),
        ("u", None, "share", 1),
    )
    assert_same_rows(
        run(
            "track_engagement",
            catalog_tracks=[{"id": "a", "duration_ms": 200_000}],
            play_events=input_events,
        ),
        [
            ("a", 3, 1, 0, 0, 2, 0.25, 0.625),
            ("unknown", 1, 0, 0, 0, 1, 0.0, None),
            ("liked", 0, 0, 1, 0, 1, None, None),
        ],
    )


def test_country_device_rollup(run):
    input_events = events(
        "user_id country device_type event_type duration_played",
        ("u", "NO", "mobile", "play", 100),
        ("u", None, "mobile", "play", -1),
        (None, "NO", "mobile", "skip", 9),
    )
    expected = [
        ("country_device", "NO", "mobile", 2, 1, 1, 100),
        ("country_device", None, "mobile", 1, 1, 1, 0),
        ("country", "NO", None, 2, 1, 1, 100),
        ("country", None, None, 1, 1, 1, 0),
        ("device", None, "mobile", 3, 1, 2, 100),
        ("total", None, None, 3, 1, 2, 100),
    ]
    assert_same_rows(run("country_device_rollup", play_events=input_events), expected)


def test_listening_sessions(run):
    input_events = events(
        "user_id track_id event_type ts",
        ("u", "b", "like", "00:50:00.000001"),
        ("u", "a", "play", "2024-04-21T23:50"),
        ("u", "a", "skip", "00:20"),
        ("u", None, "play", "00:20"),
        ("v", "a", "play", "00:30"),
        (None, "a", "play", "00:30"),
        ("u", "a", "play", None),
    )
    expected = [
        (
            "u",
            1,
            make_timestamp("2024-04-21T23:50"),
            make_timestamp("00:20"),
            3,
            2,
            1,
            1,
        ),
        (
            "u",
            2,
            make_timestamp("00:50:00.000001"),
            make_timestamp("00:50:00.000001"),
            1,
            0,
            0,
            1,
        ),
        ("v", 1, make_timestamp("00:30"), make_timestamp("00:30"), 1, 1, 0, 1),
    ]
    assert_same_rows(run("listening_sessions", play_events=input_events), expected)


def test_listener_retention(run):
    sunday = "2024-04-14T23:59"
    user_activity = [
        ("u", sunday),
        ("v", sunday),
        ("u", "10:00"),
        ("u", "11:00"),
        ("U", "2024-04-15T00:00"),
    ]
    user_activity += [(None, sunday), ("v", None)]
    assert_same_rows(
        run("listener_retention", play_events=events("user_id ts", *user_activity)),
        [
            (date(2024, 4, 8), 0, 2, 2, 1.0),
            (date(2024, 4, 8), 2, 1, 2, 0.5),
            (date(2024, 4, 15), 0, 1, 1, 1.0),
        ],
    )


def test_suspicious_listeners(run):
    def make_event_times(interval_minutes, count):
        return [
            (
                make_timestamp("00:00") + timedelta(minutes=interval_minutes * step)
            ).isoformat()
            for step in range(count)
        ]

    plays = [
        ("one bad value", "short", 86_400, "10:00"),
        ("one bad value", None, 86_400, "11:00"),
    ]
    plays += [
        ("many bad values", f"t{step % 10}", 86_400, ts)
        for step, ts in enumerate(make_event_times(5, 30))
    ]
    plays += [
        ("all day", f"t{step % 10}", 300, ts)
        for step, ts in enumerate(make_event_times(5, 288))
    ]
    plays += [("no track ids", None, 300, ts) for ts in make_event_times(5, 241)]
    plays += [("just twenty hours", None, 300, ts) for ts in make_event_times(5, 240)]
    plays += [("fan", "short", 40, ts) for ts in make_event_times(1, 10)]
    flagged_df = run(
        "suspicious_listeners",
        catalog_tracks=rows(
            "id duration_ms",
            ("short", 30_500),
            *[(f"t{index}", 300_000) for index in range(10)],
        ),
        play_events=events(
            "user_id track_id duration_played ts event_type",
            *[(*play, "play") for play in plays],
        ),
    )
    expected = [
        ("all day", MONDAY, 288, 86_400, "t0", 29, "too_long"),
        ("no track ids", MONDAY, 241, 72_300, None, 0, "too_long"),
        ("fan", MONDAY, 10, 310, "short", 10, "on_repeat"),
    ]
    assert_same_rows(flagged_df, expected)


def test_platform_reach_share(run):
    chart = rows(
        "track artist service_streams video_views",
        ("One", "Ana", "100", "600"),
        ("One", "Ana", "99", "9,999"),
        ("Two", " ANA", "300", None),
        ("One", "Bo", "0", None),
        ("One", " ", "5", "5"),
    )
    assert_same_rows(
        run("platform_reach_share", chart_songs=chart),
        [
            ("ana", "service_streams", 2, 400, 0.4),
            ("ana", "video_views", 1, 600, 0.6),
            ("bo", "service_streams", 1, 0, None),
        ],
    )


def test_audio_popularity_correlation(run):
    tracks = [
        ("a", 1990, 1.0, 0.5, 0.25),
        ("b", 1995, 3.0, 0.5, math.nan),
        ("c", 1999, 2.0, 0.5, None),
    ]
    correlation_df = run(
        "audio_popularity_correlation",
        catalog_tracks=rows(
            "id release_year tempo energy valence",
            *tracks,
            ("unrated", 1990, 9.0, 1.0, 1.0),
        ),
        historical_tracks=rows("id popularity", ("a", 10), ("b", 20), ("c", 30)),
    )
    assert correlation_df.count() == 9
    assert_same_rows(
        correlation_df.filter(
            "feature IN ('tempo', 'energy', 'valence', 'liveness')"
        ).drop("decade"),
        [
            ("tempo", 3, 2.0, 0.5),
            ("energy", 3, 0.5, None),
            ("valence", 1, 0.25, None),
            ("liveness", 0, None, None),
        ],
    )
