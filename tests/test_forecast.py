"""Tests for the weekly play count forecast."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, make_timestamp, read_table, write_tables
from tunelake.ml.forecast import forecast_track_plays
from tunelake.sources.lake import Lake


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_week_baseline(spark, data_dir, warehouse, tables):
    forecasts_pdf = forecast_track_plays(
        spark, str(data_dir / tables), warehouse
    ).toPandas()
    assert (
        np.isfinite(forecasts_pdf.predicted_plays).all()
        and (forecasts_pdf.predicted_plays >= 0).all()
    )
    log_test_pdf = np.log1p(
        forecasts_pdf[forecasts_pdf.is_test][
            ["predicted_plays", "previous_plays", "actual_plays"]
        ]
    )
    squared_errors = [
        ((log_test_pdf[column] - log_test_pdf.actual_plays) ** 2).sum()
        for column in ("predicted_plays", "previous_plays")
    ]
    assert squared_errors[0] <= 0.8 * squared_errors[1]
    reported_errors = (
        Lake(spark, data_dir, warehouse).table("ops", "forecast_errors").read().first()
    )
    assert list(reported_errors) == pytest.approx(squared_errors)


def test_future_events_do_not_leak_into_forecast(spark, typical, tmp_path):
    past_events = [
        event
        for event in read_table(typical, "play_events")
        if str(event["ts"]) < "2024-04-15"
    ]
    source_dir = write_tables(
        tmp_path,
        play_events=past_events,
        catalog_tracks=read_table(typical, "catalog_tracks"),
    )
    forecasts_df = forecast_track_plays(
        spark, source_dir, forecast_day=date(2024, 4, 15)
    ).where("NOT is_test")
    backtest_df = forecast_track_plays(spark, typical).where("is_test")
    assert_same_rows(
        backtest_df.drop("is_test", "actual_plays"),
        forecasts_df.drop("is_test", "actual_plays"),
    )


def test_week_boundaries_are_exact_and_constant_plays_give_flat_forecast(
    spark, tmp_path
):
    boundary_times = [
        "2024-04-07T23:59:59",
        "2024-04-08T00:00",
        "2024-04-15T00:00",
        "2024-04-21T23:59:59",
        "2024-04-22T00:00",
    ]
    plays = [("edge", make_timestamp(time_str), "play") for time_str in boundary_times]
    plays += [
        ("edge", None, "play"),
        ("edge", make_timestamp(boundary_times[1]), "PLAY"),
    ]
    plays += [
        ("steady", make_timestamp("12:00") - timedelta(days=days), "play")
        for days in range(1, 30)
    ]
    columns = ("event_id", "track_id", "ts", "event_type")
    events = [dict(zip(columns, (str(i), *play))) for i, play in enumerate(plays)]
    tracks = [
        {"id": track_id} for track_id in ("edge", "steady", "silent", "silent", None)
    ]
    forecasts_df = forecast_track_plays(
        spark, write_tables(tmp_path, play_events=events, catalog_tracks=tracks)
    )

    test_week = date(2024, 4, 15)
    forecast_week = date(2024, 4, 22)
    weekly_counts = {"edge": (1, 2), "steady": (7, 7), "silent": (0, 0)}
    expected = [
        (track_id, test_week, True, *counts)
        for track_id, counts in weekly_counts.items()
    ]
    expected += [
        (track_id, forecast_week, False, counts[1], None)
        for track_id, counts in weekly_counts.items()
    ]
    assert_same_rows(forecasts_df.drop("predicted_plays"), expected)
    assert forecasts_df.where(
        "track_id = 'steady'"
    ).first().predicted_plays == pytest.approx(7, abs=1)


def test_predicts_zero_plays_without_events(spark, tmp_path, empty):
    forecasts_df = forecast_track_plays(
        spark, write_tables(tmp_path, catalog_tracks=[{"id": "a"}])
    )
    assert_same_rows(forecasts_df.select("predicted_plays"), [(0.0,)] * 2)
    assert forecast_track_plays(spark, empty).isEmpty()
