"""Forecast each track's play count for the coming week.

A track's level is the exponentially weighted average of its weekly plays. A small ridge regression corrects the
level in log space. It is fitted on the previous week, with features built from the plays before that, so no data
leaks from the forecast week or later.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import is_event_type
from tunelake.functions.numbers import total
from tunelake.functions.times import timestamp_literal
from tunelake.operators.unions import union_all
from tunelake.session import run_concurrently
from tunelake.sources.files import materialize
from tunelake.sources.lake import Lake

log = logging.getLogger(__name__)

# The first day after the April 2024 event archive ends.
FORECAST_DAY = date(2024, 4, 22)
WEEK = timedelta(days=7)
HALF_LIFE_DAYS = 14

# Shrinks the correction towards zero when training data is sparse, keeping the forecast close to the level.
_RIDGE_PENALTY = 10.0


def build_weekly_features(
    daily_plays: DataFrame, tracks: DataFrame, week_start: date
) -> DataFrame:
    """Return each track's ``level`` and ``previous_plays`` before ``week_start``, and that week's ``actual_plays``."""
    age_days = F.date_diff(F.lit(week_start), "day")
    # Normalise the weights over the available history, so that a short history is not treated as weeks of zero plays.
    (history_days,) = daily_plays.agg(F.greatest(F.max(age_days), F.lit(1))).first()
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = (
        WEEK.days
        * (1 - decay)
        / (1 - decay**history_days)
        * F.pow(F.lit(decay), age_days - 1)
    )
    features = daily_plays.groupBy("track_id").agg(
        total(F.when(age_days > 0, weight * F.col("plays"))).alias("level"),
        total(F.when(age_days.between(1, WEEK.days), F.col("plays"))).alias(
            "previous_plays"
        ),
        total(F.when(age_days.between(1 - WEEK.days, 0), F.col("plays"))).alias(
            "actual_plays"
        ),
    )
    return tracks.join(features, "track_id", "left").fillna(0)


def forecast_week(
    daily_plays: DataFrame, tracks: DataFrame, week_start: date
) -> DataFrame:
    """Return the output of ``build_weekly_features`` with a ``predicted_plays`` column added.

    ``daily_plays`` must have the columns ``track_id``, ``day`` and ``plays``.
    """
    log_level = F.log1p("level")
    features = [F.lit(1.0), log_level, F.log1p("previous_plays")]
    weights = np.zeros(len(features))
    if not daily_plays.filter(F.col("day") <= week_start - 2 * WEEK).isEmpty():
        train_df = build_weekly_features(daily_plays, tracks, week_start - WEEK)
        weights = _fit_ridge_weights(
            train_df, features, F.log1p("actual_plays") - log_level
        )
    log_prediction = log_level + sum(
        float(weight) * feature for weight, feature in zip(weights, features)
    )
    prediction = F.round(F.greatest(F.expm1(log_prediction), F.lit(0.0)), 6)
    return build_weekly_features(daily_plays, tracks, week_start).withColumn(
        "predicted_plays", prediction
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return one row with the total squared log error of the forecast and of a naive previous-week baseline."""
    return backtest.agg(
        total(F.pow(F.log1p("predicted_plays") - F.log1p("actual_plays"), 2)).alias(
            "forecast_error"
        ),
        total(F.pow(F.log1p("previous_plays") - F.log1p("actual_plays"), 2)).alias(
            "repeat_error"
        ),
    )


def forecast_track_plays(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    forecast_day: date = FORECAST_DAY,
) -> DataFrame:
    """Forecast each catalogue track's plays for the week starting on ``forecast_day``, and backtest on the prior week.

    The backtest errors of the forecast and of a naive previous-week baseline are logged and written to
    ``ops/forecast_errors``.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    plays = lake.events().filter(
        is_event_type("play")
        & (F.col("ts") < timestamp_literal(datetime.combine(forecast_day, time())))
    )
    daily_plays = materialize(
        plays.groupBy("track_id", F.to_date("ts").alias("day")).agg(
            F.count("*").alias("plays")
        )
    )
    tracks = materialize(
        lake.raw("catalog_tracks")
        .select(F.col("id").alias("track_id"))
        .dropna()
        .distinct()
    )

    def build_forecast(is_test: bool) -> DataFrame:
        week_start = forecast_day - WEEK if is_test else forecast_day
        return forecast_week(daily_plays, tracks, week_start).select(
            "track_id",
            F.lit(week_start).alias("week_start"),
            F.lit(is_test).alias("is_test"),
            "previous_plays",
            F.when(F.lit(is_test), F.col("actual_plays")).alias("actual_plays"),
            "predicted_plays",
        )

    forecasts = lake.table("ml", "play_forecasts").replace(
        union_all(run_concurrently(spark, build_forecast, [True, False]))
    )
    errors = lake.table("ops", "forecast_errors").replace(
        forecast_errors(forecasts.filter("is_test"))
    )
    log.info(
        "Test week: error %.1f, against %.1f for repeating the week before.",
        *errors.first(),
    )
    return forecasts


def _fit_ridge_weights(
    df: DataFrame, features: list[Column], target: Column
) -> np.ndarray:
    """Fit a ridge regression by solving the normal equations, whose sums are aggregated in a single pass."""
    sums = df.agg(
        *[total(left * right) for left in features for right in (*features, target)]
    ).first()
    cross_products = np.reshape(sums, (len(features), -1))
    return np.linalg.solve(
        cross_products[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)),
        cross_products[:, -1],
    )
