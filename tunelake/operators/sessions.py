"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.times import utc_window
from tunelake.operators.skew import build_hot_key_predicate, lookup_join

START = "session_start"
END = "session_end"
NUMBER = "session_no"


def aggregate_activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events into one span per key and tumbling ``window`` of length ``gap``.

    Events in the same window always belong to the same session, so session boundaries are preserved.
    The number of spans per key is bounded by the time range, regardless of the number of events.
    """
    return events.groupBy(*keys, utc_window(time_col, gap)).agg(
        *_session_bounds(time_col, time_col), *aggregates
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, count_cols: Sequence[str]
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart into sessions, summing ``count_cols``."""
    sessions = _assign_session_numbers(spans, keys, START, END, gap).groupBy(
        *keys, NUMBER
    )
    return sessions.agg(
        *_session_bounds(START, END), *[F.sum(name).alias(name) for name in count_cols]
    ).drop(NUMBER)


def summarise_sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per session of each non-null ``key``, with its number, start, end and ``aggregates``.

    Non-skewed keys need a single shuffle. For hot keys, session numbers are assigned to activity
    spans and then joined back to the events in parallel.
    """

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy(key, NUMBER).agg(
            *_session_bounds(time_col, time_col), *aggregates
        )

    events = events.dropna(subset=[key, time_col])
    is_hot = build_hot_key_predicate(events, [key])
    if is_hot is None:
        return aggregate_sessions(
            _assign_session_numbers(events, [key], time_col, time_col, gap)
        )

    hot_events = events.filter(is_hot)
    spans = _assign_session_numbers(
        aggregate_activity_spans(hot_events, [key], time_col, gap),
        [key],
        START,
        END,
        gap,
    )
    hot_sessionized = lookup_join(
        hot_events.select("*", utc_window(time_col, gap)),
        spans.select(key, "window", NUMBER),
        [key, "window"],
    )
    return aggregate_sessions(
        _assign_session_numbers(events.filter(~is_hot), [key], time_col, time_col, gap)
    ).unionByName(aggregate_sessions(hot_sessionized))


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias(START), F.max(end_col).alias(END)]


def _assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("_after_gap", F.col(start_col) - max_previous_end > gap)
    return flagged.withColumn(
        NUMBER, (F.count_if("_after_gap").over(key_window) + 1).cast("int")
    ).drop("_after_gap")
