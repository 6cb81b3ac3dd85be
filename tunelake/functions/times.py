"""Date and time helpers, independent of the session time zone. Timestamps are stored as UTC ``timestamp_ntz``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.numbers import floor_to_multiple

_YEAR = r"(?!0000)[0-9]{4}"
_PARTIAL_DATE = rf"\A{_YEAR}(?:-[0-9]{{2}}){{0,2}}\z"
_LOCAL_TIME = rf"\A{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?"


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A naive ``moment`` is assumed to be UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return ``seconds_between`` rounded down to a bigint."""
    return F.floor(seconds_between(start, end)).cast("bigint")


def ntz_to_timestamp(utc_time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_seconds(seconds_between(_epoch(), utc_time))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def utc_now() -> Column:
    """Return the start time of the current query as a UTC ``timestamp_ntz``."""
    return timestamp_to_ntz(F.current_timestamp())


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]`` to UTC. A missing offset means UTC."""
    with_offset = F.when(text.rlike(_LOCAL_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), text).when(
        text.rlike(_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    return timestamp_to_ntz(with_offset.try_cast("timestamp"))


def parse_partial_date(text: Column) -> Column:
    """Strictly parse ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``. A missing month or day defaults to 1."""
    return F.when(text.rlike(_PARTIAL_DATE), text.try_cast("date"))


def leading_year(text: Column | str) -> Column:
    """Parse the first four characters of a date string as an integer year."""
    return F.substring(text, 1, 4).try_cast("int")


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return floor_to_multiple(year, 10).try_cast("int")


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before ``moment``."""
    day = F.to_date(moment)
    return F.date_sub(day, F.weekday(day))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def utc_window(
    moment: Column | str, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Assign ``moment`` to a UTC-aligned tumbling window, or to sliding windows if ``slide`` is given."""
    return F.window(
        moment, format_duration(duration), format_duration(slide or duration)
    )


def hour_start(moment: Column | str) -> Column:
    """Truncate ``moment`` to the hour. As with any time window, rows with a null timestamp are dropped."""
    return utc_window(moment, timedelta(hours=1))["start"]
