"""Column expressions for listener events, shared by the batch and streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=30)

COUNTED_TYPES = ("play", "skip", "like")
COUNT_COLUMNS = tuple(f"{event_type}_count" for event_type in COUNTED_TYPES)


def is_event_type(event_type: str) -> Column:
    """Return true for events that exactly match ``event_type``."""
    return F.col("event_type") == event_type


def count_by_event_type(
    event_types: tuple[str, ...] = COUNTED_TYPES, name: str = "{}_count"
) -> list[Column]:
    """Return one count aggregate per event type, aliased using the ``name`` format string."""
    return [
        F.count_if(is_event_type(event_type)).alias(name.format(event_type))
        for event_type in event_types
    ]


def skip_rate() -> Column:
    """Return the fraction of started tracks that were skipped, using the ``plays`` and ``skips`` columns."""
    return F.try_divide("skips", F.col("plays") + F.col("skips"))
