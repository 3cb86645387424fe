"""Column expressions for wall-clock timestamps.

Pickup times are local timestamps without a time zone, so every day has 24 hours. Several built-ins
(``date_trunc``, ``date_format``, ``timestamp_diff``) first convert to the session time zone, which shifts
timestamps that fall in a daylight saving gap. This module avoids those built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    timestamp_add,
    trim,
    when,
    window,
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
SECONDS_PER_HOUR = 3600
SUNDAY, SATURDAY = 1, 7

# yyyy-MM-dd, then optionally a space or T and HH:mm, HH:mm:ss or HH:mm:ss.fraction. Year 0000 is rejected.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\z"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_time(text: Column) -> Column:
    """Trim and parse a timestamp string, returning null for invalid dates or unsupported formats."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def floor_hour(time: Column) -> Column:
    """Truncate ``time`` to the hour. Use only in a projection, and at most once per projection.

    This runs on every trip, so it uses a tumbling window, whose integer arithmetic is several times cheaper than
    calendar functions. Null timestamps are coalesced first because the window would otherwise drop their rows.
    """
    return when(time.isNotNull(), window(coalesce(time, _epoch()), "1 hour")["start"])


def add_hours(time: Column, hours: Column | int) -> Column:
    """Add the given number of wall-clock hours to ``time``."""
    return timestamp_add("HOUR", lit(hours), time)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock hours from ``start`` to ``end``."""
    return floor((end - start).cast("long") / SECONDS_PER_HOUR)


def epoch_seconds(time: Column) -> Column:
    """Return seconds since the Unix epoch, treating the wall-clock time as UTC."""
    return (time - _epoch()).cast("long")


def epoch_hours(time: Column) -> Column:
    """Return hours since the Unix epoch, treating the wall-clock time as UTC."""
    return hours_between(_epoch(), time)


def from_epoch_hours(hours: Column | int) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of ``epoch_hours``."""
    return add_hours(_epoch(), hours)


def weekend_flag(time: Column) -> Column:
    """Return 1 for Saturdays and Sundays, and 0 for other days or a null timestamp."""
    return when(dayofweek(time).isin(SUNDAY, SATURDAY), 1).otherwise(0)


def calendar_columns(time: Column) -> dict[str, Column]:
    """Return hour of day (0 to 23), day of week (Sunday is 1) and the weekend flag, keyed by feature name."""
    return {
        "hour": hour(time),
        "dow": dayofweek(time),
        "is_weekend": weekend_flag(time),
    }
