"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
DAYS_PER_WEEK = 7

_EPOCH = date(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_seconds(day: date) -> int:
    """Return the seconds from the epoch to the start of ``day``."""
    return (day - _EPOCH).days * DAY


def epoch_micros(dt: datetime) -> int:
    """Return the microseconds from the epoch to ``dt``."""
    return (as_utc(dt) - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        microseconds=1
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC timestamp literal."""
    return lit(as_utc(dt))


def date_literal(day: date) -> Column:
    """Return a date literal via a string cast; ``lit`` fails on very old dates from bad clocks."""
    return lit(day.isoformat()).cast("date")


def midnight_literal(day: date, days_later: int = 0) -> Column:
    """Return a timestamp literal for the start of ``day``, offset by ``days_later`` days."""
    return timestamp_seconds(lit(epoch_seconds(day) + days_later * DAY))


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its period. A boundary belongs to the later period."""
    return timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to ``ts``."""
    return timestamp_seconds(unix_seconds(ts) + lit(hours).cast("long") * HOUR)


def format_time_of_day(ts: Column | str) -> Column:
    """Format the time of day in 24-hour notation, such as ``09:45``."""
    hour = pmod(period_index(ts, HOUR), 24)
    minute = pmod(period_index(ts, MINUTE), 60)
    return format_string("%02d:%02d", hour, minute)
