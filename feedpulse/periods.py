"""Event date ranges and load time windows. All dates and times are UTC."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sequence

from feedpulse.functions.times import (
    as_utc,
    date_literal,
    timestamp_literal,
    midnight_literal,
)

_MAX_TIME_RANGES = 16


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"date range ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def starting(cls, first: date, days: int) -> DateRange:
        """Create a range of ``days`` dates starting on ``first``."""
        return cls(first, first + timedelta(days=days - 1))

    @classmethod
    def ending(cls, last: date, days: int = 1) -> DateRange:
        """Create a range of ``days`` dates ending on ``last``, inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Read ``2023-07-30..2023-08-05``, or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def dates(self) -> Column:
        """Return an array column of all dates in the range."""
        return sequence(lit(self.first), lit(self.last))

    def select(self, log: DataFrame) -> DataFrame:
        """Filter the log to rows in this date range.

        The ``event_date`` predicate prunes partitions if the log is partitioned by date, and the
        ``time`` predicate prunes row groups if it is not.
        """
        return log.filter(self.holds_row())

    def holds_row(self) -> Column:
        """Return the filter predicate used by ``select``."""
        time = col("time")
        return (
            col("event_date").between(date_literal(self.first), date_literal(self.last))
            & (time >= midnight_literal(self.first))
            & (time < midnight_literal(self.last, days_later=1))
        )


@dataclass(frozen=True)
class LoadWindow:
    """A half-open load time interval, ``[since, until)``. A bound of None means unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def __str__(self) -> str:
        return "..".join(
            bound.isoformat() if bound else "" for bound in (self.since, self.until)
        )

    @classmethod
    def parse(cls, text: str) -> LoadWindow:
        """Read ``2023-09-01T00:00..2023-09-02T00:00``; either end may be left out."""
        since, until = text.split("..")
        return cls(
            *(
                datetime.fromisoformat(bound) if bound else None
                for bound in (since, until)
            )
        )

    def select(self, log: DataFrame) -> DataFrame:
        """Filter the log to rows loaded in this window, regardless of event time."""
        return log.filter(self.holds(col("loaded_at")))

    def holds(self, loaded_at: Column) -> Column:
        """Return a predicate that checks whether ``loaded_at`` is within this window."""
        meets_lower_bound = (
            loaded_at >= timestamp_literal(self.since) if self.since else lit(True)
        )
        return (
            meets_lower_bound & (loaded_at < timestamp_literal(self.until))
            if self.until
            else meets_lower_bound
        )


@dataclass(frozen=True)
class Clock:
    """The time source for a monitoring job: a replay from ``start`` to ``stop``, or real time.

    If ``start`` is not set, monitoring begins when the job is first run.
    """

    start: datetime | None = None
    stop: datetime | None = None

    def __post_init__(self) -> None:
        if self.stop and not (self.start and as_utc(self.start) <= as_utc(self.stop)):
            raise ValueError(f"the replay {self} needs a start, at or before its stop")

    def __str__(self) -> str:
        return str(LoadWindow(self.start, self.stop))

    @classmethod
    def parse(cls, text: str) -> Clock:
        """Read ``2023-09-01T00:00..2023-09-02T00:00``, or for real time ``..`` or ``START..``."""
        window = LoadWindow.parse(text)
        return cls(window.since, window.until)

    def now(self) -> datetime:
        """Return the current time, or ``stop`` for a replay, which is limited only by its input."""
        return self.stop or datetime.now(timezone.utc)


def date_filter(dates: Collection[date]) -> Column:
    """Build a predicate that matches log rows on the given dates and allows scan pruning.

    Consecutive dates become range predicates on ``time``. If there are too many ranges, those
    separated by the smallest gaps are merged.
    """
    days = sorted(dates)
    largest_gap_indices = sorted(
        range(1, len(days)), key=lambda i: days[i - 1] - days[i]
    )[:_MAX_TIME_RANGES]
    split_indices = [
        0,
        *sorted(i for i in largest_gap_indices if (days[i] - days[i - 1]).days > 1),
        len(days),
    ]
    date_ranges = [
        DateRange(days[start], days[stop - 1])
        for start, stop in pairwise(split_indices)
        if days
    ]
    matches_date = col("event_date").isin([date_literal(day) for day in days])
    return matches_date & reduce(
        or_, (date_range.holds_row() for date_range in date_ranges), lit(False)
    )


def yesterday(run_date: date) -> date:
    """Return the last complete day for a job started on ``run_date``."""
    return run_date - timedelta(days=1)


def get_training_range(first: date, run_date: date) -> DateRange:
    """Return the model training range, excluding yesterday because late rows may still arrive."""
    return DateRange(first, run_date - timedelta(days=2))
