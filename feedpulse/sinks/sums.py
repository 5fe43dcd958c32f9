"""Single-pass aggregates of both logs, shared by steps that would each scan the full history."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping

from feedpulse.execution import materialize
from feedpulse.functions.metrics import to_additive_counts, sum_columns
from feedpulse.functions.segments import age_or_null
from feedpulse.operators.calendars import USER_DAY_KEYS
from feedpulse.operators.profiles import PROFILE_COLUMNS
from feedpulse.periods import LoadWindow
from feedpulse.sinks.users import logs_with_file_metadata
from feedpulse.sources.files import FILE_COLUMNS
from feedpulse.sources.tables import LogSource


class LogAggregates(NamedTuple):
    """Aggregates of the ``source`` logs used to build the cube and the calendars.

    ``days`` holds each log's counts by date, user, profile and receiver, with rows in the ``late``
    load window aggregated separately. ``load_times`` holds each file's latest load time.
    """

    source: LogSource
    late: LoadWindow
    days: list[DataFrame]
    load_times: list[DataFrame]

    @classmethod
    def of(cls, logs: LogSource, late_window: LoadWindow) -> LogAggregates:
        """Aggregate the feed and message logs, scanning each once."""
        feed, messages = logs_with_file_metadata(logs)
        aggregates = [
            _aggregate_log(
                feed,
                late_window,
                [*USER_DAY_KEYS, *PROFILE_COLUMNS],
                ["views", "likes"],
            ),
            _aggregate_log(
                messages,
                late_window,
                [*USER_DAY_KEYS, *PROFILE_COLUMNS, "receiver_id"],
                ["messages"],
            ),
        ]
        is_per_file = col("per_file")
        daily_counts = [
            df.filter(~is_per_file).drop("per_file", *FILE_COLUMNS) for df in aggregates
        ]
        load_times = [
            df.filter(is_per_file).select(*FILE_COLUMNS, "loaded_at")
            for df in aggregates
        ]
        return cls(logs, late_window, daily_counts, load_times)

    def split_by(self, late_window: LoadWindow) -> LogSource:
        """Return the aggregates as logs that can be filtered to this window or its complement."""
        if late_window != self.late:
            raise ValueError(
                f"sums that set apart {self.late} cannot tell the rows of {late_window}"
            )
        return LogSource(self.days, [])


def _aggregate_log(
    log_df: DataFrame,
    late_window: LoadWindow,
    keys: list[str],
    count_columns: list[str],
) -> DataFrame:
    counts_df = to_additive_counts(log_df).withColumns(
        {"age": age_or_null(), "is_late": late_window.holds(col("loaded_at"))}
    )
    keys = [*keys, "is_late"]
    aggregated_df = counts_df.groupingSets(
        [keys, FILE_COLUMNS], *keys, *FILE_COLUMNS
    ).agg(
        (grouping("user_id") == 1).alias("per_file"),
        *(F.max(name).alias(name) for name in ("time", "loaded_at")),
        *sum_columns(*count_columns),
    )
    return materialize(aggregated_df.drop("is_late"))
