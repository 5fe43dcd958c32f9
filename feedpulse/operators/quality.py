"""Daily summary statistics and data quality checks for the event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from feedpulse.functions.metrics import LIKE, VIEW, sum_or_zero
from feedpulse.functions.segments import CHANNELS, age_or_null
from feedpulse.functions.times import QUARTER_HOUR
from feedpulse.sources.schemas import FEED_ACTIONS

_LATE_AFTER_MICROS = QUARTER_HOUR * 1_000_000


def compute_daily_log_stats(log: DataFrame, log_name: str) -> DataFrame:
    """Return the row count, distinct users, missing ages and event time range for each date."""
    return log.groupBy(lit(log_name).alias("log_name"), "event_date").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("users"),
        count_if(age_or_null().isNull()).alias("missing_ages"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def count_daily_violations(log: DataFrame, log_name: str) -> DataFrame:
    """Count the rows that fail each data quality check per date; a row may fail several.

    A duplicate matches an earlier row on every column except ``loaded_at``. A row is late if it was
    loaded more than 15 minutes after its event time, and early if it was loaded before that time.
    """
    delay_micros = unix_micros("loaded_at") - unix_micros("time")
    distinct_rows = log.groupBy(
        *(name for name in log.columns if name != "loaded_at")
    ).agg(
        count("*").alias("copies"),
        count_if(delay_micros > _LATE_AFTER_MICROS).alias("late_rows"),
        count_if(delay_micros < 0).alias("early_rows"),
    )
    if log_name == FEED_ACTIONS:
        target_id = col("post_id")
        is_invalid_action = _is_null_or_not_in("action", VIEW, LIKE)
    else:
        target_id = col("receiver_id")
        is_invalid_action = lit(False)
    return distinct_rows.groupBy(lit(log_name).alias("log_name"), "event_date").agg(
        sum_or_zero("copies").alias("row_count"),
        _count_rows_where(col("user_id").isNull()).alias("null_users"),
        _count_rows_where(target_id.isNull()).alias("null_targets"),
        _count_rows_where(is_invalid_action).alias("odd_actions"),
        _count_rows_where(_is_null_or_not_in("source", *CHANNELS)).alias("odd_sources"),
        _count_rows_where(age_or_null().isNull()).alias("missing_ages"),
        sum_or_zero(col("copies") - 1).alias("repeated_rows"),
        sum_or_zero("late_rows").alias("late_rows"),
        sum_or_zero("early_rows").alias("early_rows"),
    )


def _is_null_or_not_in(column: str, *allowed_values: str) -> Column:
    return col(column).isNull() | ~col(column).isin(*allowed_values)


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("copies")))
