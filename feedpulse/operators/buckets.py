"""Aggregation of the six monitored metrics into 15-minute buckets.

The feed provides ``users_lenta`` (distinct users), ``likes``, ``views`` and ``ctr``; the messenger
provides ``users_mes`` (distinct senders) and ``messages_sent``. A bucket exists if either log has
a row in it, and a log's metrics are null, not 0, in buckets where that log has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from feedpulse.functions.metrics import action_counts, ctr, sum_columns
from feedpulse.functions.times import (
    QUARTER_HOUR,
    format_time_of_day,
    period_start,
    utc_date,
)

METRICS = ("users_lenta", "likes", "views", "ctr", "users_mes", "messages_sent")
COUNT_METRICS = tuple(metric for metric in METRICS if metric != "ctr")

BUCKET_SCHEMA = (
    "ts timestamp, date date, hm string, users_lenta bigint, likes bigint, views bigint, "
    "ctr double, users_mes bigint, messages_sent bigint"
)


def bucket_start() -> Column:
    """Return the start of an event's 15-minute bucket as ``ts``."""
    return period_start("time", QUARTER_HOUR).alias("ts")


def event_counts() -> list[Column]:
    """Return the ``likes``, ``views`` and ``messages_sent`` aggregates over both logs' events."""
    return [*action_counts(), count("receiver_id").alias("messages_sent")]


def aggregate_per_user(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate event counts per key, log and user to reduce skew from high-volume accounts."""
    return events.groupBy(*keys, "is_feed", "user_id").agg(*event_counts())


def merged(users: DataFrame, *more_counts: str) -> DataFrame:
    """Merge partial per-user aggregates, such as those from separate micro-batches."""
    counts = sum_columns("likes", "views", "messages_sent", *more_counts)
    return users.groupBy("ts", "is_feed", "user_id").agg(*counts)


def aggregate_per_bucket(users: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the five count metrics per key. Expects one row per key, log and user."""
    is_feed = col("is_feed")
    user_indicator = col("user_id").isNotNull().cast("long")
    return users.groupBy(*keys).agg(
        F.sum(when(is_feed, user_indicator)).alias("users_lenta"),
        F.sum(when(is_feed, col("likes"))).alias("likes"),
        F.sum(when(is_feed, col("views"))).alias("views"),
        F.sum(when(~is_feed, user_indicator)).alias("users_mes"),
        F.sum(when(~is_feed, col("messages_sent"))).alias("messages_sent"),
    )


def with_derived_columns(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each bucket's date, time of day and CTR."""
    derived_cols = {
        "date": utc_date("ts"),
        "hm": format_time_of_day("ts"),
        "ctr": ctr(),
    }
    return counts.withColumns(derived_cols).select(*by, "ts", "date", "hm", *METRICS)


def quarter_hour_metrics(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all metrics from raw events for each non-empty 15-minute bucket and ``by`` group."""
    return with_derived_columns(
        aggregate_per_bucket(
            aggregate_per_user(events, *by, bucket_start()), *by, "ts"
        ),
        by,
    )
