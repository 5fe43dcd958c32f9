"""Cohort retention: how many of each day's new users return on each subsequent day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    explode,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from feedpulse.execution import materialize, materialize_and_maybe_broadcast
from feedpulse.operators.audience import product_name

_COHORT_KEYS = ["product", "start_date", "channel"]


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute retention per cohort for each date from its start on which the product has events.

    A user's cohort in a product is the date and ``source`` of their first event there, with ties
    broken by the greatest source. Events are aggregated to user-days first, which limits skew:
    an account's row count scales with its active days rather than its event volume.
    """
    daily_activity = events.groupBy(
        product_name(), "user_id", "event_date", "source"
    ).agg((-unix_micros(F.min("time"))).alias("earliness"))
    users = daily_activity.groupBy("product", "user_id").agg(
        F.max(struct("earliness", "source", "event_date")).alias("first"),
        collect_set("event_date").alias("dates"),
    )
    # Rows with a null user_id belong to no cohort, but still count towards the product's dates.
    start_date = when(col("user_id").isNotNull(), col("first.event_date"))
    user_days = users.select(
        "product",
        start_date.alias("start_date"),
        # Wrap the source in a struct to make the join null-safe.
        struct("first.source").alias("channel"),
        explode("dates").alias("event_date"),
    )
    active_counts = materialize(user_days.groupBy(*_COHORT_KEYS, "event_date").count())

    days_since = datediff("event_date", "start_date")
    cohorts = active_counts.filter(days_since == 0).select(
        *_COHORT_KEYS, col("count").alias("cohort_users")
    )
    dates = materialize_and_maybe_broadcast(
        active_counts.select("product", "event_date").distinct()
    )
    grid = cohorts.join(dates, "product").filter(days_since >= 0)
    return grid.join(active_counts, [*_COHORT_KEYS, "event_date"], "left").select(
        "product",
        "start_date",
        "channel.source",
        "event_date",
        days_since.alias("days_since"),
        "cohort_users",
        zeroifnull("count").alias("active_users"),
        (zeroifnull("count") / col("cohort_users")).alias("retention"),
    )
