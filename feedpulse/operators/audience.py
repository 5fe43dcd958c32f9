"""Active and new user metrics for the feed, the messenger and both combined.

A user is active if a log has a row with their ID; receiving a message does not count. Exact counts
first reduce the events to one row per user and day, so high-volume accounts do not skew the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    stack,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from feedpulse.execution import union_by_name
from feedpulse.functions.segments import explode_dimensions, age_or_null
from feedpulse.functions.times import DAYS_PER_WEEK, week_start
from feedpulse.periods import DateRange

FIRST_SEEN_SCHEMA = "user_id bigint, feed_start date, message_start date"
SKETCH_SCHEMA = "event_date date, sketch binary"

# A sketch keeps at most 2**14 hashes (128 KiB): exact up to that many users, then about 0.8% error.
_SKETCH_LG_NOM_ENTRIES = 14

_WEEKLY_STATES = ("new", "retained", "returned", "gone")


def union_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs with an ``is_feed`` flag, so one aggregation can replace an outer join."""
    return union_by_name(
        feed.withColumn("is_feed", lit(True)),
        messages.withColumn("is_feed", lit(False)),
    )


def filter_known_users(events: DataFrame) -> DataFrame:
    """Keep the rows with a non-null ``user_id``."""
    return events.filter(col("user_id").isNotNull())


def product_name() -> Column:
    """Return the ``product`` column for ``union_events`` rows: ``feed`` or ``message``."""
    return when(col("is_feed"), "feed").otherwise("message").alias("product")


def product_flags() -> list[Column]:
    """Return the ``in_feed`` and ``in_messages`` aggregates over ``union_events`` rows."""
    is_feed = col("is_feed")
    return [bool_or(is_feed).alias("in_feed"), bool_or(~is_feed).alias("in_messages")]


def count_users_where(condition: Column) -> Column:
    """Count the non-null users matching ``condition``. Expects one row per user."""
    return count(when(condition, col("user_id")))


def compute_daily_presence(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per date, user and ``by`` group, flagging the products they were active in."""
    return events.groupBy("event_date", "user_id", *by).agg(*product_flags())


def count_active_users_by_product(events: DataFrame) -> DataFrame:
    """Count exact daily active users of the feed, the messenger, either and both."""
    in_feed = col("in_feed")
    in_messages = col("in_messages")
    return (
        compute_daily_presence(events)
        .groupBy("event_date")
        .agg(
            count_users_where(in_feed).alias("dau_feed"),
            count_users_where(in_messages).alias("dau_message"),
            count("user_id").alias("dau_all"),
            count_users_where(in_feed & in_messages).alias("dau_both"),
        )
    )


def count_active_users(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count exact daily active users per ``by`` group; a user in two groups counts in both."""
    return events.groupBy("event_date", *by).agg(count_distinct("user_id").alias("dau"))


def count_active_users_by_dimension(
    events: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Count exact daily active users for each value of each dimension in a single pass."""
    user_days = (
        filter_known_users(events)
        .withColumn("age", age_or_null())
        .select("event_date", "user_id", *dimensions)
        .distinct()
        # Co-locate each user-day so that rows are exploded by dimension after the shuffle.
        .repartition("event_date", "user_id")
    )
    exploded_df = user_days.select(
        "event_date", "user_id", explode_dimensions(dimensions)
    )
    return count_active_users(exploded_df, by=["dimension", "dimensions_value"])


def first_seen(events: DataFrame) -> DataFrame:
    """Return each user's first active date in the feed and the messenger, null if never active."""
    return merge_first_seen(_to_first_seen_rows(events))


def merge_first_seen(starts: DataFrame) -> DataFrame:
    """Merge first-seen rows. Idempotent and order-independent, so input batches may overlap."""
    return starts.groupBy("user_id").agg(
        F.min("feed_start").alias("feed_start"),
        F.min("message_start").alias("message_start"),
    )


def update_first_seen(
    starts: DataFrame, feed: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the first-seen table updated with new feed and message events."""
    return merge_first_seen(
        union_by_name(starts, _to_first_seen_rows(union_events(feed, messages)))
    )


def new_users(starts: DataFrame) -> DataFrame:
    """Count new users per product and date from a first-seen table."""
    starts_by_product = starts.select(
        col("feed_start").alias("feed"), col("message_start").alias("message")
    ).unpivot([], ["feed", "message"], "product", "start_date")
    return (
        starts_by_product.filter(col("start_date").isNotNull())
        .groupBy("product", "start_date")
        .agg(count("*").alias("new_users"))
    )


def with_total_users(daily_new_users: DataFrame) -> DataFrame:
    """Add each product's cumulative user count as of each date."""
    running_window = Window.partitionBy("product").orderBy("start_date")
    return daily_new_users.withColumn(
        "total_users", F.sum("new_users").over(running_window)
    )


def compute_weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and churned users per product and Monday-based week.

    A user is new in their first week, retained after an active week and returned after a gap. They
    are churned (``gone``) in the first week of each gap and in the week after their last activity.
    """
    user_weeks = filter_known_users(events).select(
        product_name(), "user_id", week_start("event_date").alias("week")
    )
    week = col("week")
    window = Window.partitionBy("product", "user_id").orderBy("week")
    gap_days = date_diff(week, lag(week).over(window))
    next_week = date_add(week, DAYS_PER_WEEK)
    active_state = (
        when(gap_days.isNull(), "new")
        .when(gap_days == DAYS_PER_WEEK, "retained")
        .otherwise("returned")
    )
    is_active_next_week = lead(week).over(window).eqNullSafe(next_week)
    labeled_df = user_weeks.distinct().withColumns(
        {"origin": active_state, "left": when(~is_active_next_week, next_week)}
    )
    stacked_states = stack(lit(2), week, "origin", "left", lit("gone")).alias(
        "week_start", "state"
    )
    transitions = labeled_df.select("product", stacked_states).dropna(
        subset="week_start"
    )
    state = col("state")
    return transitions.groupBy("product", "week_start").agg(
        count_if(state != "gone").alias("active_users"),
        *(count_if(state == name).alias(f"{name}_users") for name in _WEEKLY_STATES),
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size theta sketch of each date's users.

    A theta sketch depends only on the set of users, not on insertion order.
    """
    sketch = theta_sketch_agg("user_id", _SKETCH_LG_NOM_ENTRIES)
    return events.groupBy("event_date").agg(sketch.alias("sketch"))


def estimate_distinct_users(sketches: DataFrame, date_range: DateRange) -> DataFrame:
    """Return a single row with the estimated distinct ``users`` in a date range."""
    sketches_in_range = sketches.filter(
        col("event_date").between(date_range.first, date_range.last)
    )
    return sketches_in_range.agg(_sketch_union_estimate().alias("users"))


def estimate_daily_and_weekly_users(sketches: DataFrame) -> DataFrame:
    """Estimate DAU and trailing seven-day WAU for each date that has a sketch."""
    window_end_dates = sequence("event_date", date_add("event_date", DAYS_PER_WEEK - 1))
    same_day_users = when(col("days_later") == 0, theta_sketch_estimate("sketch"))
    return (
        sketches.select(
            "sketch", posexplode(window_end_dates).alias("days_later", "event_date")
        )
        .groupBy("event_date")
        .agg(F.max(same_day_users).alias("dau"), _sketch_union_estimate().alias("wau"))
        .filter(col("dau").isNotNull())
    )


def _to_first_seen_rows(events: DataFrame) -> DataFrame:
    is_feed = col("is_feed")
    event_date = col("event_date")
    return filter_known_users(events).select(
        "user_id",
        when(is_feed, event_date).alias("feed_start"),
        when(~is_feed, event_date).alias("message_start"),
    )


def _sketch_union_estimate() -> Column:
    return theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES))
