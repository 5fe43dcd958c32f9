"""Per-post reach, engagement and view decay.

A pinned post may account for a large share of all rows. To avoid skew, no step collects all of a
post's users or view timestamps in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    unix_micros,
    when,
)

from feedpulse.execution import materialize
from feedpulse.functions.metrics import VIEW, action_counts, ctr, sum_columns
from feedpulse.functions.times import DAY, HOUR, period_index, utc_date
from feedpulse.operators.audience import count_users_where

POST_SCHEMA = (
    "post_id bigint, first_seen timestamp, last_seen timestamp, views bigint, likes bigint, "
    "ctr double, reach bigint, likers bigint, first_day_views bigint, half_life_seconds bigint, "
    "day_rank bigint"
)

_MICROS_PER_SECOND = 1_000_000


def compute_post_performance(feed: DataFrame) -> DataFrame:
    """Compute performance metrics, returning one ``POST_SCHEMA`` row per post."""
    post_events = feed.filter(col("post_id").isNotNull())
    time_bounds = (F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    posts = materialize(
        post_events.groupBy("post_id", "user_id")
        .agg(*time_bounds, *action_counts())
        .groupBy("post_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *sum_columns("views", "likes"),
            count_users_where(col("views") > 0).alias("reach"),
            count_users_where(col("likes") > 0).alias("likers"),
        )
        .withColumns({"ctr": ctr(), "day": utc_date("first_seen")})
    )
    view_decay = _compute_view_decay(post_events.filter(col("action") == VIEW), posts)
    performance = posts.join(view_decay, "post_id", "left").fillna(
        0, subset="first_day_views"
    )
    return performance.join(_compute_daily_reach_ranks(posts), ["day", "reach"]).drop(
        "day"
    )


def _compute_view_decay(views: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each viewed post's views in its first 24 hours and seconds to reach half its views.

    Hourly running totals locate the two hours containing these cutoffs, and only those hours are
    expanded to individual timestamps.
    """
    hour = period_index("time", HOUR).alias("hour")
    micros = unix_micros("time").alias("at")
    timestamp_counts = materialize(
        views.groupBy("post_id", hour, micros).agg(count("*").alias("n"))
    )
    hourly = timestamp_counts.groupBy("post_id", "hour").agg(*sum_columns("n"))
    running_total = F.sum("n").over(Window.partitionBy("post_id").orderBy("hour"))
    hourly = hourly.withColumn("before", running_total - col("n"))
    hourly = hourly.join(posts.select("post_id", "first_seen", "views"), "post_id")

    prior_views = col("before")
    hour_views = col("n")
    total_views = col("views")
    cutoff_hour = period_index("first_seen", HOUR) + DAY // HOUR
    next_hour = lead("hour").over(Window.partitionBy("post_id").orderBy("hour"))
    ends_first_day = (col("hour") <= cutoff_hour) & coalesce(
        next_hour > cutoff_hour, lit(True)
    )
    reaches_half = (2 * prior_views < total_views) & (
        2 * (prior_views + hour_views) >= total_views
    )
    boundary_hours = (
        hourly.withColumn("matters", ends_first_day | reaches_half)
        .filter("matters")
        .drop("n")
    )

    cumulative_views = prior_views + F.sum("n").over(
        Window.partitionBy("post_id", "hour").orderBy("at")
    )
    boundary_counts = timestamp_counts.join(
        boundary_hours, ["post_id", "hour"]
    ).withColumn("so_far", cumulative_views)
    age_micros = col("at") - unix_micros("first_seen")
    first_day_views = when(age_micros < DAY * _MICROS_PER_SECOND, col("so_far")).when(
        col("hour") <= cutoff_hour, prior_views
    )
    half_life = F.min(when(2 * col("so_far") >= total_views, age_micros))
    return boundary_counts.groupBy("post_id").agg(
        F.max(first_day_views).alias("first_day_views"),
        call_function("div", half_life, lit(_MICROS_PER_SECOND)).alias(
            "half_life_seconds"
        ),
    )


def _compute_daily_reach_ranks(posts: DataFrame) -> DataFrame:
    """Rank reach per day using a histogram, to avoid shuffling a day's posts into one task."""
    reach_counts = posts.groupBy("day", "reach").agg(count("*").alias("posts"))
    rank_window = Window.partitionBy("day").orderBy(desc("reach"))
    higher_reach_count = F.sum("posts").over(rank_window) - col("posts")
    return reach_counts.select(
        "day", "reach", (higher_reach_count + 1).alias("day_rank")
    )
