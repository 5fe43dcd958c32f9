"""Daily KPIs, week-over-week changes and report formatting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_add,
    element_at,
    explode,
    format_string,
    grouping,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from feedpulse.execution import materialize, union_by_name
from feedpulse.functions.metrics import (
    action_counts,
    to_additive_counts,
    ctr,
    pct_change,
    sum_columns,
    trend_label,
)
from feedpulse.functions.segments import CHANNELS
from feedpulse.functions.text import format_fixed_point, format_percent
from feedpulse.functions.times import DAYS_PER_WEEK
from feedpulse.operators.audience import (
    count_active_users,
    new_users,
    product_flags,
    count_users_where,
)
from feedpulse.operators.series import fill_days, coalesce_metric_default, to_long
from feedpulse.periods import DateRange

# App report KPIs and their labels, in display order.
APP_KPIS = {
    "dau_all": "DAU, whole app",
    "dau_feed": "DAU, feed",
    "dau_message": "DAU, messenger",
    "dau_ads": "DAU from ads",
    "dau_organic": "DAU, organic",
    "actions_feed": "Feed actions",
    "actions_message": "Messages sent",
    "new_users_feed": "New feed users",
    "new_users_message": "New messenger users",
    "ctr": "Feed CTR",
}
APP_CHARTS = tuple(name for name in APP_KPIS if name.startswith(("dau_", "actions_")))
FEED_CHARTS = ("dau", "ctr", "likes", "views")

_VOLUME_METRICS = ("actions_feed", "actions_message", "likes", "views")

KPI_SCHEMA = "event_date date, metric string, value double"
ACTIVITY_SCHEMA = "event_date date, ctr double, " + ", ".join(
    f"{kpi} bigint" for kpi in APP_CHARTS
)


def compute_daily_feed_audience(feed: DataFrame) -> DataFrame:
    """Compute the four ``FEED_CHARTS`` metrics for each date with feed rows."""
    dau = count_distinct("user_id").alias("dau")
    counts = sum_columns("likes", "views")
    daily_ctr = try_divide(*counts).alias("ctr")
    return to_additive_counts(feed).groupBy("event_date").agg(dau, daily_ctr, *counts)


def compute_daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """Compute users, posts, actions, likes, views and CTR for each date with feed rows.

    Grouping sets pre-aggregate per user and per post; volumes are summed from the per-user rows.
    """
    keys = ["event_date", "user_id", "post_id"]
    pre_aggregated = feed.groupingSets([keys[:2], keys[::2]], *keys).agg(
        (grouping("post_id") == 1).alias("per_user"),
        count("action").alias("actions"),
        *action_counts(),
    )

    def sum_volume(name: str, condition: Column = col("per_user")) -> Column:
        return F.sum(when(condition, col(name))).alias(name)

    is_known_user = col("user_id").isNotNull()
    return pre_aggregated.groupBy("event_date").agg(
        count("user_id").alias("dau"),
        count("post_id").alias("posts"),
        *map(sum_volume, ("actions", "likes", "views")),
        try_divide(sum_volume("likes"), sum_volume("views")).alias("ctr"),
        try_divide(
            sum_volume("likes", is_known_user), sum_volume("views", is_known_user)
        ).alias("known_user_ctr"),
    )


def compute_daily_app_activity(events: DataFrame) -> DataFrame:
    """Compute DAU by product and channel, volumes and CTR per date, in one pass over the logs."""
    event_counts = to_additive_counts(events)
    source = col("source")
    user_days = event_counts.groupBy("event_date", "user_id").agg(
        *product_flags(),
        *(bool_or(source == channel).alias(channel) for channel in CHANNELS),
        F.sum("actions").alias("actions_feed"),
        F.sum("messages").alias("actions_message"),
        *sum_columns("likes", "views"),
    )
    daily = user_days.groupBy("event_date").agg(
        count("user_id").alias("dau_all"),
        count_users_where(col("in_feed")).alias("dau_feed"),
        count_users_where(col("in_messages")).alias("dau_message"),
        *(
            count_users_where(col(channel)).alias(f"dau_{channel}")
            for channel in CHANNELS
        ),
        *sum_columns(*_VOLUME_METRICS),
    )
    return daily.withColumn("ctr", ctr())


def compute_app_kpis(activity: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Return the ten app KPIs in long format for the dates in ``activity``.

    ``first_seen`` must cover the full history: a date range alone cannot identify new users.
    """
    product = col("product")
    new_user_count = col("new_users")
    daily_new_users = (
        new_users(first_seen)
        .groupBy(col("start_date").alias("event_date"))
        .agg(
            F.sum(when(product == "feed", new_user_count)).alias("new_users_feed"),
            F.sum(when(product == "message", new_user_count)).alias(
                "new_users_message"
            ),
        )
    )
    kpis = to_long(
        activity.join(daily_new_users, "event_date", "left"),
        ["event_date"],
        list(APP_KPIS),
    )
    return kpis.withColumn("value", coalesce_metric_default("value"))


def compare_with_previous_run(
    current_kpis: DataFrame, previous_kpis: DataFrame, first_new_date: date
) -> DataFrame:
    """Compare each KPI with its value from a previous run that ended before ``first_new_date``."""
    is_new = col("event_date") >= first_new_date
    old_value = when(~is_new, coalesce_metric_default("old_value"))
    status = when(is_new, "new").when(old_value.eqNullSafe(col("value")), "unchanged")
    previous = previous_kpis.withColumnRenamed("value", "old_value")
    return current_kpis.join(previous, ["event_date", "metric"], "left").select(
        col("event_date").alias("date"),
        "metric",
        "value",
        old_value.alias("old_value"),
        status.otherwise("restated").alias("status"),
    )


def fill_missing_days(daily: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one row per date in ``date_range``; missing dates get zero counts and null ratios."""
    calendar = daily.sparkSession.range(1).select(
        explode(date_range.dates()).alias("event_date")
    )
    count_columns = [name for name, data_type in daily.dtypes if data_type == "bigint"]
    return calendar.join(daily, "event_date", "left").fillna(0, subset=count_columns)


def with_week_over_week(
    daily: DataFrame,
    by: Sequence[str],
    fill_missing: Callable[[str], Column],
    lag_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Pair each daily ``value`` with the one ``lag_days`` earlier, and add the change.

    Rows are matched by date, so a gap never shifts the comparison. A series with only the earlier
    value still gets a row, provided the date occurs in ``daily``. ``fill_missing`` takes the name
    of either value column and returns that column with missing values filled in.
    """
    daily = materialize(daily)
    lagged = daily.select(
        date_add("event_date", lag_days).alias("event_date"),
        *by,
        col("value").alias("previous"),
    )
    pairs = (
        union_by_name(daily, lagged)
        .groupBy("event_date", *by)
        .agg(F.max("value").alias("value"), F.max("previous").alias("previous"))
        .join(daily.select("event_date").distinct(), "event_date", "left_semi")
        .withColumns({name: fill_missing(name) for name in ("value", "previous")})
    )
    change = pct_change(col("value"), col("previous"))
    return pairs.withColumns({"pct_change": change, "trend": trend_label(change)})


def build_chart_series(events: DataFrame, date_range: DateRange) -> DataFrame:
    """Build both daily reports' chart series over ``date_range``, with DAU per observed channel."""
    events = date_range.select(events)
    metrics = ("dau_feed", "dau_message", "dau_all", "ctr", *_VOLUME_METRICS)
    overall = to_long(
        fill_missing_days(compute_daily_app_activity(events), date_range),
        ["event_date"],
        metrics,
    )
    by_source = count_active_users(
        events.filter(col("source").isNotNull()), by=["source"]
    ).select(
        "event_date",
        concat(lit("dau_source="), "source").alias("metric"),
        col("dau").cast("double").alias("value"),
    )
    chart_series = union_by_name(overall, fill_days(by_source, ["metric"], date_range))
    return chart_series.withColumn("value", coalesce_metric_default("value"))


def format_feed_report() -> Column:
    """Format a row of daily feed KPIs as the feed report text."""
    return format_string(
        "Feed report for %s\nDAU: %d\nCTR: %s\nLikes: %d\nViews: %d",
        col("event_date").cast("string"),
        "dau",
        format_fixed_point(col("ctr"), 3),
        "likes",
        "views",
    )


def format_app_reports(changes: DataFrame) -> DataFrame:
    """Format one report ``text`` per date, listing every KPI with its week-over-week change."""
    metric, value = col("metric"), col("value")
    position = array_position(lit(list(APP_KPIS)), metric).cast("int")
    line = format_string(
        "%s: %s (%s on the week before)",
        element_at(lit(list(APP_KPIS.values())), position),
        when(metric == "ctr", format_fixed_point(value, 4)).otherwise(
            format_fixed_point(value, 0)
        ),
        format_percent(col("pct_change"), signed=True),
    )
    lines = sort_array(collect_list(struct(position, line.alias("line")))).getField(
        "line"
    )
    title = concat(lit("App report for "), col("event_date").cast("string"))
    return changes.groupBy("event_date").agg(
        concat_ws("\n", title, lines).alias("text")
    )
