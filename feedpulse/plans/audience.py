"""Audience jobs: active users, new users, profiles and their incrementally updated tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_diff, lit

from feedpulse.execution import resolve_output_dir
from feedpulse.functions.times import DAYS_PER_WEEK, midnight_literal
from feedpulse.operators import audience, cohorts, profiles
from feedpulse.periods import DateRange, LoadWindow
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_events
from feedpulse.sinks import users
from feedpulse.sinks.users import first_seen_table, profile_table, sketch_table
from feedpulse.sources.schemas import FEED_ACTIONS
from feedpulse.sources.tables import locate_logs, read_feed

__all__ = [
    "user_day_presence",
    "dau_by_product",
    "dau_by_source",
    "new_users_daily",
    "cohort_retention",
    "weekly_audience_flow",
    "approx_active_users",
    "approx_users_in_range",
    "first_seen_upsert",
    "user_profile_variants",
    "user_profile_upsert",
]


def user_day_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active users per day and acquisition channel, with an activity flag for each product."""
    return audience.compute_daily_presence(
        audience.filter_known_users(read_events(spark, data_dir)), by=["source"]
    )


def dau_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active users for the feed, the messenger, either and both."""
    return audience.count_active_users_by_product(read_events(spark, data_dir))


def dau_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact app-wide daily active users per acquisition channel."""
    events = audience.filter_known_users(read_events(spark, data_dir))
    return audience.count_active_users(events, by=["source"])


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new users and cumulative users per product."""
    first_seen = audience.first_seen(read_events(spark, data_dir))
    return audience.with_total_users(audience.new_users(first_seen))


def cohort_retention(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Compute daily retention for each day's cohort of new users, by product and channel."""
    events = read_events(spark, data_dir)
    return cohorts.compute_retention(
        events.filter(events.time < midnight_literal(run_date))
    )


def weekly_audience_flow(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Count new, retained, returned and churned users per product and week.

    The week containing ``run_date`` includes all its rows so far, with ``is_complete`` false.
    """
    days_since_week_start = date_diff(lit(run_date), "week_start")
    weekly_counts = audience.compute_weekly_growth_accounting(
        read_events(spark, data_dir)
    ).filter(days_since_week_start >= 0)
    return weekly_counts.withColumn(
        "is_complete", days_since_week_start >= DAYS_PER_WEEK
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate daily and rolling seven-day active users for dashboards from stored daily sketches.

    Rebuilds the sketches for ``days``, or for the full history if omitted. The estimates read only
    the stored sketches and are usually within 2% of the exact counts.
    """
    events = read_events(spark, data_dir)
    table = sketch_table(spark, resolve_output_dir(spark, output_dir))
    table.replace_partitions(
        audience.build_daily_sketches(days.select(events) if days else events)
    )
    return audience.estimate_daily_and_weekly_users(table.read())


def approx_users_in_range(
    spark: SparkSession, data_dir: str, *, days: DateRange
) -> DataFrame:
    """Estimate the distinct users in a date range without reading the logs.

    Here ``data_dir`` is the directory where ``approx_active_users`` stores its sketches.
    """
    return audience.estimate_distinct_users(
        sketch_table(spark, data_dir).read(must_exist=True), days
    )


def first_seen_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Sequence[LoadWindow] = defaults.DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert each user's first active date per product from the given load windows.

    New users are inserted, and a late row can only move a date earlier. Skipped load windows are
    backfilled. Returns the stored table.
    """
    logs = locate_logs(spark, data_dir)
    table = first_seen_table(spark, resolve_output_dir(spark, output_dir))
    for load_window in deliveries:
        table.upsert(users.FIRST_SEEN_STRATEGY, logs, load_window)
    return table.read()


def user_profile_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed user's distinct profiles, to find users that a naive join would duplicate."""
    return profiles.get_profile_variants(read_feed(spark, data_dir))


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: Sequence[LoadWindow] = defaults.DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally upsert each user's latest feed profile from the given load windows.

    Profiles are ordered by event time, so a late row never overwrites a newer profile. Skipped load
    windows are backfilled. Returns the stored table.
    """
    feed_logs = locate_logs(spark, data_dir, [FEED_ACTIONS])
    table = profile_table(spark, resolve_output_dir(spark, output_dir))
    for load_window in deliveries:
        table.upsert(users.latest_profile_strategy(), feed_logs, load_window)
    return table.read()
