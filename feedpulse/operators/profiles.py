"""User profiles (gender, age and OS), which can differ across a user's rows even within a second."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct

from feedpulse.functions.segments import age_or_null
from feedpulse.functions.times import date_literal, utc_date
from feedpulse.operators.audience import filter_known_users

PROFILE_COLUMNS = ("gender", "age", "os")
PROFILE_SCHEMA = (
    "user_id bigint, gender int, age int, os string, profile_time timestamp"
)


def recency_struct(time_col: str) -> Column:
    """Build a struct of timestamp and profile attributes whose maximum is the latest profile.

    The attributes all come from the same row and break timestamp ties, so the result does not
    depend on row order.
    """
    return struct(time_col, *PROFILE_COLUMNS)


def get_profile_variants(feed: DataFrame) -> DataFrame:
    """Return each user's distinct profiles, with their time ranges and the user's variant count."""
    return _aggregate_profile_time_ranges(feed).withColumn(
        "variants", count("*").over(Window.partitionBy("user_id"))
    )


def get_latest_profile_candidates(
    feed: DataFrame, through: date | None = None
) -> DataFrame:
    """Pre-aggregate feed rows into candidate profiles without changing the result of ``latest``.

    Taking the maximum of a struct requires a sort, so rows are first reduced by maximum timestamp.
    """
    profile_rows = filter_known_users(feed).withColumns(
        {"age": age_or_null(), "profile_time": col("time")}
    )
    variants = profile_rows.groupBy(
        "user_id", _day_group_key(through), *PROFILE_COLUMNS
    )
    return variants.agg(F.max("profile_time").alias("profile_time")).drop("day")


def latest(profiles: DataFrame, through: date | None = None) -> DataFrame:
    """Return each user's latest profile by ``profile_time``.

    With ``through``, return the latest profile as of the end of that day, plus one row for each
    later day. Duplicates and row order don't affect the result, so input batches may overlap.
    """
    by_day = profiles.groupBy("user_id", _day_group_key(through))
    latest_profiles = by_day.agg(F.max(recency_struct("profile_time")).alias("last"))
    return latest_profiles.select(
        "user_id", *(f"last.{name}" for name in (*PROFILE_COLUMNS, "profile_time"))
    )


def _day_group_key(through: date | None) -> Column:
    day = (
        greatest(utc_date("profile_time"), date_literal(through))
        if through
        else lit(None)
    )
    return day.alias("day")


def _aggregate_profile_time_ranges(feed: DataFrame) -> DataFrame:
    return (
        filter_known_users(feed)
        .withColumn("age", age_or_null())
        .groupBy("user_id", *PROFILE_COLUMNS)
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )
