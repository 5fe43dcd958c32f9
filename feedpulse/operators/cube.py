"""Feed and messenger activity per user and day, and the daily cube by gender, OS and age.

Views, likes and sent messages are attributed to the profile on their own rows. A received message
carries only the sender's profile, so a user's received totals are attributed to one profile per
day: that of their latest sent message that day, falling back to their latest feed row as of the end
of the day, then to an unknown profile. Every cube dimension therefore sums to the same totals.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from feedpulse.execution import materialize, repartition_for_rows, union_by_name
from feedpulse.functions.metrics import to_additive_counts, sum_or_zero, sum_columns
from feedpulse.functions.segments import explode_dimensions, age_or_null
from feedpulse.functions.times import DAY, midnight_literal
from feedpulse.operators.audience import filter_known_users
from feedpulse.operators.calendars import USER_DAY_KEYS, get_profiles_as_of
from feedpulse.operators.profiles import PROFILE_COLUMNS, recency_struct
from feedpulse.periods import DateRange, date_filter

DIMENSIONS = ("gender", "os", "age")
CELL_KEYS = ("event_date", "dimension", "dimensions_value")
MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
CUBE_SCHEMA = (
    "event_date date, dimension string, dimensions_value string, "
    + ", ".join(f"{measure} bigint" for measure in MEASURES)
)
FACT_SCHEMA = (
    "event_date date, user_id bigint, gender int, age int, os string, receiver_id bigint, "
    "time timestamp, views bigint, likes bigint, messages bigint"
)

_PROFILE_DAY_KEYS = (*USER_DAY_KEYS, *PROFILE_COLUMNS)
_MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)


class Facts(NamedTuple):
    """The cube's input from both logs. Facts are additive, so they may be raw or from ``compact_facts``."""

    feed: DataFrame
    messages: DataFrame

    @classmethod
    def of_logs(cls, feed: DataFrame, messages: DataFrame) -> Facts:
        """Build one fact per log row, dropping rows without a user and messages without a receiver."""
        valid_feed = filter_known_users(
            to_additive_counts(feed).withColumn("age", age_or_null())
        )
        feed_facts = valid_feed.select(*_PROFILE_DAY_KEYS, "time", "views", "likes")
        return cls(feed_facts, _build_message_facts(messages))

    @classmethod
    def of_rows(cls, fact_rows: DataFrame) -> Facts:
        """Split a combined fact table into feed and message facts; the inverse of ``rows``."""
        is_message = col("receiver_id").isNotNull()
        return cls(fact_rows.filter(~is_message), fact_rows.filter(is_message))

    def rows(self) -> DataFrame:
        """Union feed and message facts into one table, where only messages have a ``receiver_id``."""
        return union_by_name(self.feed, self.messages)

    def on(self, dates: Collection[date]) -> Facts:
        """Filter the facts to the given dates."""
        return self._make(facts.filter(date_filter(dates)) for facts in self)

    def feed_days(self) -> DataFrame:
        """Aggregate feed facts to one row per date, user and profile, regardless of event volume."""
        return self.feed.groupBy(*_PROFILE_DAY_KEYS).agg(
            _max_time(), *sum_columns("views", "likes")
        )

    def message_ends(self) -> DataFrame:
        """Return each day's conversations twice: under the sender's profile and for the receiver."""
        return _explode_message_roles(self.messages, by=PROFILE_COLUMNS)

    def materialized(self) -> PreaggregatedFacts:
        """Pre-aggregate the feed and materialize both tables so downstream steps share one read."""
        return PreaggregatedFacts(
            materialize(self.feed_days()), materialize(self.messages)
        )

    def users(self) -> DataFrame:
        """Return the distinct users that appear as a reader, sender or receiver."""
        return (
            union_by_name(self.rows(), _select_receivers(self.messages))
            .select("user_id")
            .distinct()
        )

    def user_days(self) -> DataFrame:
        """Return the distinct (date, user) pairs of all readers, senders and receivers."""
        return union_by_name(
            self.rows().select(*USER_DAY_KEYS), _select_receivers(self.messages)
        ).distinct()

    def about(self, user_days: DataFrame) -> Facts:
        """Filter to facts whose reader, sender or receiver matches one of the given user-days."""
        sent, unmatched = (
            self.messages.join(user_days, USER_DAY_KEYS, how)
            for how in ("semi", "anti")
        )
        receivers = user_days.withColumnRenamed("user_id", "receiver_id")
        received = unmatched.join(receivers, ["event_date", "receiver_id"], "semi")
        return Facts(
            self.feed.join(user_days, USER_DAY_KEYS, "semi"),
            union_by_name(sent, received),
        )


class PreaggregatedFacts(Facts):
    """Facts whose feed is already aggregated by user and day, so re-aggregation is skipped."""

    def feed_days(self) -> DataFrame:
        return self.feed


class CompactedFacts(PreaggregatedFacts):
    """Facts with exactly one row per date, user, profile and receiver."""

    def message_ends(self) -> DataFrame:
        """Aggregate only the receiver side, where one sender may appear under several profiles."""
        received = super().message_ends().filter(col("role") == "receiver").drop("time")
        sender_cols = {
            "role": lit("sender"),
            "messages_sent": col("messages"),
            "users_sent": lit(1),
        }
        return union_by_name(self.messages.withColumns(sender_cols), received)


def compact_facts(fact_rows: DataFrame) -> DataFrame:
    """Aggregate facts to one row per date, user, profile and receiver."""
    grouped = fact_rows.groupBy(*_PROFILE_DAY_KEYS, "receiver_id")
    return grouped.agg(_max_time(), *sum_columns("views", "likes", "messages"))


def message_activity(messages: DataFrame) -> DataFrame:
    """Count messages and distinct counterparties in each direction, per user and day."""
    role_rows = _explode_message_roles(_build_message_facts(messages), by=())
    return role_rows.groupBy("event_date", "user_id").agg(
        *sum_columns(*_MESSAGE_MEASURES)
    )


def user_days(facts: Facts, max_rows: int | None = None) -> DataFrame:
    """Aggregate all six measures per date, user and profile.

    A single window sort per user resolves the profile for every day with received messages, which
    avoids joining receivers to all their earlier feed rows. ``max_rows`` is an upper bound on the
    rows to sort, used to repartition them into small tasks.
    """
    message_days = (
        facts.message_ends()
        .groupBy(*_PROFILE_DAY_KEYS, "role")
        .agg(_max_time(), *sum_columns(*_MESSAGE_MEASURES))
    )
    daily_activity = union_by_name(
        facts.feed_days().withColumn("role", lit("reader")), message_days
    )
    if max_rows is not None:
        daily_activity = repartition_for_rows(daily_activity, max_rows, "user_id")

    role = col("role")
    running_window = Window.partitionBy("user_id").orderBy("event_date")

    def latest_for_role(value: Column, role_name: str) -> Column:
        return F.max(when(role == role_name, value)).over(running_window)

    row_profile = recency_struct("time")
    event_date = col("event_date")
    profile = (
        when(role != "receiver", row_profile)
        .when(
            latest_for_role(event_date, "sender") == event_date,
            latest_for_role(row_profile, "sender"),
        )
        .otherwise(latest_for_role(row_profile, "reader"))
    )
    return (
        daily_activity.select(
            "event_date", "user_id", profile.alias("profile"), *MEASURES
        )
        .groupBy(
            "event_date", "user_id", *(f"profile.{name}" for name in PROFILE_COLUMNS)
        )
        .agg(*sum_columns(*MEASURES))
    )


def cube(activity: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Sum user-days by each dimension, so ``users_sent`` and ``users_received`` count user pairs."""
    by_profile = activity.groupBy("event_date", *PROFILE_COLUMNS).agg(
        *sum_columns(*measures)
    )
    cells = by_profile.select("event_date", explode_dimensions(DIMENSIONS), *measures)
    return cells.groupBy(*CELL_KEYS).agg(*sum_columns(*measures))


def build_cube_for_range(
    facts: Facts, date_range: DateRange, profiles: DataFrame
) -> DataFrame:
    """Build the cube for a date range, seeding receivers with their ``profiles`` from before it."""
    day_before = date_sub(lit(date_range.first), 1)
    messages = date_range.select(facts.messages)
    prior_profiles = (
        profiles.filter(col("profile_time") < midnight_literal(date_range.first))
        .join(
            _select_receivers(messages).select("user_id").distinct(), "user_id", "semi"
        )
        .withColumns({"event_date": day_before, "time": col("profile_time")})
    )
    range_facts = Facts(
        union_by_name(date_range.select(facts.feed), prior_profiles), messages
    )
    return cube(user_days(range_facts).filter(col("event_date") > day_before))


def build_sparse_user_days(facts: Facts, calendars: DataFrame) -> DataFrame:
    """Compute ``user_days`` for non-contiguous dates, looking up receiver profiles in the calendars.

    The facts are read several times, so they should be materialized.
    """
    profiled_days = facts.rows().select(*USER_DAY_KEYS, lit(True).alias("has_profile"))
    by_user_day = union_by_name(
        profiled_days, _select_receivers(facts.messages)
    ).groupBy(*USER_DAY_KEYS)
    receiver_only_days = by_user_day.agg(
        F.max("has_profile").alias("has_profile")
    ).filter("has_profile IS NULL")
    # Timestamp each as-of profile at midnight so it takes precedence over feed facts from earlier days.
    day_start = timestamp_seconds(unix_date("event_date").cast("long") * DAY)
    as_of_profiles = get_profiles_as_of(calendars, receiver_only_days).withColumn(
        "time", day_start
    )
    return user_days(facts._replace(feed=union_by_name(facts.feed, as_of_profiles)))


def compute_cell_deltas(facts: Facts, calendars: DataFrame, sign: int) -> DataFrame:
    """Compute the per-cell deltas that add these facts' user-days, or retract them if ``sign`` is -1.

    ``members`` counts a cell's user-days, which distinguishes an all-zero cell from a deleted one.
    """
    activity = build_sparse_user_days(facts, calendars)
    signed_measures = {name: sign * col(name) for name in MEASURES} | {
        "members": lit(sign)
    }
    return cube(activity.withColumns(signed_measures), list(signed_measures))


def merge_cell_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the deltas per cell, dropping cells where they cancel out."""
    count_cols = (*MEASURES, "members")
    return (
        deltas.groupBy(*CELL_KEYS)
        .agg(*sum_columns(*count_cols))
        .filter(greatest(*map(F.abs, count_cols)) > 0)
    )


def diff_cubes(new_cube: DataFrame, stored_cube: DataFrame) -> DataFrame:
    """Return the cells that differ between two cubes, with the new measures (null for deleted cells)."""
    previous = stored_cube.select(*CELL_KEYS, struct(*MEASURES).alias("previous"))
    joined = new_cube.join(previous, list(CELL_KEYS), "full")
    return joined.filter(~struct(*MEASURES).eqNullSafe(col("previous"))).drop(
        "previous"
    )


def _max_time() -> Column:
    return F.max("time").alias("time")


def _select_receivers(message_facts: DataFrame) -> DataFrame:
    return message_facts.select("event_date", col("receiver_id").alias("user_id"))


def _build_message_facts(messages: DataFrame) -> DataFrame:
    valid_messages = filter_known_users(to_additive_counts(messages)).filter(
        col("receiver_id").isNotNull()
    )
    return valid_messages.withColumn("age", age_or_null()).select(
        *_PROFILE_DAY_KEYS, "time", "receiver_id", "messages"
    )


def _explode_message_roles(message_facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode messages into sender and receiver rows, aggregated per date, user, role and counterparty.

    Grouping by counterparty spreads hot keys, such as a help desk account, across all tasks. The
    ``by`` columns describe the sender, so they are null on receiver rows.
    """
    is_sender = col("role") == "sender"
    role_rows = message_facts.withColumn(
        "role", explode(array(lit("sender"), lit("receiver")))
    )
    conversations = role_rows.groupBy(
        "event_date",
        "role",
        when(is_sender, col("user_id")).otherwise(col("receiver_id")).alias("user_id"),
        when(is_sender, col("receiver_id"))
        .otherwise(col("user_id"))
        .alias("counterparty"),
        *(when(is_sender, col(name)).alias(name) for name in by),
    ).agg(_max_time(), sum_or_zero("messages").alias("messages"))
    return conversations.withColumns(
        {
            "messages_sent": when(is_sender, col("messages")),
            "users_sent": when(is_sender, 1),
            "messages_received": when(~is_sender, col("messages")),
            "users_received": when(~is_sender, 1),
        }
    )
