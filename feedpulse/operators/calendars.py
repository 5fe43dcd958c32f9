"""Per-user bitmap calendars of end-of-day feed profiles and days with received messages.

Each row covers one user, profile and period of ``PERIOD_DAYS`` days, with a bit per day in ``ended``.
Days with received messages are stored as bits of ``received``, on rows with a null profile. This
supports point-in-time lookups from one or two rows per user and period, without scanning the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bit_xor,
    call_function,
    col,
    date_from_unix_date,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from feedpulse.execution import union_by_name
from feedpulse.operators.profiles import PROFILE_COLUMNS, recency_struct

PERIOD_DAYS = 62
USER_DAY_KEYS = ["event_date", "user_id"]
CALENDAR_SCHEMA = "user_id bigint, period int, gender int, age int, os string, ended bigint, received bigint"


def compute_updates(
    calendars: DataFrame, feed_facts: DataFrame, message_facts: DataFrame
) -> DataFrame:
    """Return the delta rows that apply these facts to the calendars when combined via ``merged``.

    The feed facts must be complete for each user-day they cover. They should also be pre-aggregated
    to a few rows per user-day, because a single task sorts all of a user's rows. The update is
    idempotent: facts that were already applied have no effect.
    """
    by_day = feed_facts.repartition("user_id").groupBy("user_id", "event_date")
    daily_profiles = by_day.agg(F.max(recency_struct("time")).alias("last"))
    profile_cols = (f"last.{name}" for name in PROFILE_COLUMNS)
    new_bits = daily_profiles.groupBy("user_id", _period_index(), *profile_cols).agg(
        bit_or(_day_bitmask()).alias("ended")
    )
    # The join implies this filter. Applying it to both branches lets them share one scan.
    new_bits = new_bits.filter(col("user_id").isNotNull() & col("period").isNotNull())
    updated_days = new_bits.groupBy("user_id", "period").agg(
        bit_or("ended").alias("days")
    )
    stale_bits = calendars.join(updated_days, ["user_id", "period"]).select(
        "user_id",
        "period",
        *PROFILE_COLUMNS,
        col("ended").bitwiseAND(col("days")).alias("ended"),
    )
    receiver = col("receiver_id").alias("user_id")
    received_bits = message_facts.select(
        receiver, _period_index(), _day_bitmask().alias("received")
    )
    return merged(union_by_name(new_bits, stale_bits, received_bits))


def merged(rows: DataFrame) -> DataFrame:
    """Merge calendar and delta rows. ``ended`` is XORed, so a bit that appears twice is cleared."""
    bitmap_aggs = (
        bit_xor("ended").alias("ended"),
        bit_or("received").alias("received"),
    )
    combined = rows.groupBy("user_id", "period", *PROFILE_COLUMNS).agg(*bitmap_aggs)
    return combined.filter((col("ended") != 0) | (col("received") != 0))


def get_profiles_as_of(calendars: DataFrame, user_days: DataFrame) -> DataFrame:
    """Return the latest feed profile as of the end of each user-day, with its source ``feed_date``."""
    lookups = user_days.select(
        *USER_DAY_KEYS, _period_index().alias("own_period"), _day_bitmask().alias("bit")
    )
    period, ended = col("period"), col("ended")
    bits_to_date = when(period < col("own_period"), ended).when(
        period == col("own_period"), ended.bitwiseAND(2 * col("bit") - 1)
    )
    # A user's profiles have disjoint bitmaps, so the largest bitmap contains the latest day.
    latest = (
        lookups.join(calendars, "user_id")
        .filter(bits_to_date > 0)
        .groupBy(*USER_DAY_KEYS)
        .agg(
            F.max(struct(period, bits_to_date.alias("days"), *PROFILE_COLUMNS)).alias(
                "latest"
            )
        )
    )
    epoch_day = col("latest.period") * PERIOD_DAYS + length(F.bin("latest.days")) - 1
    profile_cols = (f"latest.{name}" for name in PROFILE_COLUMNS)
    return latest.select(
        *USER_DAY_KEYS, *profile_cols, date_from_unix_date(epoch_day).alias("feed_date")
    )


def find_affected_receiver_days(
    calendars: DataFrame, feed_facts: DataFrame
) -> DataFrame:
    """Find later user-days with received messages whose as-of profile comes from a day in ``feed_facts``."""
    feed_days = feed_facts.select(
        "user_id", col("event_date").alias("feed_date")
    ).distinct()
    start_days = feed_days.groupBy("user_id").agg(
        unix_date(F.min("feed_date")).alias("start")
    )
    period_start = col("period") * PERIOD_DAYS

    def is_received_after_start(offset: Column) -> Column:
        return (bit_get("received", offset) == 1) & (
            period_start + offset > col("start")
        )

    offsets = F.filter(sequence(lit(0), lit(PERIOD_DAYS - 1)), is_received_after_start)
    receiver_days = (
        calendars.join(start_days, "user_id")
        .filter((col("received") != 0) & (period_start + PERIOD_DAYS > col("start")))
        .withColumn("offset", explode(offsets))
        .select(
            "user_id",
            date_from_unix_date(period_start + col("offset")).alias("event_date"),
        )
    )
    affected = get_profiles_as_of(calendars, receiver_days).join(
        feed_days, ["user_id", "feed_date"], "left_semi"
    )
    return affected.select(*USER_DAY_KEYS)


def _period_index() -> Column:
    return floor(unix_date("event_date") / PERIOD_DAYS).cast("int").alias("period")


def _day_bitmask() -> Column:
    offset = pmod(unix_date("event_date"), lit(PERIOD_DAYS))
    return call_function("shiftleft", lit(1).cast("long"), offset)
