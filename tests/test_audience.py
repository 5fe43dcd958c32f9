"""Tests for incremental user table upserts, audience estimates and cohort retention."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit

from feedpulse.operators import audience as operators
from feedpulse.periods import DateRange, LoadWindow
from feedpulse.plans import audience, audience_sql
from tests.builders import to_datetime, write_tables, feed_row
from tests.compare import assert_matches_sql, assert_tables_equal


@pytest.mark.parametrize(
    "job, statement",
    [
        (audience.first_seen_upsert, audience_sql.FIRST_SEEN),
        (audience.user_profile_upsert, audience_sql.LATEST_PROFILES),
    ],
    ids=["first_seen", "profiles"],
)
def test_upsert_handles_out_of_order_overlapping_and_repeated_batches(
    spark, odd_dir, outputs, job, statement
):
    later = LoadWindow(since=to_datetime("2023-08-01"))
    earlier = LoadWindow(until=to_datetime("2023-08-15"))
    for load_window in (later, earlier, later):
        result_df = job(
            spark, odd_dir, deliveries=[load_window], output_dir=str(outputs)
        )
    assert_matches_sql(result_df, statement, odd_dir)


def test_low_cardinality_sketches_are_exact_and_merge_across_runs(
    spark, odd_dir, outputs
):
    for days in ("1900-01-01..2023-08-03", "2023-08-01..2100-01-01"):
        estimates = audience.approx_active_users(
            spark, odd_dir, days=DateRange.parse(days), output_dir=str(outputs)
        )
    assert_matches_sql(estimates, audience_sql.EXACT_DAILY_AND_WEEKLY_USERS, odd_dir)
    week = DateRange.parse("2023-07-30..2023-08-05")
    weekly_users = (
        audience.approx_users_in_range(spark, str(outputs), days=week).first().users
    )
    assert weekly_users == estimates.filter(col("event_date") == week.last).first().wau


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(spark):
    day_offset = (col("id") % 3).cast("int")
    events = spark.range(600_000).select(
        date_add(lit(date(2023, 9, 1)), day_offset).alias("event_date"),
        (floor(col("id") / 3) + 100_000 * day_offset).alias("user_id"),
    )
    sketches = operators.build_daily_sketches(events)
    estimates = operators.estimate_daily_and_weekly_users(sketches)
    rows = sorted(estimates.collect())
    assert [row.dau for row in rows] == pytest.approx([200_000] * 3, rel=0.03)
    assert [row.wau for row in rows] == pytest.approx(
        [200_000, 300_000, 400_000], rel=0.03
    )
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 132_000

    two_day_estimate = operators.estimate_distinct_users(
        sketches, DateRange.parse("2023-09-02..2023-09-03")
    )
    assert two_day_estimate.first().users == pytest.approx(300_000, rel=0.03)
    sketches_with_duplicates = operators.build_daily_sketches(
        events.union(events).repartition(5)
    )
    assert_tables_equal(
        operators.estimate_daily_and_weekly_users(sketches_with_duplicates), estimates
    )


def test_cohort_retention_covers_every_day_with_product_activity(spark, inputs):
    first_seen_ts = "2023-09-01 10:00"
    feed = [
        feed_row(1, first_seen_ts, source=source) for source in (None, "ads", "organic")
    ]
    feed += [
        feed_row(2, first_seen_ts, source="organic"),
        feed_row(2, "2023-09-04", source="ads"),
    ]
    feed += [feed_row(None, "2023-09-02"), feed_row(3, "2023-09-04", source=None)]
    data_dir = write_tables(
        inputs, feed_actions=[*feed, *feed, feed_row(1, "2023-09-07")]
    )
    rows = (
        audience.cohort_retention(spark, data_dir)
        .orderBy("start_date", "event_date")
        .collect()
    )
    assert [(row.source, *row[4:]) for row in rows] == [
        ("organic", 0, 2, 2, 1.0),
        ("organic", 1, 2, 0, 0.0),
        ("organic", 3, 2, 1, 0.5),
        (None, 0, 1, 1, 1.0),
    ]
