"""Jobs that build and load the daily cube of feed and messenger activity by gender, OS and age."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse.execution import materialize, resolve_output_dir
from feedpulse.functions.times import as_utc, midnight_literal
from feedpulse.operators import cube
from feedpulse.periods import DateRange, LoadWindow, yesterday
from feedpulse.plans import defaults
from feedpulse.sinks.cube import cube_table, catalog_cube_table, repair_cube
from feedpulse.sinks.sums import LogAggregates
from feedpulse.sinks.users import (
    latest_profile_strategy,
    profile_history_table,
    profile_table,
)
from feedpulse.sources.tables import LogSource, locate_logs, read_logs, read_messages

__all__ = [
    "message_activity",
    "user_day_activity",
    "daily_cube_load",
    "daily_cube_load_retried",
    "daily_cube_backfill",
    "daily_cube_append",
    "daily_cube_repair",
    "daily_cube_late_repair",
    "daily_cube_publish",
    "cube_sql_report",
]

WEEKLY_SEGMENT_REPORT = """
SELECT date_sub(event_date, weekday(event_date)) AS week_start, dimension, dimensions_value,
       int(count(*)) AS days,
       sum(views) AS views,
       sum(likes) AS likes,
       sum(messages_received) AS messages_received,
       sum(messages_sent) AS messages_sent,
       sum(users_received) AS users_received,
       sum(users_sent) AS users_sent,
       try_divide(sum(likes), sum(views)) AS ctr
FROM IDENTIFIER(:cube)
WHERE event_date < :run_date
GROUP BY week_start, dimension, dimensions_value
"""


def message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's daily messages and distinct counterparties, sent and received."""
    return cube.message_activity(read_messages(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube's base table, with all six measures per date, user and profile."""
    return cube.user_days(cube.Facts.of_logs(*read_logs(spark, data_dir)))


def daily_cube_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    profiles_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load yesterday's partition into the cube table and return the stored partition.

    The partition is overwritten if it exists. Other partitions are not modified.

    Receiver profiles come from ``profile_history``, which the job maintains alongside the cube. The
    first run builds it from the full feed, and later runs read only unprocessed files. If
    ``profiles_dir`` is set, the ``user_profile_upsert`` table in that directory is used instead,
    unless it already contains a profile from after the day being loaded.
    """
    days = DateRange.ending(yesterday(run_date))
    folder = resolve_output_dir(spark, output_dir)
    logs = locate_logs(spark, data_dir)
    table = cube_table(spark, folder)
    table.replace_partitions(
        _build_cube_for_days(logs, days, folder, profiles_dir=profiles_dir)
    )
    return table.read_partitions([days.first])


def daily_cube_load_retried(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly load twice to demonstrate that retries are idempotent."""
    folder = resolve_output_dir(spark, output_dir)
    daily_cube_load(spark, data_dir, run_date=run_date, output_dir=folder)
    return daily_cube_load(spark, data_dir, run_date=run_date, output_dir=folder)


def daily_cube_backfill(
    spark: SparkSession,
    data_dir: str,
    sums: LogAggregates | None = None,
    *,
    days: DateRange | None = None,
    known_at: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the cube for ``days``, or for all history, in one pass; return the stored table.

    Each partition matches what its nightly load would produce. If ``known_at`` is set, rows loaded
    at or after that time are excluded. A full backfill reuses the pre-aggregated logs in ``sums``,
    if provided.
    """
    logs = locate_logs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    if days is None and sums:
        facts = _load_facts(
            sums.split_by(LoadWindow(since=known_at)), LoadWindow(until=known_at)
        )
        cube_df = cube.cube(cube.user_days(cube.CompactedFacts(*facts)))
    elif days is None:
        cube_df = cube.cube(
            cube.user_days(_load_facts(logs, LoadWindow(until=known_at)))
        )
    else:
        cube_df = _build_cube_for_days(logs, days, folder, known_at)
    table = cube_table(spark, folder)
    table.replace_partitions(cube_df)
    return table.read()


def daily_cube_append(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = defaults.NIGHTLY_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a point-in-time cube of the previous day for each run time.

    Returns the append-only ``daily_cube_as_reported`` table, whose dates are never rewritten.
    Each run starts from the ``profile_history`` version that has no rows loaded after its run time.
    """
    logs = locate_logs(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    table = cube_table(spark, folder, "daily_cube_as_reported")
    for run_time in run_times:
        days = DateRange.ending(yesterday(as_utc(run_time).date()))
        table.append_new(
            _build_cube_for_days(logs, days, folder, run_time), key=["event_date"]
        )
    return table.read()


def daily_cube_repair(
    spark: SparkSession,
    data_dir: str,
    sums: LogAggregates | None = None,
    *,
    since: datetime,
    output_dir: str,
) -> DataFrame:
    """Merge rows loaded at or after ``since`` into the stored cube and return the changed cells.

    The resulting table matches a full rebuild. Unchanged partitions are not rewritten. The first
    repair builds ``user_calendars`` from all history. Later repairs read only the dates affected by
    the new rows, and also pick up every file that has landed since the previous repair, regardless
    of its load times. If ``sums`` is provided, the logs are read as of when they were aggregated.
    """
    logs = sums.source if sums else locate_logs(spark, data_dir)
    return repair_cube(spark, output_dir, logs, LoadWindow(since=since), sums)


def daily_cube_late_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.DELIVERY_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the cube as of ``cutoff``, then repair it to show the impact of late-arriving rows.

    Returns the final values of the inserted or updated cells for dates before the cutoff.
    """
    folder = resolve_output_dir(spark, output_dir)
    sums = LogAggregates.of(locate_logs(spark, data_dir), LoadWindow(since=cutoff))
    daily_cube_backfill(spark, data_dir, sums, known_at=cutoff, output_dir=folder)
    changes_df = daily_cube_repair(
        spark, data_dir, sums, since=cutoff, output_dir=folder
    )
    return changes_df.filter(col("event_date") < as_utc(cutoff).date())


def daily_cube_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    run_date: date = defaults.RUN_DATE,
    output_dir: str,
) -> DataFrame:
    """Load yesterday's partition into the catalog table ``table`` and return the stored partition.

    Equivalent to ``daily_cube_load`` for a table name such as ``marts.daily_cube``. The table and
    its database are created if missing, and the partition is queryable as soon as the job ends.
    """
    day = yesterday(run_date)
    catalog_table = catalog_cube_table(spark, output_dir, table)
    cube_df = _build_cube_for_days(
        locate_logs(spark, data_dir), DateRange.ending(day), output_dir
    )
    catalog_table.replace_day(day, cube_df)
    return catalog_table.read().filter(col("event_date") == day)


def cube_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the cube as a catalog table and query it with SQL for a weekly segment report.

    Missing dates before yesterday are appended in one pass. Yesterday is then written twice to
    simulate a nightly run and its retry. If ``table`` is omitted, the name is derived from a hash
    of the output directory. The report aggregates by segment and week (starting on Monday), and
    includes partial weeks.
    """
    folder = resolve_output_dir(spark, output_dir)
    day = yesterday(run_date)
    table_name = (
        table or f"feedpulse.daily_cube_{sha256(folder.encode()).hexdigest()[:12]}"
    )
    catalog_table = catalog_cube_table(spark, folder, table_name)
    complete_day_logs = (
        log.filter(col("time") < midnight_literal(run_date))
        for log in read_logs(spark, data_dir)
    )
    cube_df = materialize(
        cube.cube(cube.user_days(cube.Facts.of_logs(*complete_day_logs)))
    )
    catalog_table.append_new_days(cube_df.filter(col("event_date") < day))
    for _ in ("nightly run", "retry"):
        catalog_table.replace_day(day, cube_df.filter(col("event_date") == day))
    return spark.sql(WEEKLY_SEGMENT_REPORT, {"cube": table_name, "run_date": run_date})


def _load_facts(logs: LogSource, load_window: LoadWindow) -> cube.Facts:
    return cube.Facts.of_logs(*map(load_window.select, logs.rows))


def _build_cube_for_days(
    logs: LogSource,
    days: DateRange,
    folder: str,
    known_at: datetime | None = None,
    profiles_dir: str | None = None,
) -> DataFrame:
    spark = logs.rows[0].sparkSession
    previous_day = yesterday(days.first)
    strategy = latest_profile_strategy(previous_day)
    shared_profiles = profiles_dir and profile_table(spark, profiles_dir)
    is_future_profile = col("profile_time") >= midnight_literal(
        days.first, days_later=1
    )
    if (
        shared_profiles
        and shared_profiles.read(must_exist=True).filter(is_future_profile).isEmpty()
    ):
        history_df = shared_profiles.current(strategy, logs.feed())
    else:
        history_df = profile_history_table(spark, folder).catch_up(
            strategy, logs.feed(), known_at, previous_day
        )
    return cube.build_cube_for_range(
        _load_facts(logs, LoadWindow(until=known_at)), days, history_df
    )
