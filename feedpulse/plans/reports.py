"""Jobs for daily reports, KPI history and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from feedpulse.execution import resolve_output_dir
from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.functions.times import DAYS_PER_WEEK
from feedpulse.operators import audience, kpis, series
from feedpulse.periods import DateRange, yesterday
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_events
from feedpulse.sinks.reports import publish_app_report, publish_feed_report
from feedpulse.sinks.users import FIRST_SEEN_STRATEGY, first_seen_table
from feedpulse.sources.schemas import COLUMNS, LOGS
from feedpulse.sources.statements import run_statement, find_referenced_tables
from feedpulse.sources.tables import locate_logs, read_feed, read_table, with_event_date

__all__ = [
    "feed_report",
    "app_report",
    "report_chart_series",
    "daily_feed_metrics",
    "kpi_week_over_week",
    "segment_week_over_week",
    "adhoc_sql_report",
]

USER_CTR_BY_CHANNEL_AND_OS = """
SELECT source, os,
       count(*) AS users,
       sum(likes) AS likes,
       sum(views) AS views,
       try_divide(sum(likes), sum(views)) AS pooled_ctr,
       avg(try_divide(likes, views)) AS mean_user_ctr
FROM (
    SELECT source, os, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM {db}.feed_actions
    WHERE user_id IS NOT NULL AND event_date < :run_date AND time < :run_start
    GROUP BY source, os, user_id
)
GROUP BY source, os
"""


def feed_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's feed DAU, CTR, likes and views.

    Posts the message to the outbox, once per report date, and stores the last seven days of the
    four metrics in ``feed_report_charts``. Reads only those seven days.
    """
    output_path = resolve_output_dir(spark, output_dir)
    report = publish_feed_report(
        read_feed(spark, data_dir), yesterday(run_date), output_path
    )
    return _rename_date_column(report).withColumnRenamed("text", "report_text")


def app_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = defaults.RUN_DATE,
    first_seen_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's ten feed and messenger KPIs with their week-over-week changes.

    Posts one message to the outbox, once per report date, and stores seven days of the audience
    and action metrics in ``app_report_charts``.

    New users are identified from the ``first_seen`` table in the job's output directory. The first
    run builds it from the full history; later runs read only unprocessed files and the last eight
    days. If ``first_seen_dir`` is set, the table there is read instead and combined with any rows
    it does not yet cover.
    """
    logs = locate_logs(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if first_seen_dir is None:
        first_seen = first_seen_table(spark, output_path).catch_up(
            FIRST_SEEN_STRATEGY, logs
        )
    else:
        first_seen = first_seen_table(spark, first_seen_dir).current(
            FIRST_SEEN_STRATEGY, logs
        )
    events = audience.union_events(*logs.rows)
    return _rename_date_column(
        publish_app_report(events, first_seen, yesterday(run_date), output_path)
    )


def report_chart_series(
    spark: SparkSession, data_dir: str, *, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return the last seven days of every chart series in both daily reports, in long format."""
    week = DateRange.ending(yesterday(run_date), DAYS_PER_WEEK)
    return _rename_date_column(
        kpis.build_chart_series(read_events(spark, data_dir), week)
    )


def daily_feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed users, posts, actions, likes, views and CTR over the full history."""
    return kpis.compute_daily_feed_kpis(read_feed(spark, data_dir))


def kpi_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten daily app KPIs and their week-over-week changes over the full history."""
    events = read_events(spark, data_dir)
    kpi_history = kpis.compute_app_kpis(
        kpis.compute_daily_app_activity(events), audience.first_seen(events)
    )
    return _rename_date_column(
        kpis.with_week_over_week(
            kpi_history, ["metric"], series.coalesce_metric_default
        )
    )


def segment_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the week-over-week change in feed DAU by gender, OS, age and channel.

    A segment that had users a week earlier but has none now shows a change of -100%.
    """
    segment_dau = audience.count_active_users_by_dimension(
        read_feed(spark, data_dir), ATTRIBUTES
    )
    metric_values = segment_dau.withColumnRenamed("dau", "value")
    return kpis.with_week_over_week(
        metric_values, ["dimension", "dimensions_value"], zeroifnull
    )


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = USER_CTR_BY_CHANNEL_AND_OS,
    tables: Mapping[str, str] | None = None,
    arguments: Mapping[str, Any] | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Run an ad-hoc SQL statement; the default computes user CTR by channel and OS.

    Reference tables as ``{db}.feed_actions`` and named parameters as ``:name``. The statement can
    query the input tables and any Parquet paths listed in ``tables``. The input logs include a UTC
    ``event_date`` column. ``:run_date`` and its UTC midnight, ``:run_start``, are always bound.
    """
    dataframes = {
        name: spark.read.parquet(path) for name, path in (tables or {}).items()
    }
    for name in (
        find_referenced_tables(statement) & COLUMNS.keys()
    ) - dataframes.keys():
        df = read_table(spark, data_dir, name)
        dataframes[name] = with_event_date(df) if name in LOGS else df
    date_params = {
        "run_date": run_date,
        "run_start": datetime.combine(run_date, time(), timezone.utc),
    }
    return run_statement(
        spark, statement, dataframes, {**date_params, **(arguments or {})}
    )


def _rename_date_column(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("event_date", "date")
