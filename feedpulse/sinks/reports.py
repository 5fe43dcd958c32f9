"""Publish the daily feed and app reports, each as an outbox message plus chart data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedpulse.execution import materialize
from feedpulse.functions.times import DAYS_PER_WEEK, midnight_literal
from feedpulse.operators import kpis, series
from feedpulse.periods import DateRange
from feedpulse.sinks import outbox
from feedpulse.sinks.tables import store_result


def publish_feed_report(feed: DataFrame, day: date, output_dir: str) -> DataFrame:
    """Publish the feed report from the week ending on ``day``; return its row with ``text``."""
    week = DateRange.ending(day, DAYS_PER_WEEK)
    daily_metrics = materialize(
        kpis.fill_missing_days(
            kpis.compute_daily_feed_audience(week.select(feed)), week
        )
    )
    report = (
        daily_metrics.filter(col("event_date") == day)
        .withColumn("ctr", F.round("ctr", 3))
        .withColumn("text", kpis.format_feed_report())
    )
    chart_data = series.to_long(daily_metrics, ["event_date"], kpis.FEED_CHARTS)
    _publish("feed_report", day, report, chart_data, output_dir)
    return report


def publish_app_report(
    events: DataFrame, first_seen: DataFrame, day: date, output_dir: str
) -> DataFrame:
    """Publish the app report from eight days of events and a first-seen table; return the KPIs."""
    date_range = DateRange.ending(day, DAYS_PER_WEEK + 1)
    activity = kpis.fill_missing_days(
        kpis.compute_daily_app_activity(date_range.select(events)), date_range
    )
    kpi_changes = materialize(
        kpis.with_week_over_week(
            kpis.compute_app_kpis(activity, first_seen),
            ["metric"],
            series.coalesce_metric_default,
        )
    )
    report = kpi_changes.filter(col("event_date") == day)
    chart_data = kpi_changes.filter(
        (col("event_date") > date_range.first) & col("metric").isin(*kpis.APP_CHARTS)
    )
    _publish("app_report", day, kpis.format_app_reports(report), chart_data, output_dir)
    return report


def _publish(
    kind: str, day: date, report: DataFrame, chart_data: DataFrame, output_dir: str
) -> None:
    """Write the chart data before the message, so it exists when a consumer reads the message."""
    points = chart_data.select(col("event_date").alias("date"), "metric", "value")
    store_result(points, f"{output_dir}/{kind}_charts", day)
    message = report.select(
        lit(day.isoformat()).alias("key"),
        midnight_literal(day, days_later=1).alias("ts"),
        "text",
    )
    outbox.post(kind, message, output_dir)
