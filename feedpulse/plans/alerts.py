"""Anomaly alert jobs for the quarter-hour metrics: polling, historical scoring and rule tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, timestamp_seconds, unix_seconds

from feedpulse.execution import materialize, resolve_output_dir
from feedpulse.functions import times
from feedpulse.functions.metrics import VIEW
from feedpulse.functions.segments import ATTRIBUTES
from feedpulse.operators import (
    anomalies,
    audience,
    buckets,
    causes,
    incidents,
    replay,
    units,
)
from feedpulse.operators.anomalies import IQR, SIGMA, Rule
from feedpulse.operators.waits import compare_waits
from feedpulse.periods import DateRange, yesterday
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_events, read_rules
from feedpulse.sinks import outbox
from feedpulse.sinks.tables import store_result
from feedpulse.sources.tables import read_feed

__all__ = [
    "quarter_hour_metrics",
    "alert_poll",
    "anomaly_iqr_history",
    "anomaly_sigma_history",
    "alert_chart_bands",
    "alert_outbox_backfill",
    "alert_root_cause",
    "alert_poll_replay",
    "outage_alerts",
    "alert_incidents",
    "segment_alerts",
    "alert_rule_sweep",
    "closing_wait_study",
    "post_view_anomalies",
    "user_ctr_anomalies",
]

_POINT_COLUMNS = ("metric", "ts", "value")
_VERDICT_COLUMNS = ("low", "up", "deviation", "is_alert")
_CHART_COLUMNS = (*_POINT_COLUMNS, "low", "up", "display_low", "display_up")


def quarter_hour_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six monitored feed and messenger metrics for every quarter hour in history."""
    return buckets.quarter_hour_metrics(read_events(spark, data_dir))


def alert_poll(
    spark: SparkSession,
    data_dir: str,
    *,
    poll_time: datetime = defaults.POLL_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the latest completed quarter hour against every rule and raise alerts.

    Reads yesterday and today only. Posts each alert to the outbox, once per metric and bucket, and
    writes the latest day of each alerting metric to ``alert_charts``.
    """
    rules = read_rules(spark, data_dir)
    now = times.as_utc(poll_time)
    recent_buckets = _load_completed_buckets(
        spark, data_dir, yesterday(now.date()), now
    )
    latest_ts = F.max("ts").over(Window.partitionBy("metric"))
    scored = anomalies.score(recent_buckets, rules).withColumn("latest", latest_ts)
    scored = materialize(anomalies.with_display_bands(scored, rules))
    latest_scores = scored.filter(col("ts") == col("latest"))

    latest_day = scored.filter(times.utc_date("ts") == times.utc_date("latest"))
    charts = latest_day.join(
        latest_scores.filter("is_alert").select("metric"), "metric", "left_semi"
    )
    output_path = resolve_output_dir(spark, output_dir)
    scheduled_time = now - timedelta(seconds=int(now.timestamp()) % times.QUARTER_HOUR)
    store_result(
        charts.select(*_CHART_COLUMNS),
        f"{output_path}/alert_charts",
        f"{scheduled_time:%Y-%m-%dT%H%M}",
    )
    outbox.post(
        outbox.ALERT, anomalies.build_alert_messages(latest_scores), output_path
    )
    return latest_scores.select(*_POINT_COLUMNS, *_VERDICT_COLUMNS)


def anomaly_iqr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every quarter hour in history using the interquartile range (IQR) rules."""
    return _score_history(spark, data_dir, IQR).select(
        *_POINT_COLUMNS, "q25", "q75", *_VERDICT_COLUMNS
    )


def anomaly_sigma_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every quarter hour in history using the sigma rules."""
    return _score_history(spark, data_dir, SIGMA).select(
        *_POINT_COLUMNS, "mean", "sd", *_VERDICT_COLUMNS
    )


def alert_chart_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert chart data for every day: values, bounds and display bands."""
    rules = read_rules(spark, data_dir)
    scored = anomalies.score(quarter_hour_metrics(spark, data_dir), rules)
    return anomalies.with_display_bands(scored, rules).select(*_CHART_COLUMNS)


def alert_outbox_backfill(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply every rule to the full history and post any alerts missing from the outbox.

    Returns the alerts with their stored message text.
    """
    output_path = resolve_output_dir(spark, output_dir)
    scored = _score_history(spark, data_dir, IQR, SIGMA).select(
        *_POINT_COLUMNS, *_VERDICT_COLUMNS
    )
    alerts = materialize(anomalies.build_alert_messages(scored))
    outbox.post(outbox.ALERT, alerts, output_path)
    posted_alerts = outbox.read(spark, output_path).filter(col("kind") == outbox.ALERT)
    alert_texts = posted_alerts.select("key", col("text").alias("alert_text"))
    return alerts.join(alert_texts, "key").select(
        *_POINT_COLUMNS, "deviation", "alert_text"
    )


def alert_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change behind each historical alert by gender, OS, age and channel.

    ``expected`` is a segment's mean over the alert's baseline, and ``share`` is its fraction of the
    metric's total change. A segment whose share far exceeds its relative size is a likely cause.
    """
    events = read_events(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return causes.compute_segment_contributions(events, rules, ATTRIBUTES)


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each past poll on the rows loaded by then, to distinguish incidents from late data."""
    replayed = replay.replay_polls(
        read_events(spark, data_dir), read_rules(spark, data_dir)
    )
    return replayed.select(*_POINT_COLUMNS, "low", "up", "is_alert", "final_value")


def outage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    poll_time: datetime = defaults.POLL_TIME,
) -> DataFrame:
    """Detect outages that produce no rows by scoring completed quarter hours with a zero count."""
    now = times.as_utc(poll_time)
    observed = _load_completed_buckets(spark, data_dir, history_start, now)
    zero_buckets = anomalies.outages(
        observed,
        read_rules(spark, data_dir),
        _get_completed_quarter_hours(history_start, now),
    )
    return zero_buckets.select(
        "metric", "ts", "low", "up", "is_alert", "silent_buckets"
    )


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    poll_time: datetime = defaults.POLL_TIME,
    quiet_buckets: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge alerts and outages across metrics into incidents, with a time span and lead metric.

    An incident closes after ``quiet_buckets`` completed quarter hours with no alert or outage. It
    is then posted to the outbox, deduplicated by start time; until then ``is_open`` is true. If
    late rows change an incident's start time, it is treated as a new incident.
    """
    rules = read_rules(spark, data_dir)
    now = times.as_utc(poll_time)
    completed_range = _get_completed_quarter_hours(history_start, now)
    observed = materialize(_load_completed_buckets(spark, data_dir, history_start, now))
    incidents_df = incidents.merge(
        incidents.detect_signals(observed, rules, completed_range), quiet_buckets
    )
    is_open = unix_seconds("settled_at") > completed_range.stop * times.QUARTER_HOUR
    incidents_df = materialize(
        incidents_df.withColumn("is_open", is_open).drop("settled_at")
    )
    messages = incidents.messages(incidents_df.filter("NOT is_open"))
    outbox.post(outbox.INCIDENT, messages, resolve_output_dir(spark, output_dir))
    return incidents_df


def segment_alerts(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("os", "source")
) -> DataFrame:
    """Apply the rules per OS and channel to detect anomalies that are masked in the totals."""
    segment_metrics = buckets.quarter_hour_metrics(read_events(spark, data_dir), by)
    scored = anomalies.score(segment_metrics, read_rules(spark, data_dir), by)
    return scored.filter("is_alert").select(*by, *_POINT_COLUMNS, "low", "up")


def alert_rule_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    lengths: Sequence[int] = (3, 4, 16),
    widths: Sequence[float] = (3.0, 3.5, 5.0),
) -> DataFrame:
    """Backtest a grid of candidate rules, counting how often each would have fired."""
    param_grid = product(buckets.METRICS, (IQR, SIGMA), set(lengths), set(widths))
    candidate_rules = [Rule(*params) for params in param_grid]
    return anomalies.compute_alert_rates(
        quarter_hour_metrics(spark, data_dir), candidate_rules
    )


def closing_wait_study(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_minutes: Sequence[int] = defaults.BUCKET_WAIT_MINUTES,
) -> DataFrame:
    """Backtest candidate wait times for late rows, to tune the streams' allowed lateness.

    For each wait and monitored metric, returns the error of the closed buckets relative to their
    final values, and the number of false and missed alerts. The logs are read once.
    """
    return compare_waits(
        read_events(spark, data_dir), read_rules(spark, data_dir), wait_minutes
    )


def post_view_anomalies(
    spark: SparkSession, data_dir: str, *, n: int = 3, a: float = 5.0
) -> DataFrame:
    """Detect spikes and drops in each post's hourly views using the IQR rule.

    Hours without views are excluded, and only hours with a full baseline window can alert.
    """
    views = read_feed(spark, data_dir).filter(col("action") == VIEW)
    hourly_views = (
        views.filter(col("post_id").isNotNull())
        .groupBy("post_id", times.period_start("time", times.HOUR).alias("ts"))
        .agg(count("*").alias("views"))
    )
    scored = anomalies.score_series(
        hourly_views, Rule("views", IQR, n, a), ["post_id"], "ts"
    )
    alerts = scored.filter((size("baseline") == n) & col("is_alert"))
    return alerts.select("post_id", "ts", "views", "low", "up", "deviation")


def user_ctr_anomalies(
    spark: SparkSession, data_dir: str, *, n: int = 16, a: float = 3.0
) -> DataFrame:
    """Detect abrupt changes in each user's daily CTR using the sigma rule.

    Days without views are excluded.
    """
    feed = audience.filter_known_users(read_feed(spark, data_dir))
    daily_totals = units.aggregate_user_totals(feed, ["event_date"]).filter(
        col("views") > 0
    )
    scored = anomalies.score_series(
        daily_totals, Rule("ctr", SIGMA, n, a), ["user_id"], "event_date"
    )
    return scored.filter("is_alert").select(
        "user_id",
        "event_date",
        "ctr",
        size("baseline").alias("baseline_days"),
        "low",
        "up",
    )


def _score_history(spark: SparkSession, data_dir: str, *detectors: str) -> DataFrame:
    rules = [rule for rule in read_rules(spark, data_dir) if rule.detector in detectors]
    return anomalies.score(quarter_hour_metrics(spark, data_dir), rules)


def _get_completed_quarter_hours(first_day: date, now: datetime) -> range:
    """Return the indices of quarter hours from the start of ``first_day`` that ended by ``now``."""
    start = times.epoch_seconds(first_day)
    stop = int(now.timestamp())
    return range(start // times.QUARTER_HOUR, stop // times.QUARTER_HOUR)


def _load_completed_buckets(
    spark: SparkSession, data_dir: str, first_day: date, now: datetime
) -> DataFrame:
    cutoff_ts = timestamp_seconds(
        lit(_get_completed_quarter_hours(first_day, now).stop * times.QUARTER_HOUR)
    )
    events = DateRange(first_day, now.date()).select(read_events(spark, data_dir))
    return buckets.quarter_hour_metrics(events.filter(col("time") < cutoff_ts))
