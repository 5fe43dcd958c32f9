"""Streaming jobs over append-only file sources.

By default, each job processes the available data and stops. With a trigger interval in ``every``,
such as ``"1 minute"``, it runs continuously. Restart a job with the same ``output_dir`` to resume
without losing or duplicating rows. Each job returns its stored output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.execution import resolve_output_dir
from feedpulse.operators.audience import union_events
from feedpulse.periods import Clock
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_plans, read_rules
from feedpulse.sources import exports
from feedpulse.sources.schemas import EXPORT_LINES, MESSAGE_ACTIONS
from feedpulse.sources.tables import stream_feed, stream_logs, stream_table
from feedpulse.streaming import alerts, buckets, cube, outages, totals
from feedpulse.streaming.runner import StreamRunner

__all__ = [
    "stream_export_load",
    "stream_quarter_hour_metrics",
    "stream_closed_buckets",
    "stream_alerts",
    "stream_outage_alerts",
    "stream_daily_cube",
    "stream_new_users",
    "stream_experiment_monitor",
]


def stream_export_load(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str = MESSAGE_ACTIONS,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one log's exported lines (the message log by default) into a date-partitioned table.

    Invalid lines are written unchanged to that log's quarantine table.
    """
    lines = exports.filter_log_lines(stream_table(spark, data_dir, EXPORT_LINES), log)
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = runner.append(
            f"streamed_{log}", exports.parse_valid_lines(lines, log), ("event_date",)
        )
        runner.append(f"streamed_{log}_quarantine", exports.get_invalid_lines(lines))
    return table.read().drop("event_date")


def stream_quarter_hour_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain live 15-minute metrics over both logs, updating a bucket when late rows arrive."""
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = buckets.maintain_live_metrics(
            runner, union_events(*stream_logs(spark, data_dir))
        )
    return table.read()


def stream_closed_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_minutes: int = buckets.ALLOWED_LATENESS_MINUTES,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit each 15-minute bucket's final metrics once, after the allowed lateness has passed."""
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = buckets.close_buckets(runner, data_dir, wait_minutes)
    return table.read()


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_minutes: int = buckets.ALLOWED_LATENESS_MINUTES,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each 15-minute bucket against recent history as it closes, and post each alert once."""
    rules = read_rules(spark, data_dir)
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        closed_buckets = buckets.close_buckets(runner, data_dir, wait_minutes)
        table = alerts.raise_alerts(runner, runner.follow(closed_buckets), rules)
    return table.read().drop("deviation", "batch")


def stream_outage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: Clock = defaults.REPLAY_CLOCK,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor both logs against ``clock`` and post one alert per outage.

    A 15-minute bucket is silent if none of its rows had arrived by its end, and an outage is a run
    of consecutive silent buckets. Alerts fire without waiting for a later row, and late rows never
    retract them. ``recovered_at`` is the end of the next non-silent bucket, or null while the
    outage is ongoing. ``Clock()`` uses wall-clock time; a clock with a start and a stop replays
    that interval.
    """
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = outages.monitor_outages(runner, data_dir, clock)
    return table.read()


def stream_daily_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the daily gender, OS and age cube from both logs, instead of loading it nightly."""
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = cube.maintain_daily_cube(runner, *stream_logs(spark, data_dir))
    return table.read()


def stream_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count new users per day and product, reassigning a user if an earlier event arrives late."""
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = totals.count_new_users(
            runner, union_events(*stream_logs(spark, data_dir))
        )
    return table.read()


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each planned experiment's CTR test from the feed stream.

    A plan only counts rows that arrive after the job has been started with it, so add plans before
    their start date.
    """
    plans = read_plans(spark, data_dir)
    with StreamRunner(spark, resolve_output_dir(spark, output_dir), every) as runner:
        table = totals.monitor_experiments(runner, stream_feed(spark, data_dir), plans)
    return plans.complete(table.read())
