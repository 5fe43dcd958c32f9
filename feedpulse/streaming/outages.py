"""Outage alerts for logs that stop receiving rows, triggered by the clock rather than by data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from feedpulse.execution import materialize, union_by_name
from feedpulse.functions.times import (
    QUARTER_HOUR,
    as_utc,
    format_time_of_day,
    period_index,
    utc_date,
)
from feedpulse.operators.audience import union_events
from feedpulse.periods import Clock
from feedpulse.sinks import outbox
from feedpulse.sources.schemas import FEED_ACTIONS, LOGS, MESSAGE_ACTIONS
from feedpulse.sources.tables import OPENS_FILE, stream_logs
from feedpulse.streaming.backlog import Backlog
from feedpulse.streaming.runner import StreamRunner
from feedpulse.streaming.stores import BatchStateTable

_OUTAGE_SCHEMA = (
    "log_name string, outage_start timestamp, alerted_at timestamp, silent_buckets int, "
    "recovered_at timestamp"
)


def monitor_outages(
    runner: StreamRunner, data_dir: str, clock: Clock
) -> BatchStateTable:
    """Maintain ``outages`` and post one alert per outage when its first 15-minute bucket ends.

    A bucket is silent for a log if no row with an event time in it was loaded before the bucket
    ended. Each bucket is evaluated once, when the clock has passed its end and no unread file
    contains a row loaded earlier. A heartbeat starts a micro-batch on every trigger, so evaluation
    does not depend on new input.
    """
    monitor = _OutageMonitor(runner, data_dir, clock)
    log_name = when(col("is_feed"), FEED_ACTIONS).otherwise(MESSAGE_ACTIONS)
    bucket_index = period_index("time", QUARTER_HOUR)
    is_on_time = period_index("loaded_at", QUARTER_HOUR) <= bucket_index
    activity_df = union_events(*stream_logs(runner.spark, data_dir)).select(
        OPENS_FILE,
        log_name.alias("log_name"),
        when(is_on_time, bucket_index).alias("quarter"),
    )
    runner.start(
        "outages",
        runner.with_heartbeat(activity_df).writeStream.foreachBatch(monitor.advance),
    )
    return monitor.outages


def find_outages(active_df: DataFrame, end_bucket: int) -> DataFrame:
    """Return the gaps between each log's active buckets, and after its last one, as outages.

    The 15-minute buckets are indexed from the epoch, and only those before ``end_bucket`` count.
    """
    gap_start = col("quarter") + 1
    next_active = lead("quarter").over(
        Window.partitionBy("log_name").orderBy("quarter")
    )
    gaps_df = active_df.filter(col("quarter") < end_bucket).select(
        "log_name",
        _quarter_hour_start(gap_start).alias("outage_start"),
        _quarter_hour_start(gap_start + 1).alias("alerted_at"),
        (coalesce(next_active, lit(end_bucket)) - gap_start)
        .cast("int")
        .alias("silent_buckets"),
        _quarter_hour_start(next_active + 1).alias("recovered_at"),
    )
    return gaps_df.filter(col("silent_buckets") > 0)


class _OutageMonitor:
    """Tracks each log's active buckets, and how far they have been evaluated, across batches."""

    def __init__(self, runner: StreamRunner, data_dir: str, clock: Clock):
        self._heard = runner.ledger("heard_quarters", "log_name string, quarter bigint")
        self._backlog = Backlog(runner, "outages_files", data_dir)
        self._clock, self._folder = clock, runner.folder
        self.outages = runner.ledger("outages", _OUTAGE_SCHEMA)

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch and evaluate the buckets that have ended since the previous one."""
        now = as_utc(self._clock.now())
        activity_df = materialize(batch_df.distinct())
        # Results are committed before alerts are posted, and a retried batch reuses them.
        active_df, metadata = self._heard.attempted(batch_id)
        if not metadata:
            watermark = min(
                now.timestamp(), self._backlog.complete_until(activity_df, batch_id)
            )
            active_df, start_bucket = self._carried(
                batch_id, as_utc(self._clock.start or now).timestamp()
            )
            metadata = {
                "since": start_bucket,
                "judged": max(start_bucket, int(watermark // QUARTER_HOUR)),
            }
            pending_df = activity_df.filter(col("quarter") >= start_bucket).drop(
                OPENS_FILE
            )
            active_df = self._heard.commit(
                batch_id, union_by_name(active_df, pending_df).distinct(), **metadata
            )
        if metadata["judged"] > metadata["since"]:
            outages_df = self.outages.commit(
                batch_id, find_outages(active_df, metadata["judged"])
            )
            new_outages_df = outages_df.filter(
                col("outage_start") >= _quarter_hour_start(lit(metadata["since"]))
            )
            outbox.post(
                outbox.OUTAGE, _build_outage_messages(new_outages_df), self._folder
            )

    def _carried(self, batch_id: int, start_seconds: float) -> tuple[DataFrame, int]:
        active_df, metadata = self._heard.before(batch_id)
        if metadata:
            return active_df, metadata["judged"]
        # Seed each log as active just before monitoring starts, so an empty log reports an outage.
        first_bucket = math.ceil(start_seconds / QUARTER_HOUR)
        return (
            self._heard.literal((log, first_bucket - 1) for log in LOGS),
            first_bucket,
        )


def _quarter_hour_start(bucket_index: Column) -> Column:
    return timestamp_seconds(bucket_index.cast("long") * QUARTER_HOUR)


def _build_outage_messages(outages_df: DataFrame) -> DataFrame:
    formatted_start = concat_ws(
        " ", utc_date("outage_start").cast("string"), format_time_of_day("outage_start")
    )
    return outages_df.select(
        concat_ws(" ", "log_name", formatted_start).alias("key"),
        col("alerted_at").alias("ts"),
        format_string(
            "The log %s has been silent since %s UTC", "log_name", formatted_start
        ).alias("text"),
    )
