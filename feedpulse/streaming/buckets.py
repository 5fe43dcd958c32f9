"""Streaming 15-minute metrics, either updated indefinitely or finalized after allowed lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from feedpulse.execution import broadcast_if_small, materialize, union_by_name
from feedpulse.functions.metrics import sum_columns
from feedpulse.functions.times import DAY, MINUTE, QUARTER_HOUR, period_index
from feedpulse.operators import buckets
from feedpulse.operators.audience import union_events, product_name
from feedpulse.sinks.tables import Table, collect_dates
from feedpulse.sources.tables import OPENS_FILE, stream_logs
from feedpulse.streaming.backlog import Backlog
from feedpulse.streaming.runner import StreamRunner
from feedpulse.streaming.stores import PartialAggregateStore

ALLOWED_LATENESS_MINUTES = 30

_BUCKET_USER_COUNTS_SCHEMA = (
    "ts timestamp, is_feed boolean, user_id bigint, likes bigint, views bigint, "
    "messages_sent bigint"
)
_REJECTION_SCHEMA = "product string, reason string, row_count bigint, batch bigint"
# Sentinel in epoch seconds, earlier than any valid timestamp.
_MIN_EPOCH_SECONDS = -(2**62)


def maintain_live_metrics(runner: StreamRunner, events_df: DataFrame) -> Table:
    """Incrementally update ``live_metrics``, keeping it exact however late a row arrives.

    Exact distinct user counts with unbounded lateness require retaining every bucket's users, which
    is too much for a state store. Instead, each micro-batch writes its per-user counts to
    ``bucket_users``, partitioned by day and sorted by time, and only the affected buckets are
    re-aggregated.
    """
    state_table = runner.ledger("bucket_users", _BUCKET_USER_COUNTS_SCHEMA)
    metrics_table = runner.table("live_metrics", buckets.BUCKET_SCHEMA, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = PartialAggregateStore(
            state_table, batch_id, period_index("ts", DAY), ["ts"], buckets.merged
        )
        new_counts_df = materialize(
            buckets.aggregate_per_user(batch_df, buckets.bucket_start())
        )
        affected_df = new_counts_df.select("ts").distinct()
        ts_seconds = unix_seconds("ts")
        bucket_count, *ts_bounds = affected_df.agg(
            count("*"), F.min(ts_seconds), F.max(ts_seconds)
        ).first()
        if not bucket_count:
            return
        in_range = col("ts").between(
            *(timestamp_seconds(lit(bound)) for bound in ts_bounds)
        )
        existing_df = store.near(new_counts_df).filter(in_range)
        existing_df = existing_df.join(
            broadcast_if_small(affected_df, bucket_count), "ts", "left_semi"
        )
        user_counts_df = buckets.merged(union_by_name(new_counts_df, existing_df))
        updated_df = materialize(
            buckets.with_derived_columns(
                buckets.aggregate_per_bucket(user_counts_df, "ts")
            )
        )
        dates = [
            row.date for row in collect_dates(updated_df.select("date").distinct())
        ]
        unchanged_df = metrics_table.read_partitions(dates).join(
            updated_df, "ts", "left_anti"
        )
        metrics_table.replace_partitions(
            union_by_name(updated_df, materialize(unchanged_df))
        )
        store.commit(new_counts_df)

    input_df = events_df.select("time", "is_feed", "user_id", "action", "receiver_id")
    runner.start("live_metrics", input_df.writeStream.foreachBatch(process_batch))
    return metrics_table


def close_buckets(
    runner: StreamRunner,
    data_dir: str,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
) -> Table:
    """Append each bucket to ``closed_buckets`` exactly once, after its allowed lateness has elapsed.

    A row is accepted if its load time is at or after its event time and before its bucket's
    deadline. This depends only on the row, so a device with a fast clock cannot close a bucket
    early. A bucket closes once the latest accepted event time reaches its deadline and no unread
    file contains a row loaded before that deadline. The output is therefore independent of file
    order and batch size. A long-running job also waits for each active log to pass the deadline.

    Every row is counted in a closed bucket, in the latest version of ``open_buckets``, or in
    ``rejected_rows``. The rejection reasons are ``early``, ``late``, and ``closed`` for a row whose
    file landed after its bucket had been emitted.
    """
    closer = _BucketCloser(runner, data_dir, QUARTER_HOUR + lateness_minutes * MINUTE)
    input_df = union_events(*stream_logs(runner.spark, data_dir)).select(
        OPENS_FILE, "time", "loaded_at", "is_feed", "user_id", "action", "receiver_id"
    )
    runner.start("closed_buckets", input_df.writeStream.foreachBatch(closer.merge))
    return closer.closed


class _BucketCloser:
    """Maintains the per-user counts of open buckets across micro-batches.

    Each version's metadata holds, in epoch seconds, the watermark up to which deadlines have passed
    (``horizon``), the latest accepted event time (``newest``), and the latest load time of each log
    that had rows in the batch (``loaded``).
    """

    def __init__(self, runner: StreamRunner, data_dir: str, seconds_open: int):
        self._ledger = runner.ledger(
            "open_buckets", f"{_BUCKET_USER_COUNTS_SCHEMA}, row_count bigint"
        )
        self._backlog = Backlog(runner, "closed_buckets_files", data_dir)
        self._rejected = runner.table("rejected_rows", _REJECTION_SCHEMA, "batch")
        self.closed = runner.table("closed_buckets", buckets.BUCKET_SCHEMA)
        self._seconds_open = seconds_open
        self._keeps_running = runner.every is not None
        self._deadline = unix_seconds("ts") + seconds_open

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the open buckets and emit those that close. Scans it once."""
        state_df, metadata = self._ledger.before(batch_id)
        watermark = metadata.get("horizon", _MIN_EPOCH_SECONDS)
        counts_df = materialize(self._count(batch_df, watermark))
        user_counts_df = buckets.merged(
            union_by_name(state_df, counts_df.filter(isnull("reason"))), "row_count"
        )

        # The watermark is committed before any bucket is emitted, and a retried batch reuses it.
        # Only a retry needs to deduplicate against the buckets already written.
        _, retry_metadata = self._ledger.attempted(batch_id)
        progress = retry_metadata or self._progress(counts_df, batch_id, metadata)
        is_open = self._deadline > progress["horizon"]
        closed_df = buckets.with_derived_columns(
            buckets.aggregate_per_bucket(user_counts_df.filter(~is_open), "ts")
        )
        if retry_metadata:
            self.closed.append_new(closed_df, ["ts"])
            return
        self._ledger.commit(batch_id, user_counts_df.filter(is_open), **progress)
        if self._last_due(progress["horizon"]) > self._last_due(watermark):
            self.closed.append(closed_df)

    def _progress(self, counts_df: DataFrame, batch_id: int, metadata: dict) -> dict:
        """Write a batch's rejection counts and return the metadata for its state version."""
        by_outcome = counts_df.groupBy(product_name(), "reason")
        outcomes = by_outcome.agg(*_latest_times(), *sum_columns("row_count")).collect()
        rejections = [
            (*row[:2], row.row_count, batch_id) for row in outcomes if row.reason
        ]
        if rejections:
            self._rejected.replace_partitions(self._rejected.literal(rejections))

        accepted_times = [row.time for row in outcomes if not row.reason]
        max_event_time = max(
            [metadata.get("newest", _MIN_EPOCH_SECONDS), *accepted_times]
        )
        max_load_times = dict(sorted((row.product, row.loaded_at) for row in outcomes))
        upper_bounds = [
            max_event_time,
            self._backlog.complete_until(counts_df, batch_id),
        ]
        if self._keeps_running:
            # A log with no rows in two consecutive batches is idle and does not block the watermark.
            upper_bounds += (metadata.get("loaded", {}) | max_load_times).values()
        watermark = max(metadata.get("horizon", _MIN_EPOCH_SECONDS), min(upper_bounds))
        return {
            "horizon": watermark,
            "newest": max_event_time,
            "loaded": max_load_times,
        }

    def _last_due(self, watermark: int) -> int:
        return (watermark - self._seconds_open) // QUARTER_HOUR

    def _count(self, batch_df: DataFrame, watermark: int) -> DataFrame:
        """Count accepted rows per bucket, log and user, and rejected rows per log and ``reason``."""
        reason = (
            when(col("loaded_at") < col("time"), "early")
            .when(unix_seconds("loaded_at") >= self._deadline, "late")
            .when(self._deadline <= watermark, "closed")
        )
        classified_df = batch_df.select("*", buckets.bucket_start()).withColumn(
            "reason", reason
        )
        classified_df = classified_df.withColumns(
            {name: unix_seconds(name) for name in ("time", "loaded_at")}
        )
        group_keys = (
            when(isnull("reason"), col(name)).alias(name) for name in ("ts", "user_id")
        )
        measures = (
            *buckets.event_counts(),
            count("*").alias("row_count"),
            *_latest_times(),
        )
        return classified_df.groupBy("is_feed", "reason", OPENS_FILE, *group_keys).agg(
            *measures
        )


def _latest_times() -> list[Column]:
    return [F.max(name).alias(name) for name in ("time", "loaded_at")]
