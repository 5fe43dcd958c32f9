"""Point-in-time replay of historical alert polls.

Buckets are 15-minute intervals indexed from the epoch, and each poll takes the index of the bucket
that has just ended. A poll sees only the rows loaded before it ran, with event times from the start
of the previous day up to the poll time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from feedpulse.execution import repartition_across_cores
from feedpulse.functions.times import DAY, QUARTER_HOUR, period_index
from feedpulse.operators import anomalies, buckets

_POLLS_PER_DAY = DAY // QUARTER_HOUR


def replay_polls(events: DataFrame, rules: Sequence[anomalies.Rule]) -> DataFrame:
    """Return each poll's verdict on its current bucket, with ``final_value`` including late rows.

    The events are scanned once rather than once per poll. They are aggregated to increments per
    bucket and poll, so later steps scale with the time range instead of the event volume.
    """
    first_poll = greatest(
        *(period_index(name, QUARTER_HOUR) for name in ("time", "loaded_at"))
    )
    recency_window = Window.partitionBy("poll").orderBy(col("bucket").desc())
    snapshots = (
        _build_poll_snapshots(additions(events, first_poll))
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= max((rule.n for rule in rules), default=0) + 1)
        .withColumn("metric", lit(list(buckets.METRICS)))
        .select(
            "poll", "bucket", "place", inline(arrays_zip("metric", "so_far", "final"))
        )
    )
    is_current_bucket = col("bucket") == col("poll")
    value_at_poll = col("so_far")
    baseline = anomalies.baseline_aggregates(when(~is_current_bucket, value_at_poll))
    points = (
        anomalies.join_rules(snapshots, rules)
        .filter(col("place") <= col("n") + 1)
        .groupBy("poll", "metric", "detector", "a")
        .agg(
            bool_or(is_current_bucket).alias("has_own_bucket"),
            F.max(when(is_current_bucket, value_at_poll)).alias("value"),
            F.max(when(is_current_bucket, col("final"))).alias("final_value"),
            *(aggregate.alias(name) for name, aggregate in baseline.items()),
        )
        .filter("has_own_bucket")
        .withColumn("ts", timestamp_seconds(col("poll") * QUARTER_HOUR))
    )
    return anomalies.with_verdict(anomalies.with_quartiles(points))


def additions(events: DataFrame, first_poll: Column) -> DataFrame:
    """Compute the increments to each bucket's count metrics at each poll.

    An event is counted at the first poll that sees it, and a user at the first poll that sees any
    of their events in the bucket. Exploding each event into a user row and an event row lets one
    aggregation compute both.
    """
    is_user_row = col("as_user")
    exploded_events = events.withColumn("as_user", explode(lit([True, False]))).select(
        period_index("time", QUARTER_HOUR).alias("bucket"),
        first_poll.alias("seen_by"),
        "is_feed",
        is_user_row,
        when(is_user_row, col("user_id")).alias("user_id"),
        when(~is_user_row, col("action")).alias("action"),
        when(~is_user_row, col("receiver_id")).alias("receiver_id"),
    )
    event_poll = when(~is_user_row, col("seen_by"))
    arrivals = exploded_events.groupBy("bucket", "is_feed", "user_id", event_poll).agg(
        F.min("seen_by").alias("poll"), *buckets.event_counts()
    )
    return buckets.aggregate_per_bucket(arrivals, "bucket", "poll")


def _build_poll_snapshots(increments: DataFrame) -> DataFrame:
    """Return one row per poll and visible bucket, with as-of (``so_far``) and ``final`` metrics."""
    # Repartition before the explode below; partitioning by day keeps a poll's buckets together.
    partitioned = repartition_across_cores(
        increments.withColumn("day", floor(col("bucket") / _POLLS_PER_DAY)), "day"
    )
    bucket_window = Window.partitionBy("day", "bucket")
    running_window = bucket_window.orderBy("poll")

    def compute_metrics_over(window: WindowSpec) -> Column:
        metrics = {
            name: F.sum(name).over(window).cast("double")
            for name in buckets.COUNT_METRICS
        }
        metrics["ctr"] = try_divide(metrics["likes"], metrics["views"])
        return array(*(metrics[name] for name in buckets.METRICS))

    # The midnight poll belongs to the new day, so it is the first whose lookback omits the bucket.
    last_poll = (col("day") + 2) * _POLLS_PER_DAY - 2
    versions = partitioned.select(
        "bucket",
        "poll",
        least(lead("poll").over(running_window) - 1, last_poll).alias("until"),
        compute_metrics_over(running_window).alias("so_far"),
        compute_metrics_over(bucket_window).alias("final"),
    )
    visible_versions = versions.filter(col("poll") <= col("until"))
    return visible_versions.withColumn("poll", explode(sequence("poll", "until")))
