"""Root cause analysis for alerts: attribute a metric's spike or drop to segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedpulse.execution import (
    broadcast_if_small,
    materialize,
    repartition_for_rows,
    num_partitions_for_rows,
)
from feedpulse.functions.metrics import sum_or_zero, sum_columns
from feedpulse.functions.segments import explode_dimensions, age_or_null
from feedpulse.operators import anomalies, buckets
from feedpulse.operators.series import to_long

_SEGMENT_KEYS = ("dimension", "dimensions_value")

# Slices are hash-partitioned and may collide, so one task must fit several of the largest.
_SLICES_PER_TASK = 8


def compute_segment_contributions(
    events: DataFrame, rules: Sequence[anomalies.Rule], dimensions: Sequence[str]
) -> DataFrame:
    """Compute each segment's ``value``, baseline mean and share of the deviation for every alert.

    A segment's CTR is its likes divided by the whole bucket's views, so segments add up to the
    total. ``share`` therefore sums to 1 per dimension, except for user counts, where one user may
    belong to two segments. Only alert buckets and their baseline buckets are segmented.
    """
    metrics = materialize(buckets.quarter_hour_metrics(events))
    alert_buckets = materialize(_get_alert_baseline_buckets(metrics, rules))
    row_count = alert_buckets.count()
    bucket_keys = broadcast_if_small(alert_buckets.select("ts").distinct(), row_count)
    bucket_events = events.select("*", buckets.bucket_start()).join(
        bucket_keys, "ts", "left_semi"
    )
    bucket_totals = metrics.join(bucket_keys, "ts", "left_semi")
    counts = _aggregate_per_segment(
        bucket_events.withColumn("age", age_or_null()), bucket_totals, dimensions
    )
    # A metric is null when its source log has no rows for the segment.
    points = to_long(
        counts.withColumn("ctr", col("likes")), ["ts", *_SEGMENT_KEYS], buckets.METRICS
    )
    points = points.dropna(subset="value")
    points = points.join(broadcast_if_small(alert_buckets, row_count), ["metric", "ts"])

    contribution = col("value") / col("divisor")
    is_alert_bucket = col("ts") == col("alert_ts")
    segments = points.groupBy(
        "metric", col("alert_ts").alias("ts"), *_SEGMENT_KEYS
    ).agg(
        sum_or_zero(when(is_alert_bucket, contribution)).alias("value"),
        (
            sum_or_zero(when(~is_alert_bucket, contribution))
            / F.max("baseline_buckets")
        ).alias("expected"),
        F.max("gap").alias("gap"),
    )
    change = col("value") - col("expected")
    share = when(F.abs("gap") >= anomalies.TOLERANCE, change / col("gap"))
    return segments.withColumns({"change": change, "share": share}).drop("gap")


def _get_alert_baseline_buckets(
    metrics: DataFrame, rules: Sequence[anomalies.Rule]
) -> DataFrame:
    """Return one row per alert and bucket ``ts``, covering its baseline and the alert bucket itself."""
    wide = metrics.withColumn("all_views", col("views"))
    scored = anomalies.score_points(
        to_long(wide, ["ts", "all_views"], buckets.METRICS), rules
    )
    divisor = (
        when(col("metric") == "ctr", col("all_views")).otherwise(1).alias("divisor")
    )
    bucket = when(col("value").isNotNull(), struct("ts", divisor))
    used_buckets = array_append(
        anomalies.aggregate_over_baseline(collect_list(bucket), rules), bucket
    )
    alerts = scored.withColumn("used", used_buckets).filter("is_alert")
    return alerts.select(
        "metric",
        col("ts").alias("alert_ts"),
        (col("value") - col("mean")).alias("gap"),
        size("baseline").alias("baseline_buckets"),
        inline("used"),
    )


def _aggregate_per_segment(
    events: DataFrame, bucket_totals: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate count metrics per bucket and segment, sizing partitions from ``bucket_totals``.

    A task holds one row per bucket, user and segment. Each bucket stays in one partition so it can
    be aggregated locally. If any bucket is too large, all are salted into slices by user ID hash.
    """
    bucket_rows = (zeroifnull("users_lenta") + zeroifnull("users_mes")) * len(
        dimensions
    )
    total_rows, max_bucket_rows = bucket_totals.agg(
        sum_or_zero(bucket_rows), zeroifnull(F.max(bucket_rows))
    ).first()
    salt = pmod(
        xxhash64("user_id"),
        lit(num_partitions_for_rows(max_bucket_rows * _SLICES_PER_TASK)),
    )
    user_profiles = buckets.aggregate_per_user(events, "ts", *dimensions).withColumn(
        "slice", salt
    )
    # Co-locate each user's rows for a bucket first, so the dimensions are exploded after the shuffle.
    user_profiles = repartition_for_rows(user_profiles, total_rows, "ts", "slice")
    user_segments = user_profiles.select("*", explode_dimensions(dimensions))
    per_user = user_segments.groupBy(
        "ts", "slice", *_SEGMENT_KEYS, "is_feed", "user_id"
    )
    per_user = per_user.agg(*sum_columns("likes", "views", "messages_sent"))
    return buckets.aggregate_per_bucket(per_user, "ts", *_SEGMENT_KEYS)
