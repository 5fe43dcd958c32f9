"""Evaluate how the wait for late data (allowed lateness) affects quarter-hour buckets.

A longer wait delays alerts, while a shorter one scores incomplete buckets. Every row records its
load time, so this trade-off can be measured on historical data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from feedpulse.execution import materialize
from feedpulse.functions.times import MINUTE, QUARTER_HOUR, period_index
from feedpulse.operators import anomalies, buckets
from feedpulse.operators.replay import additions

# Sentinel for a wait that accepts every late row.
UNBOUNDED_WAIT = 2**31 - 1


def compute_buckets_by_wait(events: DataFrame, waits: Sequence[int]) -> DataFrame:
    """Compute each bucket's metrics at close, for each wait in minutes and for an unbounded wait.

    As in the stream, a row counts if it was loaded at or after its event time and before the wait
    expired. Each event is shuffled only under the shortest wait that includes it, regardless of
    how many waits are evaluated.
    """
    if not waits or not all(0 <= wait < UNBOUNDED_WAIT for wait in waits):
        raise ValueError(
            f"expected one or more waits of 0 minutes and up, not {list(waits)}"
        )
    sorted_waits = sorted({*waits, UNBOUNDED_WAIT})
    lateness_seconds = (
        unix_seconds("loaded_at")
        - (period_index("time", QUARTER_HOUR) + 1) * QUARTER_HOUR
    )
    eligible_waits = (
        when(lateness_seconds < wait * MINUTE, wait) for wait in sorted_waits[:-1]
    )
    increments = additions(
        events.filter("loaded_at >= time"),
        coalesce(*eligible_waits, lit(UNBOUNDED_WAIT)),
    )
    counts = (
        increments.withColumn("wait_minutes", explode(lit(sorted_waits)))
        .filter("wait_minutes >= poll")
        .groupBy(
            "wait_minutes", timestamp_seconds(col("bucket") * QUARTER_HOUR).alias("ts")
        )
        .agg(*(F.sum(name).alias(name) for name in buckets.COUNT_METRICS))
    )
    return buckets.with_derived_columns(counts, ["wait_minutes"])


def compare_waits(
    events: DataFrame, rules: Sequence[anomalies.Rule], waits: Sequence[int]
) -> DataFrame:
    """Compare values and alerts against an unbounded wait, per wait and monitored metric.

    ``buckets`` counts the buckets with a final value, and ``exact_buckets`` those that already had
    it at close. ``relative_error`` is the total absolute error divided by the sum of final values,
    treating missing values as 0. ``false_alerts`` counts the ``alerts`` that an unbounded wait
    would not have raised, and ``missed_alerts`` those that only an unbounded wait would have raised.
    """
    scored = anomalies.score(
        compute_buckets_by_wait(events, waits), rules, ["wait_minutes"]
    )
    join_keys = ["wait_minutes", "metric", "ts"]
    scored = materialize(scored.select(*join_keys, "value", "is_alert"))
    final_scores = scored.filter(col("wait_minutes") == UNBOUNDED_WAIT).select(
        explode(lit(sorted(set(waits)))).alias("wait_minutes"),
        "metric",
        "ts",
        col("value").alias("final"),
        col("is_alert").alias("is_real"),
    )
    value, final_value, is_alert, is_final_alert = map(
        col, ("value", "final", "is_alert", "is_real")
    )
    abs_error = F.abs(zeroifnull(value) - final_value)
    return (
        final_scores.join(scored, join_keys, "left")
        .fillna(False, subset="is_alert")
        .groupBy("wait_minutes", "metric")
        .agg(
            count(final_value).alias("buckets"),
            count_if(value == final_value).alias("exact_buckets"),
            try_divide(F.sum(abs_error), F.sum(final_value)).alias("relative_error"),
            count_if(is_alert).alias("alerts"),
            count_if(is_alert & ~is_final_alert).alias("false_alerts"),
            count_if(is_final_alert & ~is_alert).alias("missed_alerts"),
        )
    )
