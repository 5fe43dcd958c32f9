"""Merge alerts that are close in time into incidents, so each fault produces one notification.

An outage or spike triggers several rules over several 15-minute buckets, and the recovery often
triggers them again. There is at most one alert per metric and bucket, so the data size depends on
the time range rather than the log volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    format_string,
    lit,
    min_by,
    session_window,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from feedpulse.execution import union_by_name
from feedpulse.functions.times import (
    MINUTE,
    QUARTER_HOUR,
    format_time_of_day,
    period_index,
    utc_date,
)
from feedpulse.operators import anomalies

OUTAGE, DROP, SURGE = "outage", "drop", "surge"


def detect_signals(
    buckets: DataFrame, rules: Sequence[anomalies.Rule], quarter_hours: range
) -> DataFrame:
    """Return each anomalous ``metric`` and ``ts``, with its ``kind`` and ``deviation``.

    A value below its band is a drop, and one above it a surge. A count that falls out of its band
    to 0 is an outage for as long as it stays at 0, even though the band soon adapts to the zeros.
    ``buckets`` is read twice. See ``anomalies.outages`` for ``quarter_hours``.
    """
    zero_buckets = anomalies.outages(buckets, rules, quarter_hours)
    streak_id = period_index("ts", QUARTER_HOUR) - col("silent_buckets")
    has_alerted = F.max("is_alert").over(
        Window.partitionBy("metric", streak_id).orderBy("ts")
    )
    outages = zero_buckets.withColumn("is_down", has_alerted).filter("is_down")
    outages = outages.select("metric", "ts", "is_down", lit(1.0).alias("deviation"))

    direction = (
        when(col("value") < col("low"), DROP).otherwise(SURGE).alias("direction")
    )
    alerts = anomalies.score(buckets, rules).filter("is_alert")
    signals = union_by_name(
        outages, alerts.select("metric", "ts", direction, "deviation")
    )
    return signals.groupBy("metric", "ts").agg(
        when(F.max("is_down"), OUTAGE).otherwise(F.max("direction")).alias("kind"),
        F.max("deviation").alias("deviation"),
    )


def merge(signals: DataFrame, quiet_buckets: int, by: Sequence[str] = ()) -> DataFrame:
    """Sessionize signals into one row per incident and ``by`` value.

    An incident closes after ``quiet_buckets`` buckets without a signal. Its ``kind`` is outage if
    any signal is an outage; otherwise it is the majority kind in its first bucket, with ties
    treated as a drop. ``lead_metric`` has the largest deviation in that bucket, with ties broken
    by name. ``settled_at`` is the time after which the incident can no longer be extended.
    """
    if quiet_buckets < 1:
        raise ValueError(f"quiet_buckets must be at least 1, not {quiet_buckets}")
    kind, ts = col("kind"), col("ts")
    # Round so that metrics that fell by the same proportion tie.
    lead_sort_key = struct(-F.round(zeroifnull("deviation"), 9), "metric")
    buckets = signals.groupBy(*by, "ts").agg(
        count("*").alias("signals"),
        collect_set("metric").alias("metrics"),
        bool_or(kind == OUTAGE).alias("is_down"),
        (count_if(kind == SURGE) > count_if(kind == DROP)).alias("is_surge"),
        min_by("metric", lead_sort_key).alias("lead_metric"),
        F.max("deviation").alias("deviation"),
    )
    # Adjacent session windows merge, so a signal exactly one gap later joins the same incident.
    session = session_window(ts, f"{quiet_buckets * QUARTER_HOUR} seconds")
    start = unix_seconds(F.min(ts))
    end = unix_seconds(F.max(ts)) + QUARTER_HOUR
    initial_kind = when(min_by("is_surge", ts), SURGE).otherwise(DROP)
    metrics = sort_array(array_distinct(flatten(collect_set(sort_array("metrics")))))
    incidents = buckets.groupBy(*by, session).agg(
        F.min(ts).alias("started_at"),
        timestamp_seconds(end).alias("ended_at"),
        timestamp_seconds(end + quiet_buckets * QUARTER_HOUR).alias("settled_at"),
        ((end - start) / MINUTE).cast("long").alias("minutes"),
        when(bool_or("is_down"), OUTAGE).otherwise(initial_kind).alias("kind"),
        min_by("lead_metric", ts).alias("lead_metric"),
        array_join(metrics, ", ").alias("metrics"),
        F.sum("signals").alias("signals"),
        F.max("deviation").alias("peak_deviation"),
    )
    return incidents.drop("session_window")


def messages(incidents: DataFrame) -> DataFrame:
    """Format each incident as an outbox message with ``key``, ``ts`` and ``text``."""
    text = format_string(
        "Incident: %s from %s to %s UTC (%s minutes)\nLed by: %s\nMetrics: %s",
        *(
            "kind",
            _format_timestamp("started_at"),
            _format_timestamp("ended_at"),
            "minutes",
            "lead_metric",
            "metrics",
        ),
    )
    key = _format_timestamp("started_at").alias("key")
    ts = col("started_at").alias("ts")
    return incidents.select(key, ts, text.alias("text"))


def _format_timestamp(timestamp_col: str) -> Column:
    return concat_ws(
        " ", utc_date(timestamp_col).cast("string"), format_time_of_day(timestamp_col)
    )
