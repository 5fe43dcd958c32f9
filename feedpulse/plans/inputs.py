"""Readers for the prepared inputs shared across job modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedpulse.functions.segments import CHANNELS, ALL_SEGMENT
from feedpulse.operators import anomalies, audience, series
from feedpulse.operators.experiment_plans import ExperimentPlans
from feedpulse.periods import DateRange
from feedpulse.sources.schemas import ALERT_RULES, EXPERIMENT_PLANS
from feedpulse.sources.tables import read_feed, read_logs, read_table

LOAD_ATTRIBUTES = ("os", "source", "age")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the feed and message logs."""
    return audience.union_events(*read_logs(spark, data_dir))


def read_plans(spark: SparkSession, data_dir: str) -> ExperimentPlans:
    """Read the experiment plans."""
    return ExperimentPlans.measure(read_table(spark, data_dir, EXPERIMENT_PLANS))


def read_rules(spark: SparkSession, data_dir: str) -> list[anomalies.Rule]:
    """Read the alert rules, at most one per monitored metric."""
    return anomalies.parse_rules(read_table(spark, data_dir, ALERT_RULES))


def read_segment_load(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange,
    attributes: Sequence[str] = LOAD_ATTRIBUTES,
) -> DataFrame:
    """Return the collected hourly load series for all users and for each attribute value."""
    return series.collect_series(
        series.compute_hourly_load(read_feed(spark, data_dir), date_range, attributes)
    )


def read_channel_load(
    spark: SparkSession, data_dir: str, date_range: DateRange
) -> DataFrame:
    """Return the collected hourly load series for all users and for each acquisition channel."""
    series_names = [ALL_SEGMENT, *(f"source={channel}" for channel in CHANNELS)]
    hourly_load = series.compute_hourly_load(
        read_feed(spark, data_dir), date_range, ["source"], always=series_names
    )
    return series.collect_series(hourly_load.filter(col("series").isin(series_names)))
