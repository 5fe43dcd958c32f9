"""Histogram bin counts for distribution plots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    try_divide,
    width_bucket,
)

from feedpulse.execution import broadcast_if_small, union_by_name
from feedpulse.functions.metrics import members
from feedpulse.operators.experiment_plans import ExperimentPlans

BINS = 20


def ctr_histogram(
    units: DataFrame, plans: ExperimentPlans, bins: int = BINS
) -> DataFrame:
    """Count units per equal-width CTR bin from 0 to 1 for every arm, including empty bins.

    Integer division prevents a ratio on a bin edge from being rounded into the lower bin. Ratios of
    1 or more go to the last bin, and units without views are excluded.
    """
    arm_keys = ["experiment", "exp_group"]
    ctr_bin = least(expr(f"{bins:d} * likes DIV views"), lit(bins - 1)).cast("int")
    counts = (
        units.filter(col("views") > 0)
        .groupBy(*arm_keys, ctr_bin.alias("bin"))
        .agg(count("*").alias("units"))
    )
    grid = (
        plans.arms()
        .select(*arm_keys, _explode_bins(bins))
        .withColumn("bin_low", col("bin") / bins)
    )
    filled = grid.join(counts, [*arm_keys, "bin"], "left").fillna(0, subset=["units"])
    total_units = F.sum("units").over(Window.partitionBy(*arm_keys))
    return filled.withColumn("share", try_divide("units", total_units))


def build_p_value_histogram(tests: DataFrame, bins: int = BINS) -> DataFrame:
    """Count tests per equal-width p-value bin, including empty bins; uniform under the null hypothesis."""
    counts = (
        tests.filter(col("p_value").isNotNull())
        .groupBy(_bin_index(col("p_value"), lit(0.0), lit(1.0), bins))
        .agg(count("*").alias("tests"))
    )
    grid = tests.sparkSession.range(1).select(_explode_bins(bins))
    grid = grid.withColumn("bin_low", col("bin") / bins)
    return grid.join(counts, "bin", "left").fillna(0, subset=["tests"])


def build_arm_histograms(
    samples: Mapping[str, DataFrame], plans: ExperimentPlans, bins: int = 50
) -> DataFrame:
    """Build per-arm histograms. ``samples`` maps each metric to a DataFrame with a column of that name.

    Both arms of an experiment share equal-width bins from the metric's minimum to its maximum, so
    they can be overlaid. Empty bins are omitted. Input rows may be cohorts, weighted by ``members``,
    and each DataFrame is read twice.
    """
    range_keys = ["experiment", "metric"]
    id_cols = ["experiment", "exp_group", "members"]
    values = union_by_name(
        *(
            df.withColumn("members", members(df)).unpivot(
                id_cols, metric, "metric", "value"
            )
            for metric, df in samples.items()
        )
    ).filter(col("value").isNotNull())
    ranges = values.groupBy(*range_keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = col("low")
    high = col("high")
    bin_index = col("bin")
    return (
        values.join(broadcast_if_small(ranges, plans.count * len(samples)), range_keys)
        .groupBy(
            *range_keys,
            "exp_group",
            low,
            high,
            _bin_index(col("value"), low, high, bins),
        )
        .agg(F.sum("members").alias("count"))
        .select(
            *range_keys,
            "exp_group",
            bin_index,
            (low + (high - low) * bin_index / bins).alias("bin_low"),
            (low + (high - low) * (bin_index + 1) / bins).alias("bin_high"),
            "count",
        )
    )


def _explode_bins(bins: int) -> Column:
    return explode(sequence(lit(0), lit(bins - 1))).alias("bin")


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index. ``high`` maps to the last bin, and a zero-width range to the first."""
    bin_number = coalesce(width_bucket(value, low, high, bins), lit(1))
    return (least(bin_number, lit(bins)) - 1).cast("int").alias("bin")
