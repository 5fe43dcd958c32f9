"""Bayesian fits and forecasts of many hourly series, with one task per series and chain."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    ntile,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
)
from pyspark.sql.types import StructType

from feedpulse.functions.arrays import array_mean, array_sd
from feedpulse.functions.hashing import derive_seed
from feedpulse.functions.times import add_hours
from feedpulse.models import bayesian_trend, heavy_tails
from feedpulse.operators.forecast import DAMPING, HORIZON, PARAMETER_SCHEMA
from feedpulse.tasks import Columns, Task, map_tasks

# Warm-up and retained draw counts are totals, split evenly across the MCMC chains.
CHAINS = 4
WARMUP_DRAWS = 4000
RETAINED_DRAWS = 2000

R_HAT_THRESHOLD = 1.1

_SERIES_COLUMNS = ("start", "hours", "damping", "series_mean", "series_sd")


def drop_constant_series(series: DataFrame) -> DataFrame:
    """Drop constant series, whose z-scores are undefined."""
    return series.filter(array_min("counts") < array_max("counts"))


def sample(
    series: DataFrame,
    by: Sequence[str],
    seed: int,
    chains: int = CHAINS,
    warmup_draws: int = WARMUP_DRAWS,
    retained_draws: int = RETAINED_DRAWS,
    damping: float = DAMPING,
    student_noise: bool = False,
) -> DataFrame:
    """Sample the posterior: one row per series, ``chain`` and ``draw``, in z-score units.

    Each series is standardized using only its own values, so no future data leaks into a backtest
    fold. With ``student_noise``, the noise degrees of freedom are also sampled, as ``noise_df``.
    """
    draws_per_chain = retained_draws // chains
    model = heavy_tails if student_noise else bayesian_trend
    output_schema = (
        f"draw int, {PARAMETER_SCHEMA}{', noise_df double' if student_noise else ''}"
    )

    def run_chain(task: Task) -> Columns:
        z_scores = (task.counts - task.series_mean) / (task.series_sd or 1.0)
        rng = np.random.default_rng(task.seed)
        chain = model.sample_chain(
            z_scores, damping, warmup_draws // chains, draws_per_chain, rng
        )
        return {"draw": np.arange(1, draws_per_chain + 1), **chain}

    counts = col("counts")
    tasks = (
        series.select(*by, "start", counts, array_mean(counts).alias("series_mean"))
        .withColumns({"hours": size(counts), "damping": lit(damping)})
        .withColumn("series_sd", array_sd(counts, col("series_mean")))
        .withColumn("chain", explode(sequence(lit(1), lit(chains))))
        .withColumn("seed", derive_seed(seed, *by, "chain"))
    )
    return map_tasks(tasks, [*by, *_SERIES_COLUMNS, "chain"], run_chain, output_schema)


def predict(
    draws: DataFrame, by: Sequence[str], seed: int, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the median and interval of hourly counts, including parameter uncertainty."""

    def forecast_series(task: Task) -> Columns:
        return bayesian_trend.predict(task, horizon, np.random.default_rng(task.seed))

    parameters = [
        *StructType.fromDDL(PARAMETER_SCHEMA).names,
        *{"noise_df"} & set(draws.columns),
    ]
    sorted_draws = sort_array(collect_list(struct("chain", "draw", *parameters)))
    group_keys = [*by, *_SERIES_COLUMNS]
    tasks = (
        draws.groupBy(*group_keys)
        .agg(*(sorted_draws[name].alias(name) for name in parameters))
        .withColumns({"season": flatten("season"), "seed": derive_seed(seed, *by)})
    )
    output_schema = "hours_ahead int, prediction_z double, low_z double, high_z double, season_z double"
    mean = col("series_mean")
    sd = col("series_sd")
    rescaled_columns = {
        "ts": add_hours("start", col("hours") - 1 + col("hours_ahead")),
        "prediction": col("prediction_z") * sd + mean,
        "prediction_5": col("low_z") * sd + mean,
        "prediction_95": col("high_z") * sd + mean,
        "seasonality": col("season_z") * sd,
    }
    forecast = map_tasks(tasks, group_keys, forecast_series, output_schema).withColumns(
        rescaled_columns
    )
    return forecast.withColumn("trend", col("prediction") - col("seasonality"))


def compute_split_r_hat(
    draws: DataFrame, by: Sequence[str], parameter: str
) -> DataFrame:
    """Compute a parameter's mean and variance per half-chain, and its split R-hat per series.

    R-hat approaches 1 when the between-half variance is small relative to the within-half variance.
    """
    half = ntile(2).over(Window.partitionBy(*by, "chain").orderBy("draw"))
    half_chain_stats = (
        draws.withColumn("half", half)
        .groupBy(*by, "chain", "half")
        .agg(
            count("*").cast("int").alias("draws"),
            avg(parameter).alias("draw_mean"),
            var_samp(parameter).alias("draw_var"),
        )
    )
    # Order the window so floating-point sums are deterministic and seeded runs reproduce exactly.
    series_window = Window.partitionBy(*by).orderBy("chain", "half")
    series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    between_var = var_samp("draw_mean").over(series_window)
    within_var = avg("draw_var").over(series_window)
    r_hat = sqrt(1 - 1 / col("draws") + try_divide(between_var, within_var))
    return half_chain_stats.withColumn("r_hat", r_hat).withColumn(
        "converged", col("r_hat") <= R_HAT_THRESHOLD
    )
