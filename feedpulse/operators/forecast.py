"""Point-estimate model fitting and forecasting for many hourly series.

The input has one row per series, as returned by ``series.collect_series``, keyed by the ``by`` columns.
Each model is also a single row, so it can be persisted and point forecasts are plain column expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    element_at,
    explode,
    get,
    lit,
    log1p,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from feedpulse.functions.hashing import derive_seed
from feedpulse.functions.tails import student_t_p_value
from feedpulse.functions.times import add_hours, utc_date
from feedpulse.models import damped_trend, student_noise
from feedpulse.tasks import Columns, Task, map_task_batches, map_tasks

# Defaults for local trend damping, the horizon in hours, and the number of paths simulated for bounds.
DAMPING = 0.8
HORIZON = 30 * 24
DRAWS = 1000

PARAMETER_SCHEMA = (
    "intercept double, slope double, level double, local_slope double, season array<double>, "
    "level_weight double, slope_weight double, season_weight double, noise_scale double"
)
MODEL_SCHEMA = f"hours int, damping double, {PARAMETER_SCHEMA}, fit_mae double"

# Optional per-series model settings. The defaults are daily seasonality and a linear trend.
STRUCTURE_COLUMNS = ("season_hours", "trend_form")


def compute_smoothing_states(
    series: DataFrame,
    by: Sequence[str],
    weights: Sequence[float],
    damping: float = DAMPING,
) -> DataFrame:
    """Compute hourly one-step-ahead predictions and states for given level, slope and season weights."""

    def smooth_series(task: Task) -> Columns:
        states = damped_trend.trace_states(task.counts, damping, weights)
        return {
            "hour_index": np.arange(len(task.counts)),
            "actual": task.counts,
            **states,
        }

    state_schema = (
        "actual bigint, fitted double, level double, local_slope double, season double"
    )
    hourly_states = map_tasks(
        series, [*by, "start"], smooth_series, f"hour_index int, {state_schema}"
    )
    ts = add_hours("start", col("hour_index")).alias("ts")
    return hourly_states.select(
        *by, ts, "actual", "fitted", "level", "local_slope", "season"
    )


def fit(
    series: DataFrame, by: Sequence[str], dampings: Sequence[float] = (DAMPING,)
) -> DataFrame:
    """Fit one model per series and damping. Equal-length series share one pass of the recurrence.

    Any ``STRUCTURE_COLUMNS`` included in ``by`` set each model's season length and global trend form.
    """
    if not all(0 <= damping < 1 for damping in dampings):
        raise ValueError(f"damping must be at least 0 and below 1, not {dampings}")

    key_cols = [*by, "start"]
    setting_cols = [name for name in STRUCTURE_COLUMNS if name in by]
    fit_batch = _batch_by_length(
        partial(damped_trend.fit, dampings=dampings), setting_cols
    )
    return map_task_batches(
        series.select(*key_cols, "counts"),
        key_cols,
        fit_batch,
        MODEL_SCHEMA,
        setting_cols,
    )


def compute_anomaly_scores(
    series: DataFrame, by: Sequence[str], damping: float = DAMPING
) -> DataFrame:
    """Compute the tail probability of each hour after the first day, under a fit with Student-t noise."""
    key_cols = [*by, "start"]
    fit_batch = _batch_by_length(lambda counts: student_noise.fit(counts, damping))
    output_schema = "hour_index int, actual bigint, fitted double, noise_scale double, noise_df double"
    residual = col("actual") - col("fitted")
    return map_task_batches(
        series.select(*key_cols, "counts"), key_cols, fit_batch, output_schema
    ).select(
        *by,
        add_hours("start", col("hour_index")).alias("ts"),
        "actual",
        "fitted",
        residual.alias("residual"),
        "noise_scale",
        "noise_df",
        student_t_p_value(residual / col("noise_scale"), col("noise_df")).alias(
            "tail_p"
        ),
    )


def point_forecast(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast ``horizon`` hours per model, with ``prediction`` as ``trend`` plus ``seasonality``."""
    if horizon < 1:
        raise ValueError("a forecast covers at least one hour")
    hours_ahead = col("hours_ahead")
    damping = col("damping")
    hour_index = col("hours") - 1 + hours_ahead
    damping_sum = damping * (1 - damping**hours_ahead) / (1 - damping)
    local_trend = col("level") + damping_sum * col("local_slope")
    # A flat trend is treated as a linear trend with a slope of 0.
    is_loglinear = (
        col("trend_form") == "loglinear"
        if "trend_form" in models.columns
        else lit(False)
    )
    trend_basis = when(is_loglinear, log1p(hour_index / damped_trend.PERIOD)).otherwise(
        hour_index
    )
    global_trend = col("intercept") + col("slope") * trend_basis
    components = {
        "ts": add_hours("start", hour_index),
        "global_trend": global_trend,
        "local_trend": local_trend,
        "trend": global_trend + local_trend,
        "seasonality": get("season", hour_index % size("season")),
    }
    return (
        models.withColumn("hours_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumns(components)
        .withColumn("prediction", col("trend") + col("seasonality"))
    )


def predict(
    models: DataFrame,
    by: Sequence[str],
    seed: int,
    horizon: int = HORIZON,
    draws: int = DRAWS,
) -> DataFrame:
    """Return ``point_forecast`` with ``prediction_5`` and ``prediction_95`` bounds from simulated paths."""

    def simulate_bounds(model: Task) -> Columns:
        weights = (model.level_weight, model.slope_weight, model.season_weight)
        shocks = np.random.default_rng(model.seed).normal(
            0, model.noise_scale, (horizon, draws)
        )
        paths = damped_trend.simulate_noise_paths(model.damping, weights, shocks)
        lower, upper = np.quantile(paths, [0.05, 0.95], axis=1)
        return {
            "below": np.minimum(lower, 0)[None],
            "above": np.maximum(upper, 0)[None],
        }

    tasks = models.withColumn("seed", derive_seed(seed, *by))
    models_with_bounds = map_tasks(
        tasks,
        models.columns,
        simulate_bounds,
        "below array<double>, above array<double>",
    )
    prediction = col("prediction")
    hours_ahead = col("hours_ahead")
    return point_forecast(models_with_bounds, horizon).withColumns(
        {
            "prediction_5": prediction + element_at("below", hours_ahead),
            "prediction_95": prediction + element_at("above", hours_ahead),
        }
    )


def with_mean_trend(forecast: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each series' mean trend over the whole horizon."""
    return forecast.withColumn("mean_trend", avg("trend").over(Window.partitionBy(*by)))


def find_daily_peaks(forecast: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each forecast day's peak hour (the earliest on ties) and its maximum upper bound."""
    return forecast.groupBy(*by, utc_date("ts").alias("forecast_date")).agg(
        F.max("prediction").alias("peak_prediction"),
        min_by("ts", struct(-col("prediction"), "ts")).alias("peak_ts"),
        F.max("prediction_95").alias("peak_upper"),
    )


def _batch_by_length(
    func: Callable[..., Columns], setting_cols: Sequence[str] = ()
) -> Callable[[list[Task]], list[Columns]]:
    """Wrap ``func`` to run on one matrix of series per group of tasks with equal length and settings."""

    def run_batch(tasks: list[Task]) -> list[Columns]:
        groups, results = defaultdict(list), {}
        for index, task in enumerate(tasks):
            groups[len(task.counts), tuple(map(vars(task).get, setting_cols))].append(
                index
            )
        for (_, setting_values), indices in groups.items():
            counts = np.stack([tasks[index].counts for index in indices])
            columns = func(counts, **dict(zip(setting_cols, setting_values)))
            for row, index in enumerate(indices):
                results[index] = {name: values[row] for name, values in columns.items()}
        return [results[index] for index in range(len(tasks))]

    return run_batch
