"""Load model backtesting: folds, out-of-sample predictions, scoring, tuning and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from feedpulse.execution import materialize
from feedpulse.operators import backtest, forecast
from feedpulse.operators.backtest import FOLD_KEYS, BacktestConfig
from feedpulse.operators.series import HOURS_PER_DAY
from feedpulse.periods import DateRange
from feedpulse.plans import defaults
from feedpulse.plans.inputs import read_channel_load, read_segment_load

__all__ = [
    "backtest_splits",
    "seasonal_naive_scores",
    "backtest_predictions",
    "backtest_scores",
    "posterior_backtest_scores",
    "backtest_error_by_horizon",
    "damping_grid_search",
    "forecast_model_selection",
]


def backtest_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
) -> DataFrame:
    """Split each hourly series into rolling-window and expanding-window train/test folds."""
    window_types = (backtest.ROLLING, backtest.EXPANDING)
    load_df = read_segment_load(spark, data_dir, design.check(days))
    return backtest.describe_folds(backtest.folds(load_df, design, window_types))


def seasonal_naive_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
) -> DataFrame:
    """Score the seasonal naive baseline, which repeats the last training day."""
    folds_df = backtest.folds(
        read_segment_load(spark, data_dir, design.check(days)), design
    )
    return backtest.scores(backtest.held_out(folds_df), FOLD_KEYS, predicted="naive")


def backtest_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Refit the load model on every rolling fold of every series, and predict the test hours."""
    folds_df = _build_rolling_folds(spark, data_dir, days, design)
    forecast_df = forecast.predict(
        forecast.fit(folds_df, FOLD_KEYS), FOLD_KEYS, seed, design.horizon
    )
    return backtest.with_actuals(forecast_df, folds_df).select(
        *FOLD_KEYS, "ts", "actual", "prediction", "prediction_5", "prediction_95"
    )


def backtest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
) -> DataFrame:
    """Compute six error metrics per series and fold for the load model's rolling backtest."""
    folds_df = _build_rolling_folds(spark, data_dir, days, design)
    forecast_df = backtest.with_actuals(
        backtest.predict_point(folds_df, design), folds_df
    )
    return backtest.scores(forecast_df, FOLD_KEYS)


def posterior_backtest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Score the Bayesian load model's rolling backtest, overall and per channel."""
    folds_df = backtest.folds(
        materialize(read_channel_load(spark, data_dir, design.check(days))), design
    )
    forecast_df = backtest.with_actuals(
        backtest.predict_bayesian(folds_df, design, seed), folds_df
    )
    test_actions_df = backtest.describe_folds(folds_df).select(
        *FOLD_KEYS, "test_actions"
    )
    return test_actions_df.join(
        backtest.scores(forecast_df, FOLD_KEYS), list(FOLD_KEYS)
    )


def backtest_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(horizon=forecast.HORIZON),
) -> DataFrame:
    """Compute backtest error per day of the horizon, to show how far ahead forecasts are reliable.

    The ``folds`` column is the number of forecasts aggregated into each row.
    """
    folds_df = _build_rolling_folds(spark, data_dir, days, design)
    forecast_df = backtest.with_actuals(
        backtest.predict_point(folds_df, design), folds_df
    )
    days_ahead = (
        ceil(col("hours_ahead") / HOURS_PER_DAY).cast("int").alias("days_ahead")
    )
    return forecast_df.groupBy("series", days_ahead).agg(
        (F.max("fold") + 1).alias("folds"),
        backtest.smape().alias("smape"),
        backtest.smape("naive").alias("naive_smape"),
    )


def damping_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
    dampings: Sequence[float] = backtest.DAMPINGS,
) -> DataFrame:
    """Grid search the trend damping factor by backtest SMAPE, overall and per OS and channel."""
    load_df = materialize(
        read_segment_load(spark, data_dir, design.check(days), ("os", "source"))
    )
    return backtest.tune_damping(load_df, design, dampings)


def forecast_model_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    design: BacktestConfig = BacktestConfig(),
    seed: int = defaults.SEED,
) -> DataFrame:
    """Select between the point-estimate and Bayesian models, overall and per channel."""
    load_df = materialize(read_channel_load(spark, data_dir, design.check(days)))
    return backtest.choose_model(load_df, design, seed)


def _build_rolling_folds(
    spark: SparkSession, data_dir: str, days: DateRange, design: BacktestConfig
) -> DataFrame:
    return backtest.folds(
        materialize(read_segment_load(spark, data_dir, design.check(days))), design
    )
