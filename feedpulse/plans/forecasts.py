"""Jobs that build hourly feed load series per segment, fit models and forecast 30 days ahead."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, isnull, lit

from feedpulse.execution import materialize, resolve_output_dir
from feedpulse.functions.times import as_utc, add_hours, timestamp_literal
from feedpulse.operators import (
    backtest,
    conformal,
    forecast,
    posterior,
    scenario,
    series,
)
from feedpulse.operators.structure import (
    CANDIDATE_KEYS,
    SEASON_HOURS,
    TREND_FORMS,
    CandidateGrid,
)
from feedpulse.periods import DateRange, get_training_range
from feedpulse.plans import defaults
from feedpulse.plans.inputs import LOAD_ATTRIBUTES, read_channel_load, read_segment_load
from feedpulse.sinks.tables import read_result, store_result
from feedpulse.sources.tables import read_feed

__all__ = [
    "hourly_load_series",
    "hourly_load_summary",
    "damped_trend_states",
    "forecast_fit",
    "forecast_predict",
    "forecast_calibrated_bounds",
    "forecast_structure_study",
    "forecast_components",
    "forecast_daily_peaks",
    "forecast_vs_actual",
    "campaign_load_scenario",
    "load_noise_fit",
    "forecast_posterior_draws",
    "chain_diagnostics",
    "posterior_forecast",
    "posterior_components",
    "posterior_noise_study",
    "load_forecast_study",
]

_SERIES_KEYS = ["series"]
_PREDICTION_COLUMNS = ("prediction", "prediction_5", "prediction_95")


def hourly_load_series(
    spark: SparkSession, data_dir: str, *, days: DateRange = defaults.HISTORY
) -> DataFrame:
    """Build gap-filled hourly series of feed actions per segment, with hour index and z-score."""
    load = series.compute_hourly_load(read_feed(spark, data_dir), days, LOAD_ATTRIBUTES)
    return series.with_z_scores(load)


def hourly_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly load per channel and OS: time range, mean, standard deviation and peak."""
    return series.summarize_load(read_feed(spark, data_dir), by=["source", "os"])


def damped_trend_states(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    level_weight: float = 0.2,
    slope_weight: float = 0.05,
    season_weight: float = 0.1,
) -> DataFrame:
    """Return each hour's one-step-ahead prediction and state for the given smoothing weights."""
    weights = (level_weight, slope_weight, season_weight)
    return forecast.compute_smoothing_states(
        read_segment_load(spark, data_dir, days), _SERIES_KEYS, weights
    )


def forecast_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    damping: float = forecast.DAMPING,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the load model for each segment and write the models to ``load_models``."""
    models = forecast.fit(
        read_segment_load(spark, data_dir, days), _SERIES_KEYS, [damping]
    )
    stored_models = store_result(
        models, f"{resolve_output_dir(spark, output_dir)}/load_models", days
    )
    return stored_models.drop("start", "damping")


def forecast_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
    models_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast hourly load per segment with 5% and 95% bounds and write ``segment_forecast``.

    If ``models_dir`` is set, reuses the models that ``forecast_fit`` wrote there for the same
    ``days`` and does not read the logs.
    """
    if models_dir is None:
        models = forecast.fit(read_segment_load(spark, data_dir, days), _SERIES_KEYS)
    else:
        models = read_result(spark, f"{models_dir}/load_models", days)
    predictions = forecast.predict(models, _SERIES_KEYS, seed, horizon)
    path = f"{resolve_output_dir(spark, output_dir)}/segment_forecast"
    return store_result(
        predictions.select("series", "ts", "hours_ahead", *_PREDICTION_COLUMNS),
        path,
        days,
    )


def forecast_calibrated_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
    level: float = 0.9,
    horizon: int = forecast.HORIZON,
    design: backtest.BacktestConfig = backtest.BacktestConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each segment with conformal prediction intervals and write ``calibrated_forecast``.

    Returns the backtest folds, each with intervals calibrated on the other folds' errors, and the
    forecast as the last fold. ``coverage`` is the empirical coverage of those intervals. It only
    applies within the backtest horizon; increase the horizon in ``design`` to validate further.
    """
    days = design.check(get_training_range(history_start, run_date))
    load = materialize(read_segment_load(spark, data_dir, days))
    predictions = conformal.with_prediction_intervals(
        conformal.backtest_and_forecast(load, design, horizon), level
    )
    future = predictions.filter(isnull("actual")).drop("fold", "actual", "inside")
    path = f"{resolve_output_dir(spark, output_dir)}/calibrated_forecast"
    store_result(future.withColumn("level", lit(level)), path, run_date)
    return predictions


def forecast_structure_study(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
    season_hours: Sequence[int] = SEASON_HOURS,
    trend_forms: Sequence[str] = TREND_FORMS,
    horizon: int = forecast.HORIZON,
    design: backtest.BacktestConfig = backtest.BacktestConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search the seasonal period and trend type for total load and for each OS and channel.

    Every combination is backtested on the same rolling folds, and the lowest SMAPE is selected.
    Writes all scores to ``structure_scores`` and the selected forecasts to ``structure_forecast``.
    Returns every candidate's forecast with its score.
    """
    days = design.check(get_training_range(history_start, run_date))
    candidates = CandidateGrid(season_hours, trend_forms, design)
    load = materialize(read_segment_load(spark, data_dir, days, ("os", "source")))
    output_root = resolve_output_dir(spark, output_dir)
    scores = store_result(
        candidates.scores(load), f"{output_root}/structure_scores", run_date
    )
    predictions = materialize(
        candidates.forecasts(load, horizon).join(scores, CANDIDATE_KEYS)
    )
    store_result(
        predictions.filter("chosen").drop("chosen"),
        f"{output_root}/structure_forecast",
        run_date,
    )
    return predictions


def forecast_components(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    horizon: int = forecast.HORIZON,
) -> DataFrame:
    """Decompose each segment's forecast into trend and daily seasonality, adding the mean trend."""
    predictions = forecast.point_forecast(
        forecast.fit(read_segment_load(spark, data_dir, days), _SERIES_KEYS), horizon
    )
    components = predictions.select(
        "series", "ts", "prediction", "trend", "seasonality"
    )
    return forecast.with_mean_trend(components, _SERIES_KEYS)


def forecast_daily_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return daily forecast peaks, their upper bounds and the observed peak, to plan capacity."""
    load = read_segment_load(spark, data_dir, days).withColumn(
        "observed_peak", array_max("counts")
    )
    group_keys = ["series", "observed_peak"]
    predictions = forecast.predict(
        forecast.fit(load, group_keys), _SERIES_KEYS, seed, horizon
    )
    return forecast.find_daily_peaks(predictions, group_keys).select(
        "series",
        "forecast_date",
        "peak_prediction",
        "peak_ts",
        "peak_upper",
        "observed_peak",
    )


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    forecast_dir: str | None = None,
    check_time: datetime = defaults.POLL_TIME,
    days: DateRange = defaults.HISTORY,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare a stored load forecast with actuals for the hours completed by ``check_time``.

    Evaluates, without refitting, the forecast that ``forecast_predict`` trained on ``days`` and
    wrote to ``forecast_dir``. If ``forecast_dir`` is not set, the forecast is generated first.
    """
    if forecast_dir is None:
        predictions = forecast_predict(spark, data_dir, days=days, seed=seed)
    else:
        predictions = read_result(spark, f"{forecast_dir}/segment_forecast", days)
    forecast_start = days.last + timedelta(days=1)
    evaluation_range = DateRange(
        forecast_start, max(forecast_start, as_utc(check_time).date())
    )
    load = series.compute_hourly_load(
        read_feed(spark, data_dir), evaluation_range, LOAD_ATTRIBUTES
    )
    return backtest.evaluate_forecast(
        predictions.filter(add_hours("ts", 1) <= timestamp_literal(check_time)), load
    )


def campaign_load_scenario(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
    campaign: DateRange = defaults.CAMPAIGN_WEEK,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Forecast each segment's load with and without a future campaign, for capacity planning.

    ``observed_excess`` is the increase in hourly actions during the past ``campaign`` compared
    with the weeks before and after it.
    """
    days = get_training_range(history_start, run_date)
    if campaign.first < days.first or campaign.last > days.last or campaign == days:
        raise ValueError(
            f"the history {days} must hold the campaign {campaign} and a day more"
        )
    load = series.compute_hourly_load(read_feed(spark, data_dir), days, LOAD_ATTRIBUTES)
    return scenario.forecast_campaign_scenarios(load, campaign, seed, horizon)


def load_noise_fit(
    spark: SparkSession, data_dir: str, *, days: DateRange = defaults.HISTORY
) -> DataFrame:
    """Fit the load model with Student-t noise and return each historical hour's tail probability.

    A small ``tail_p`` indicates a spike or an outage. The heavy-tailed noise makes the fit robust
    to these outliers.
    """
    return forecast.compute_anomaly_scores(
        read_segment_load(spark, data_dir, days), _SERIES_KEYS
    )


def forecast_posterior_draws(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the Bayesian load model to total and per-channel load and write ``load_posterior``.

    Runs four chains with 4,000 warm-up and 2,000 retained draws in total. Parameters are in z-score
    units, so constant series, whose z-scores are undefined, are excluded.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/load_posterior"
    return store_result(
        _sample_posterior(spark, data_dir, days, seed, None), path, days
    )


def chain_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    parameter: str = "noise_scale",
    seed: int = defaults.SEED,
    models_dir: str | None = None,
) -> DataFrame:
    """Check convergence of the Bayesian load model's chains using split R-hat.

    If ``models_dir`` is set, checks the draws that ``forecast_posterior_draws`` wrote there.
    """
    return posterior.compute_split_r_hat(
        _sample_posterior(spark, data_dir, days, seed, models_dir),
        _SERIES_KEYS,
        parameter,
    )


def posterior_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
    models_dir: str | None = None,
) -> DataFrame:
    """Forecast with the Bayesian load model, whose intervals account for parameter uncertainty.

    If ``models_dir`` is set, reuses the draws that ``forecast_posterior_draws`` wrote there.
    """
    predictions = posterior.predict(
        _sample_posterior(spark, data_dir, days, seed, models_dir),
        _SERIES_KEYS,
        seed,
        horizon,
    )
    return predictions.select(
        "series", "ts", "series_mean", "series_sd", "prediction_z", *_PREDICTION_COLUMNS
    )


def posterior_components(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = defaults.HISTORY,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
    models_dir: str | None = None,
) -> DataFrame:
    """Decompose the Bayesian load forecast into trend and daily seasonality, in action counts.

    If ``models_dir`` is set, reuses the draws that ``forecast_posterior_draws`` wrote there.
    """
    predictions = posterior.predict(
        _sample_posterior(spark, data_dir, days, seed, models_dir),
        _SERIES_KEYS,
        seed,
        horizon,
    )
    return predictions.select("series", "ts", "prediction", "trend", "seasonality")


def posterior_noise_study(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
    horizon: int = forecast.HORIZON,
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the severity of spikes and outages using the Bayesian model with Student-t noise.

    Fits total and per-channel load, skipping constant series. Lower ``noise_df`` means heavier
    tails; above about 30 the noise is effectively normal. Writes the draws of all parameters to
    ``student_posterior``, and the forecast in action counts, with 5% and 95% bounds, to
    ``student_forecast``. Returns the draws and split R-hat of both noise parameters.
    """
    days = get_training_range(history_start, run_date)
    output_root = resolve_output_dir(spark, output_dir)
    load = posterior.drop_constant_series(read_channel_load(spark, data_dir, days))
    draws = posterior.sample(load, _SERIES_KEYS, seed, student_noise=True)
    draws = store_result(draws, f"{output_root}/student_posterior", run_date)
    predictions = posterior.predict(draws, _SERIES_KEYS, seed, horizon).select(
        "series", "ts", *_PREDICTION_COLUMNS
    )
    store_result(predictions, f"{output_root}/student_forecast", run_date)

    noise_draws = draws.select("series", "chain", "draw", "noise_scale", "noise_df")
    for parameter in ("scale", "df"):
        r_hat_by_series = posterior.compute_split_r_hat(
            draws, _SERIES_KEYS, f"noise_{parameter}"
        ).groupBy(*_SERIES_KEYS)
        noise_draws = noise_draws.join(
            r_hat_by_series.agg(F.max("r_hat").alias(f"{parameter}_r_hat")),
            _SERIES_KEYS,
        )
    return noise_draws


def load_forecast_study(
    spark: SparkSession,
    data_dir: str,
    *,
    history_start: date = defaults.HISTORY_START,
    run_date: date = defaults.RUN_DATE,
    horizon: int = forecast.HORIZON,
    design: backtest.BacktestConfig = backtest.BacktestConfig(),
    seed: int = defaults.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest both models and forecast total hourly load with the better one.

    Training data ends two days before ``run_date``, and the logs are read once. Writes diagnostics
    to ``damping_scores``, ``model_scores`` and ``chain_convergence``, the forecast to
    ``load_forecast``, and the daily peaks with the mean trend to ``load_peaks``.
    """
    days = design.check(get_training_range(history_start, run_date))
    output_root = resolve_output_dir(spark, output_dir)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store_result(df, f"{output_root}/{name}", run_date)

    load = materialize(read_segment_load(spark, data_dir, days, attributes=()))
    write_table("damping_scores", backtest.tune_damping(load, design))
    model_scores = write_table(
        "model_scores", backtest.choose_model(load, design, seed)
    )
    draws = materialize(posterior.sample(load, _SERIES_KEYS, seed))
    write_table(
        "chain_convergence",
        posterior.compute_split_r_hat(draws, _SERIES_KEYS, "noise_scale"),
    )

    best_model = model_scores.filter("chosen").first()
    if best_model.model == backtest.POINT_MODEL:
        predictions = forecast.predict(
            forecast.fit(load, _SERIES_KEYS), _SERIES_KEYS, seed, horizon
        )
    else:
        predictions = posterior.predict(draws, _SERIES_KEYS, seed, horizon)
    model_columns = (
        lit(best_model.model).alias("model"),
        lit(best_model.smape).alias("backtest_smape"),
    )
    predictions = predictions.select(
        "ts", *model_columns, *_PREDICTION_COLUMNS, "trend", "seasonality"
    )
    predictions = write_table("load_forecast", predictions)
    with_trend = forecast.with_mean_trend(predictions, ["model"])
    write_table(
        "load_peaks", forecast.find_daily_peaks(with_trend, ["model", "mean_trend"])
    )
    return predictions


def _sample_posterior(
    spark: SparkSession,
    data_dir: str,
    days: DateRange,
    seed: int,
    models_dir: str | None,
) -> DataFrame:
    if models_dir is not None:
        return read_result(spark, f"{models_dir}/load_posterior", days)
    return posterior.sample(
        posterior.drop_constant_series(read_channel_load(spark, data_dir, days)),
        _SERIES_KEYS,
        seed,
    )
