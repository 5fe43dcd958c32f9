"""Tests for load forecasting: smoothing equations, parameter recovery, backtests and outputs."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from feedpulse.execution import literal_table, materialize
from feedpulse.models import bayesian_trend
from feedpulse.operators import backtest, forecast, posterior
from feedpulse.periods import DateRange
from feedpulse.plans import backtests, defaults, forecasts, forecasts_sql
from feedpulse.plans.inputs import read_segment_load
from feedpulse.sinks.tables import read_result
from tests.builders import SERIES_START, to_datetime, packed_series
from tests.compare import assert_tables_equal, run_sql, to_pandas

SERIES_KEYS = ["series"]


def synthetic_series(hours: int) -> np.ndarray:
    t = np.arange(hours)
    return 1000 + 0.4 * t + 300 * np.sin(2 * np.pi * t / 24)


def noisy_series(hours: int, seed: int = 1) -> np.ndarray:
    return synthetic_series(hours) + np.random.default_rng(seed).normal(0, 20, hours)


def test_states_match_smoothing_equations(spark, odd_dir):
    states = to_pandas(forecasts.damped_trend_states(spark, odd_dir))
    hourly = to_pandas(run_sql(forecasts_sql.HOURLY_LOAD_SERIES, odd_dir))
    assert (
        states.ts.equals(hourly.ts)
        and states.actual.tolist() == hourly.actions.tolist()
    )
    for _, rows in states.groupby("series"):
        t = np.arange(len(rows))
        level = 0.0
        slope = 0.0
        seasons = [0.0] * 24
        expected = []
        for y, g in zip(rows.actual, np.polyval(np.polyfit(t, rows.actual, 1), t)):
            s, prev_level = seasons[-24], level
            fitted = g + level + 0.8 * slope + s
            level = 0.2 * (y - g - s) + 0.8 * (level + 0.8 * slope)
            slope = 0.05 * (level - prev_level) + 0.95 * 0.8 * slope
            seasons.append(0.1 * (y - g - level) + 0.9 * s)
            expected.append((fitted, level, slope, seasons[-1]))
        actual = rows[["fitted", "level", "local_slope", "season"]]
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_recovers_trend_and_seasonality_regardless_of_end_hour(spark):
    series = packed_series(
        spark, whole_days=noisy_series(720), mid_day=noisy_series(731)
    )
    predictions = to_pandas(
        forecast.predict(
            forecast.fit(series, SERIES_KEYS), SERIES_KEYS, seed=1, horizon=96
        )
    )
    for name, length in (("whole_days", 720), ("mid_day", 731)):
        rows = predictions[predictions.series == name]
        assert rows.ts.iloc[0] == SERIES_START + timedelta(hours=length)
        np.testing.assert_allclose(
            rows.prediction, synthetic_series(length + 96)[length:], atol=15
        )
        future = noisy_series(length + 96)[length:]
        assert (
            0.8
            <= ((rows.prediction_5 <= future) & (future <= rows.prediction_95)).mean()
            <= 0.98
        )


def test_recovers_level_weight_of_random_walk_series(spark):
    errors = np.random.default_rng(2).normal(0, 30, 1500)
    counts = synthetic_series(1500) + errors + 0.4 * (errors.cumsum() - errors)
    model = forecast.fit(packed_series(spark, wandering=counts), SERIES_KEYS).first()
    assert model.level_weight == pytest.approx(0.4, abs=0.07)
    assert model.noise_scale == pytest.approx(30, rel=0.07)


def test_sparse_series_fit_without_affecting_other_series(spark):
    spike = np.where(np.arange(480) == 479, 1e9, 0)
    other_series = {f"copy {i}": noisy_series(480, seed=i) for i in range(20)}
    series = packed_series(
        spark, own=noisy_series(480), zeros=np.zeros(480), spike=spike, **other_series
    )
    models = forecast.fit(series, SERIES_KEYS)
    standalone_model = forecast.fit(
        packed_series(spark, own=noisy_series(480)), SERIES_KEYS
    )
    assert models.where("series = 'own'").collect() == standalone_model.collect()
    predictions = to_pandas(forecast.predict(models, SERIES_KEYS, seed=1, horizon=24))
    assert predictions.prediction.between(
        predictions.prediction_5, predictions.prediction_95
    ).all()
    assert (predictions[predictions.series == "zeros"].prediction_95 == 0).all()


def test_stored_models_forecast_components_and_peaks_are_consistent(
    spark, small_dir, outputs
):
    models = to_pandas(
        forecasts.forecast_fit(spark, small_dir, output_dir=str(outputs))
    )
    assert set(models.hours) == {1560} and set(models.season.map(len)) == {24}
    predictions_df = forecasts.forecast_predict(
        spark, "no logs needed", models_dir=str(outputs)
    )
    assert_tables_equal(predictions_df, forecasts.forecast_predict(spark, small_dir))

    predictions = to_pandas(predictions_df)
    components = to_pandas(forecasts.forecast_components(spark, small_dir))
    assert predictions.ts.min() == to_datetime("2023-09-06") and len(
        predictions
    ) == 720 * len(models)
    assert predictions.prediction.equals(components.prediction)
    trend = components.trend.to_numpy().reshape(-1, 720)
    second_diffs = np.diff(trend, n=2)
    np.testing.assert_allclose(
        second_diffs[:, 1:], 0.8 * second_diffs[:, :-1], atol=1e-9
    )
    np.testing.assert_allclose(components.mean_trend[::720], trend.mean(axis=1))
    assert (
        components.groupby(["series", components.ts.dt.hour]).seasonality.nunique() == 1
    ).all()

    peaks = to_pandas(forecasts.forecast_daily_peaks(spark, small_dir))
    by_day = predictions.groupby(["series", predictions.ts.dt.date])
    assert peaks.peak_upper.tolist() == by_day.prediction_95.max().tolist()
    assert peaks.peak_ts.tolist() == predictions.ts[by_day.prediction.idxmax()].tolist()
    history = to_pandas(run_sql(forecasts_sql.HOURLY_LOAD_SERIES, small_dir))
    assert (
        peaks.observed_peak[::30].tolist()
        == history.groupby("series").actions.max().tolist()
    )


def test_backtest_scores_match_predictions_and_beat_seasonal_naive(spark, sample_dir):
    predictions = to_pandas(backtests.backtest_predictions(spark, sample_dir))
    scores = to_pandas(backtests.backtest_scores(spark, sample_dir))
    naive_scores = to_pandas(backtests.seasonal_naive_scores(spark, sample_dir))
    abs_error = (predictions.actual - predictions.prediction).abs()
    smape_terms = (
        2 * abs_error / (predictions.actual + predictions.prediction.abs())
    ).fillna(0)
    np.testing.assert_allclose(
        scores.mae, abs_error.groupby([predictions.series, predictions.fold]).mean()
    )
    np.testing.assert_allclose(
        scores.smape, smape_terms.groupby([predictions.series, predictions.fold]).mean()
    )

    overall = predictions[predictions.series == "all"]
    assert (
        0.8
        <= overall.actual.between(overall.prediction_5, overall.prediction_95).mean()
        <= 0.97
    )
    assert (
        scores[scores.series == "all"].mae.mean()
        < naive_scores[naive_scores.series == "all"].mae.mean()
    )


def test_high_traffic_forecast_beats_seasonal_naive_with_calibrated_intervals(
    spark, busy_dir
):
    load = materialize(
        read_segment_load(spark, busy_dir, defaults.HISTORY, attributes=())
    )
    folds = backtest.folds(load, backtest.BacktestConfig())
    predictions_df = forecast.predict(
        forecast.fit(folds, backtest.FOLD_KEYS), backtest.FOLD_KEYS, 1, horizon=96
    )
    results = to_pandas(backtest.with_actuals(predictions_df, folds))
    assert (results.actual - results.prediction).abs().sum() < (
        results.actual - results.naive
    ).abs().sum()
    assert (
        0.75
        <= results.actual.between(results.prediction_5, results.prediction_95).mean()
        <= 0.97
    )

    last_day = to_pandas(
        forecast.predict(forecast.fit(load, SERIES_KEYS), SERIES_KEYS, 1).where(
            "hours_ahead > 696"
        )
    )
    interval_width = (last_day.prediction_95 - last_day.prediction_5).mean()
    assert interval_width < 2.5 * np.mean(load.first().counts[-168:])


def test_holdout_data_does_not_leak_into_training(spark):
    config = backtest.BacktestConfig(train=96, step=30, horizon=24)
    counts = noisy_series(160)
    modified_counts = np.where(np.arange(160) >= 126, 0, counts)
    series = packed_series(spark, honest=counts, tampered=modified_counts)
    folds = backtest.folds(series, config)
    predictions = to_pandas(backtest.predict_point(folds, config)).set_index("series")
    assert set(predictions.index) == {"honest", "tampered"} and set(
        predictions.fold
    ) == {0, 1}
    assert (
        predictions.prediction["honest"].tolist()
        == predictions.prediction["tampered"].tolist()
    )


def test_rejects_series_shorter_than_one_fold(spark):
    config = backtest.BacktestConfig(train=96, step=30, horizon=24)
    with pytest.raises(Exception, match="series short is too short"):
        backtest.folds(
            packed_series(spark, long=noisy_series(120), short=noisy_series(119)),
            config,
        ).collect()
    with pytest.raises(ValueError, match="too short"):
        backtests.backtest_scores(
            spark, "unread", days=DateRange.starting(date(2023, 7, 3), 23)
        )


def test_error_by_horizon_uses_only_complete_folds(spark, small_dir):
    daily_errors = to_pandas(
        backtests.backtest_error_by_horizon(spark, small_dir).where("series = 'all'")
    )
    assert daily_errors.days_ahead.tolist() == list(range(1, 31)) and set(
        daily_errors.folds
    ) == {4}
    scores_df = backtests.backtest_scores(
        spark, small_dir, design=backtest.BacktestConfig(horizon=720)
    )
    assert daily_errors.smape.mean() == pytest.approx(
        to_pandas(scores_df.where("series = 'all'")).smape.mean()
    )


def test_damping_grid_search_selects_lowest_smape(spark, small_dir):
    scores = to_pandas(backtests.damping_grid_search(spark, small_dir))
    for _, series_scores in scores.groupby("series"):
        assert tuple(sorted(series_scores.damping)) == backtest.DAMPINGS
        assert (
            series_scores.sort_values(["smape", "damping"]).is_best.tolist()
            == [True] + [False] * 8
        )


def test_model_selection_matches_trend_shape_and_prefers_map_on_ties(spark):
    t = np.arange(288)
    log_trend = noisy_series(288) - 0.4 * t + 1500 * np.log1p(t / 24)
    series = packed_series(
        spark, line=noisy_series(288) + 5 * t, log=log_trend, zeros=np.zeros(288)
    )
    scores_df = backtest.choose_model(
        series, backtest.BacktestConfig(train=192), seed=1
    )
    selected_models = {
        row.series: row.model for row in scores_df.collect() if row.chosen
    }
    assert selected_models == {"line": "map", "log": "mcmc", "zeros": "map"}


def test_model_selection_covers_overall_and_per_source_series(spark, sample_dir):
    config = backtest.BacktestConfig(step=960)
    scores = to_pandas(
        backtests.forecast_model_selection(spark, sample_dir, design=config)
    )
    assert scores[scores.chosen].series.tolist() == [
        "all",
        "source=ads",
        "source=organic",
    ]
    assert len(scores) == 6 and (scores.smape < 1.2 * scores.naive_smape).all()


def test_mcmc_posterior_matches_grid_approximation():
    errors = np.random.default_rng(3).normal(0, 30, 240)
    counts = synthetic_series(240) + errors + 0.3 * (errors.cumsum() - errors)
    z = (counts - counts.mean()) / counts.std(ddof=1)
    sqrt_weights = np.array(list(product((np.arange(30) + 0.5) / 30, repeat=3))).T
    log_likelihood = bayesian_trend._evaluate_weights(z, 0.8, sqrt_weights**2)[2]
    posterior_mass = np.exp(log_likelihood - log_likelihood.max()) * sqrt_weights.prod(
        axis=0
    )

    chain = bayesian_trend.sample_chain(z, 0.8, 1000, 8000, np.random.default_rng(1))
    for name, weights in zip(
        ("level_weight", "slope_weight", "season_weight"), sqrt_weights**2
    ):
        mean = np.average(weights, weights=posterior_mass)
        sd = np.sqrt(np.average((weights - mean) ** 2, weights=posterior_mass))
        assert chain[name].mean() == pytest.approx(mean, abs=0.1 * sd)
        assert chain[name].std() == pytest.approx(sd, rel=0.1)


def test_r_hat_flags_unmixed_chains(spark):
    rng = np.random.default_rng(1)
    rows = [
        (name, chain, draw, rng.normal() + shift * (chain == 4))
        for name, shift in (("apart", 3), ("mixed", 0))
        for chain, draw in product(range(1, 5), range(1, 501))
    ]
    draws = literal_table(spark, rows, "series string, chain int, draw int, x double")
    split_chains = to_pandas(
        posterior.compute_split_r_hat(draws, SERIES_KEYS, "x")
    ).groupby("series")
    assert split_chains.converged.all().to_dict() == {"apart": False, "mixed": True}
    expected = np.sqrt(
        249 / 250 + split_chains.draw_mean.var() / split_chains.draw_var.mean()
    )
    np.testing.assert_allclose(split_chains.r_hat.first(), expected)


def test_stored_draws_converge_are_reproducible_and_forecast_near_last_week(
    spark, sample_dir, outputs
):
    models_dir = str(outputs)
    draws = forecasts.forecast_posterior_draws(spark, sample_dir, output_dir=models_dir)
    assert to_pandas(draws).groupby(["series", "chain"]).size().tolist() == [500] * 12
    diagnostics_df = forecasts.chain_diagnostics(
        spark, "no logs needed", models_dir=models_dir
    )
    assert_tables_equal(diagnostics_df, forecasts.chain_diagnostics(spark, sample_dir))
    diagnostics = to_pandas(diagnostics_df)
    assert (diagnostics.r_hat < 1.02).all() and diagnostics.draw_mean.is_unique

    predictions = to_pandas(
        forecasts.posterior_forecast(spark, "no logs needed", models_dir=models_dir)
    )
    assert predictions.prediction.between(
        predictions.prediction_5, predictions.prediction_95
    ).all()
    history = to_pandas(run_sql(forecasts_sql.HOURLY_LOAD_SERIES, sample_dir))
    past = history[history.series == "all"]
    future = predictions[predictions.series == "all"]
    assert future.series_sd.iloc[0] == pytest.approx(past.series_sd.iloc[0])
    assert (
        abs(future.prediction[:168].mean() - past.actions[-168:].mean())
        < past.actions.std() / 2
    )


def test_forecast_study_uses_best_model_and_writes_diagnostics(
    spark, sample_dir, outputs
):
    run_date = date(2023, 8, 1)
    predictions = to_pandas(
        forecasts.load_forecast_study(
            spark, sample_dir, run_date=run_date, output_dir=str(outputs)
        )
    )

    def read_output(name):
        return to_pandas(read_result(spark, str(outputs / name), run_date))

    best_model = read_output("model_scores").sort_values("smape").iloc[0]
    assert set(zip(predictions.model, predictions.backtest_smape)) == {
        (best_model.model, best_model.smape)
    }
    assert predictions.ts.min() == to_datetime("2023-07-31") and len(predictions) == 720
    np.testing.assert_allclose(
        predictions.prediction, predictions.trend + predictions.seasonality
    )
    assert (
        len(read_output("damping_scores")) == 9
        and read_output("chain_convergence").converged.all()
    )
    peaks = read_output("load_peaks")
    by_day = predictions.groupby(predictions.ts.dt.date)
    assert peaks.peak_prediction.tolist() == by_day.prediction.max().tolist()
    assert peaks.mean_trend.to_numpy() == pytest.approx(predictions.trend.mean())
    with pytest.raises(ValueError, match="too short"):
        forecasts.load_forecast_study(spark, sample_dir, run_date=date(2023, 7, 20))
