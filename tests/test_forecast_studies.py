"""Tests for conformal intervals, model selection and heavy-tailed noise on synthetic series."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PySparkException

from feedpulse.execution import literal_table, materialize
from feedpulse.models.damped_trend import TREND_SHAPES, simulate_noise_paths
from feedpulse.operators import conformal, posterior
from feedpulse.operators.backtest import BacktestConfig
from feedpulse.operators.structure import SEASON_HOURS, TREND_FORMS, CandidateGrid
from feedpulse.plans import backtests, defaults, forecasts
from feedpulse.sinks.tables import read_result
from tests.builders import packed_series
from tests.compare import assert_tables_equal, to_pandas

HOURS = np.arange(1560)
DAILY_SEASONALITY = 200 * np.sin(2 * np.pi * HOURS / 24)


def read_stored_result(spark, output_dir, name):
    return to_pandas(read_result(spark, str(output_dir / name), defaults.RUN_DATE))


def test_conformal_margin_is_order_statistic_of_other_folds(spark):
    # Fold 0 scores are 0.1 to 0.9. In fold 1, predictions are clipped up to 1, so all scores are 2.5.
    rows = [("s", 0, 10 + step, 10.0) for step in range(1, 10)] + [
        ("s", 1, 3, 0.5)
    ] * 10
    schema = "series string, fold int, actual bigint, prediction double"
    predictions_df = literal_table(spark, [*rows, ("s", 2, None, 100.0)], schema)
    intervals = (
        to_pandas(conformal.with_prediction_intervals(predictions_df, 0.7))
        .groupby("fold")
        .first()
    )
    assert intervals.margin.tolist() == pytest.approx([2.5, 0.7, 2.5])
    assert intervals.band_low.tolist() == pytest.approx([-15, -0.2, -150])
    assert intervals.inside.tolist() == [True, False, None] and set(
        intervals.coverage
    ) == {9 / 19}
    with pytest.raises(PySparkException, match="too few test hours"):
        conformal.with_prediction_intervals(predictions_df, 0.95).collect()


def test_calibrated_intervals_cover_90_percent_of_held_out_folds(
    spark, busy_dir, outputs
):
    result_df = forecasts.forecast_calibrated_bounds(
        spark, busy_dir, output_dir=str(outputs)
    )
    forecast = to_pandas(result_df)
    assert forecast.groupby("series").coverage.first().between(0.85, 0.95).mean() > 0.9

    total = forecast[forecast.series == "all"]
    assert total.groupby("fold").size().tolist() == [96] * 11 + [720]
    assert 0.85 <= total.coverage.iloc[0] == total.inside.dropna().mean() <= 0.95
    scores = (total.actual - total.prediction).abs() / total.prediction.clip(lower=1)
    for fold, margin in total.groupby("fold").margin.first().items():
        calibration_scores = np.sort(scores[total.fold != fold].dropna())
        assert (
            margin
            == calibration_scores[math.ceil(0.9 * (len(calibration_scores) + 1)) - 1]
        )
    assert (
        len(read_stored_result(spark, outputs, "calibrated_forecast"))
        == 720 * forecast.series.nunique()
    )


def test_calibration_preserves_point_predictions(spark, small_dir):
    calibration_options = {"history_start": date(2023, 8, 5)}
    training_options = {
        "days": forecasts.get_training_range(
            calibration_options["history_start"], defaults.RUN_DATE
        )
    }
    calibrated_df = forecasts.forecast_calibrated_bounds(
        spark, small_dir, **calibration_options
    )
    key_cols = ["series", "ts"]
    backtest_df = backtests.backtest_predictions(spark, small_dir, **training_options)
    forecast_df = forecasts.forecast_predict(spark, small_dir, **training_options)
    expected_df = backtest_df.select(*key_cols, "prediction").union(
        forecast_df.select(*key_cols, "prediction")
    )
    assert_tables_equal(calibrated_df.select(*key_cols, "prediction"), expected_df)


def test_true_seasonality_and_trend_are_selected_and_extrapolated(spark):
    def generate_series(hours, period, form):
        seasonality = 200 * np.sin(2 * np.pi * hours / 24) + 300 * (
            hours % period >= 120
        )
        slope = {"linear": 2, "loglinear": 2000}[form]
        return 1000 + seasonality + slope * TREND_SHAPES[form](hours)

    true_structures = {"daily": (24, "loglinear"), "weekly": (168, "linear")}
    noise = np.random.default_rng(0).normal(0, 5, len(HOURS))
    counts = {
        name: generate_series(HOURS, *structure) + noise
        for name, structure in true_structures.items()
    }
    series_df = packed_series(spark, **counts, silent=0 * HOURS)
    candidates = CandidateGrid(SEASON_HOURS, TREND_FORMS, BacktestConfig(step=400))
    selected = candidates.scores(series_df).where("chosen").collect()
    assert {row.series: row[1:3] for row in selected} == {
        **true_structures,
        "silent": (24, "flat"),
    }

    forecast = to_pandas(candidates.forecasts(series_df, 720))
    component_sum = forecast.global_trend + forecast.local_trend + forecast.seasonality
    np.testing.assert_allclose(forecast.prediction, component_sum)
    by_candidate = forecast.groupby(["series", "season_hours", "trend_form"])
    for name, structure in true_structures.items():
        group = by_candidate.get_group((name, *structure))
        np.testing.assert_allclose(
            group.prediction, generate_series(1560 + HOURS[:720], *structure), atol=15
        )
    assert by_candidate.get_group(("weekly", 168, "flat")).global_trend.nunique() == 1


@pytest.mark.parametrize(
    "seasons, forms", [([241], ["flat"]), ([0], ["flat"]), ([24], ["cubic"])]
)
def test_candidate_grid_rejects_invalid_candidates(seasons, forms):
    with pytest.raises(ValueError):
        CandidateGrid(seasons, forms, BacktestConfig())


def test_posterior_recovers_true_degrees_of_freedom(spark):
    rng = np.random.default_rng(3)
    shocks_by_series = {
        f"df {dof}": rng.standard_t(dof, len(HOURS)) for dof in (2, 5, 10_000)
    }
    signal = 20_000 + DAILY_SEASONALITY + 300 * TREND_SHAPES["loglinear"](HOURS)
    weights = (0.2, 0.1, 0.02)
    counts = {
        name: signal + simulate_noise_paths(0.8, weights, 50 * shocks)
        for name, shocks in shocks_by_series.items()
    }
    series_df = packed_series(spark, **counts)
    draws_df = materialize(
        posterior.sample(series_df, ["series"], 1, student_noise=True)
    )
    assert_tables_equal(
        posterior.sample(series_df, ["series"], 1, student_noise=True), draws_df
    )

    medians = to_pandas(draws_df.drop("season", "start")).groupby("series").median()
    assert 1.6 < medians.noise_df["df 2"] < 2.6 and 3.8 < medians.noise_df["df 5"] < 7
    assert medians.noise_df["df 10000"] > 20
    np.testing.assert_allclose(medians.noise_scale * medians.series_sd, 50, rtol=0.1)
    np.testing.assert_allclose(medians.level_weight, 0.2, atol=0.06)
    for parameter in ("noise_scale", "noise_df", "level_weight", "slope"):
        r_hat_df = posterior.compute_split_r_hat(draws_df, ["series"], parameter)
        assert all(row.converged for row in r_hat_df.collect())


def test_noise_study_converges_and_writes_forecast(spark, busy_dir, outputs):
    draws = to_pandas(
        forecasts.posterior_noise_study(spark, busy_dir, output_dir=str(outputs))
    )
    assert draws.groupby(["series", "chain"]).size().tolist() == [500] * 12
    assert (draws[["scale_r_hat", "df_r_hat"]] <= 1.1).all(axis=None)

    hourly_load = to_pandas(
        forecasts.hourly_load_series(spark, busy_dir).where("series = 'all'")
    )
    mean_abs_seasonal_diff = hourly_load.z.diff(24).abs().mean()
    assert (
        0.1
        < draws[draws.series == "all"].noise_scale.median() / mean_abs_seasonal_diff
        < 1.5
    )
    assert len(read_stored_result(spark, outputs, "student_posterior")) == len(draws)
    forecast = read_stored_result(spark, outputs, "student_forecast")
    assert (
        len(forecast) == 3 * 720
        and (forecast.prediction_5 < forecast.prediction_95).all()
    )
