"""Tests for campaign scenarios, heavy-tailed noise models and forecast evaluation."""

from datetime import timedelta
from math import lgamma

import numpy as np
import pytest
from pyspark.sql.functions import posexplode

from feedpulse.execution import literal_table
from feedpulse.functions.times import add_hours
from feedpulse.operators import forecast, scenario
from feedpulse.operators.backtest import BacktestConfig
from feedpulse.periods import DateRange
from feedpulse.plans import backtests, defaults, forecasts
from feedpulse.sinks.tables import store_result
from tests.builders import (
    SERIES_START,
    to_datetime,
    write_tables,
    feed_row,
    packed_series,
)
from tests.compare import to_pandas
from tests.test_forecasts import SERIES_KEYS, noisy_series, synthetic_series


def test_injected_campaign_lift_is_recovered_and_excluded_from_baseline(spark):
    hour = np.arange(960)
    lift = np.where(hour % 24 >= 18, 800, 0)
    counts = noisy_series(960) + lift * ((hour >= 600) & (hour < 768))
    load_df = packed_series(spark, own=counts, silent=np.zeros(960))
    load_df = load_df.select("*", posexplode("counts").alias("hour_index", "actions"))
    load_df = load_df.select(
        *SERIES_KEYS,
        add_hours("start", load_df.hour_index).alias("ts"),
        *load_df.columns[-2:],
    )
    campaign = DateRange.starting(SERIES_START.date() + timedelta(days=25), 7)
    result = to_pandas(
        scenario.forecast_campaign_scenarios(load_df, campaign, seed=1, horizon=96)
    )

    active = result[result.series == "own"]
    expected_baseline = synthetic_series(960 + 96)[960:]
    np.testing.assert_allclose(active.prediction, expected_baseline, atol=20)
    np.testing.assert_allclose(
        active.campaign_prediction, expected_baseline + lift[:96], atol=30
    )
    rounded = np.rint(counts)
    expected_excess = (
        rounded[600:768].mean()
        - (rounded[432:600].mean() + rounded[768:936].mean()) / 2
    )
    np.testing.assert_allclose(active.observed_excess, expected_excess)
    assert (active.prediction_95 - active.prediction).between(25, 45).all()
    assert (
        (active.campaign_prediction_95 - active.campaign_prediction)
        .between(25, 70)
        .all()
    )
    assert not result[result.series == "silent"].iloc[:, 2:].to_numpy().any()


def test_anomaly_scores_recover_student_t_noise_and_detect_outage(spark):
    counts = synthetic_series(1560) + 15 * np.random.default_rng(1).standard_t(4, 1560)
    counts[700] = 0
    series = packed_series(
        spark, own=counts, zeros=np.zeros(1560), once=np.eye(1, 1560, 99)[0]
    )
    scores = to_pandas(forecast.compute_anomaly_scores(series, SERIES_KEYS))
    assert len(scores) == 3 * 1536 and np.isfinite(scores.iloc[:, 2:].to_numpy()).all()
    assert (scores.noise_scale > 0).all() and scores.tail_p.between(0, 1).all()

    def mean_log_density(scale, dof):
        neg_log_kernel = (
            (dof + 1) / 2 * np.log1p((active.residual / scale) ** 2 / dof).mean()
        )
        return (
            lgamma((dof + 1) / 2)
            - lgamma(dof / 2)
            - np.log(scale * np.sqrt(dof))
            - neg_log_kernel
        )

    active = scores[scores.series == "own"]
    scale = active.noise_scale.iloc[0]
    dof = active.noise_df.iloc[0]
    assert scale == pytest.approx(15, rel=0.1) and 3 < dof < 5
    grid_log_densities = (
        mean_log_density(s, d)
        for s in np.arange(12, 22, 0.5)
        for d in (2, 3, 4, 5, 10, 40)
    )
    assert mean_log_density(scale, dof) > max(grid_log_densities) - 0.002
    assert active.ts[active.tail_p.idxmin()] == SERIES_START + timedelta(hours=700)
    assert (active.tail_p < 0.1).mean() == pytest.approx(0.1, abs=0.02)


def test_stored_forecast_is_evaluated_on_complete_hours_only(spark, inputs, outputs):
    forecast_rows = [
        (
            name,
            to_datetime(f"2023-09-06 0{hour}"),
            prediction,
            prediction / 2,
            prediction * 1.5,
        )
        for name, prediction in (("all", 2.0), ("os=gone", 0.0))
        for hour in range(4)
    ]
    schema = "series string, ts timestamp, prediction double, prediction_5 double, "
    forecast_df = literal_table(spark, forecast_rows, schema + "prediction_95 double")
    store_result(forecast_df, str(outputs / "segment_forecast"), defaults.HISTORY)
    times = ["00:10"] * 3 + ["02:59:59"] * 6 + ["03:00"]
    data_dir = write_tables(
        inputs, feed_actions=[feed_row(1, f"2023-09-06 {time}") for time in times]
    )
    options = {
        "forecast_dir": str(outputs),
        "check_time": to_datetime("2023-09-06 03:59"),
    }
    result = to_pandas(forecasts.forecast_vs_actual(spark, data_dir, **options))

    assert result.actual.tolist() == [3, 0, 6, 0, 0, 0]
    assert result.inside.tolist() == [True, False, False, True, True, True]
    scores = result[["bias", "mae", "smape", "coverage"]].drop_duplicates().to_numpy()
    np.testing.assert_allclose(
        scores, [[1, 7 / 3, (0.4 + 2 + 1) / 3, 1 / 3], [0, 0, 0, 1]]
    )


def test_bayesian_forecast_decomposes_into_trend_and_daily_seasonality(
    spark, small_dir
):
    options = {"days": DateRange.parse("2023-08-22..2023-09-05"), "horizon": 72}
    components = to_pandas(forecasts.posterior_components(spark, small_dir, **options))
    full_forecast = to_pandas(forecasts.posterior_forecast(spark, small_dir, **options))
    assert components.prediction.equals(full_forecast.prediction)
    np.testing.assert_allclose(
        components.trend + components.seasonality, components.prediction, atol=1e-9
    )
    assert (
        components.groupby(["series", components.ts.dt.hour]).seasonality.nunique() == 1
    ).all()


def test_bayesian_backtest_scores_match_model_selection(spark, small_dir):
    options = {
        "days": DateRange.parse("2023-08-28..2023-09-05"),
        "design": BacktestConfig(120, 48, 48),
    }
    folds = to_pandas(backtests.posterior_backtest_scores(spark, small_dir, **options))
    model_scores = to_pandas(
        backtests.forecast_model_selection(spark, small_dir, **options)
    )
    assert folds.fold.tolist() == [0, 1] * 3
    np.testing.assert_allclose(
        folds.groupby("series").smape.mean(), model_scores.smape[1::2]
    )
    np.testing.assert_allclose(folds.wmape, 48 * folds.mae / folds.test_actions)
