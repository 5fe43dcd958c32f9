"""Tests that compare the NumPy models with slow, direct reference implementations."""

from itertools import product

import numpy as np
import pytest

from feedpulse.models import damped_trend, local_level
from feedpulse.models.regression import RegressionBatch


def test_regression_draws_match_least_squares_mean_and_covariance():
    rng = np.random.default_rng(1)
    regressors = np.column_stack([np.ones(200), rng.normal(2, 1, 200)])
    target = regressors @ [3, -1] + rng.normal(0, 0.5, 200)
    augmented = np.column_stack([regressors, target])
    fits = RegressionBatch((augmented.T @ augmented)[None], len(target))
    noise_scale, coefficients = fits.draw(np.zeros(50_000, dtype=int), rng)

    ols_coefficients, (rss,), *_ = np.linalg.lstsq(regressors, target, rcond=None)
    variance = rss / (len(target) - 4)
    assert np.square(noise_scale).mean() == pytest.approx(variance, rel=0.01)
    np.testing.assert_allclose(coefficients.mean(axis=0), ols_coefficients, atol=0.002)
    expected = variance * np.linalg.inv(regressors.T @ regressors)
    np.testing.assert_allclose(np.cov(coefficients.T), expected, rtol=0.03)


def test_kalman_filter_matches_generalized_least_squares(monkeypatch):
    drift, rng = 0.3, np.random.default_rng(2)
    monkeypatch.setattr(local_level, "_DRIFTS", np.array([drift]))
    history = 50 + rng.normal(0, 1, 41).cumsum() + np.resize([0, 3, 1, 4, 1, 5, 9], 41)
    history[[0, 12, 40]] = np.nan
    predicted, paths = local_level.predict_counterfactual(history, 10, 100_000, rng)

    days = np.arange(51)
    past = np.flatnonzero(~np.isnan(history))
    future = days[41:]
    covariance = drift * (np.minimum.outer(days, days) + 1) + np.eye(51)
    weekdays = np.eye(7)[days % 7]
    precision = np.linalg.inv(covariance[np.ix_(past, past)])
    season_covariance = np.linalg.inv(weekdays[past].T @ precision @ weekdays[past])
    season = season_covariance @ weekdays[past].T @ precision @ history[past]
    gain = covariance[np.ix_(future, past)] @ precision
    residuals = history[past] - weekdays[past] @ season
    np.testing.assert_allclose(predicted, weekdays[future] @ season + gain @ residuals)

    residual_design = weekdays[future] - gain @ weekdays[past]
    forecast_covariance = (
        covariance[np.ix_(future, future)] - gain @ covariance[np.ix_(past, future)]
    )
    forecast_covariance += residual_design @ season_covariance @ residual_design.T
    noise_variance = residuals @ precision @ residuals / (len(past) - 7 - 2)
    np.testing.assert_allclose(
        np.cov(paths), noise_variance * forecast_covariance, rtol=0.06
    )


@pytest.mark.parametrize("weights", [(0.3, 0.1, 0.3), (0.6, 0.9, 0.1), (0.9, 1.0, 0.0)])
def test_weight_optimization_is_as_accurate_as_dense_grid_search(weights):
    rng = np.random.default_rng(3)
    noise_path = damped_trend.simulate_noise_paths(0.8, weights, rng.normal(0, 20, 720))
    counts = 1000 + 200 * np.sin(np.arange(720) * np.pi / 12) + noise_path
    model = damped_trend.fit(counts[None], [0.8])

    detrended = counts - damped_trend.fit_linear_trends(counts, seasonal=True)[2]
    grid = np.array(list(product(np.linspace(0, 1, 21), repeat=3))).T
    smoother = damped_trend.Smoother(0.8, grid, damped_trend.seasonal_means(detrended))
    losses = sum(np.square(smoother.observe(value)) for value in detrended)
    assert model["noise_scale"].item() <= 1.001 * np.sqrt(losses.min() / len(counts))


def test_short_term_autocorrelation_does_not_inflate_level_weight():
    ar_noise = np.convolve(
        np.random.default_rng(4).normal(0, 50, 990), 0.6 ** np.arange(30), "valid"
    )
    hourly_values = ar_noise[:, None]
    season = np.zeros((24, 1))
    assert damped_trend.optimize_weights(hourly_values, season, 0.8)[0].item() > 0.5
    assert damped_trend.fit(1000 + ar_noise[None], [0.8])["level_weight"].item() < 0.1


def test_impulse_response_includes_level_slope_and_season():
    shocks = np.eye(1, 50)[0]
    impulse_response = damped_trend.simulate_noise_paths(0.8, (0.2, 0.05, 0.1), shocks)
    hours = np.arange(1, 50)
    expected = 0.2 + 0.2 * 0.05 * np.cumsum(0.8**hours) + 0.8 * 0.1 * (hours % 24 == 0)
    np.testing.assert_allclose(impulse_response, [1, *expected])
