"""Local level model with seasonality and control series for a daily metric's counterfactual.

This is the structural model of Brodersen et al., "Inferring causal impact using Bayesian
structural time-series models" (2015), with flat priors on the control coefficients. Given the level
drift, a Kalman filter yields the exact posterior of all other parameters, so the drift is
marginalized over a grid. The seasonal period is ``season_days`` (default weekly); 1 disables it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from feedpulse.models.regression import RegressionBatch

DAYS_PER_WEEK = 7

# Ratios of daily level variance to observation noise variance; the prior is uniform on this grid.
_DRIFTS = np.geomspace(1e-3, 1e2, 41)

# Drop a control as collinear if regressing it on the preceding columns leaves at most this
# fraction of its standard deviation.
_MIN_UNEXPLAINED_SHARE = 1e-4


def predict_counterfactual(
    history: np.ndarray,
    horizon: int,
    num_draws: int,
    rng: np.random.Generator,
    season_days: int = DAYS_PER_WEEK,
    controls: Sequence[np.ndarray] = (),
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior mean and ``num_draws`` sample paths for the next ``horizon`` days.

    NaN days in the history are skipped. Results are NaN where the history is too short to estimate
    them. Each of the ``controls`` must have a value for every day of the history and the horizon.
    """
    observed = ~np.isnan(history)
    if observed.sum() < 2:
        fallback = history[observed][0] if observed.any() else np.nan
        return np.full(horizon, fallback), np.full((horizon, num_draws), np.nan)

    dummies = _build_seasonal_dummies(history, len(history) + horizon, season_days)
    x_past, x_future = np.split(
        _append_controls(dummies, controls, np.flatnonzero(observed)), [len(history)]
    )
    history_mean = history[observed].mean()
    *_, final_state = _run_kalman_filter(
        np.column_stack([x_past, history - history_mean])
    )
    fits, posterior = _compute_posterior(final_state, observed.sum())
    levels = final_state.levels
    variance = final_state.variance

    def predict_mean(indices: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        last_level = levels[indices, -1] - (levels[indices, :-1] * coefficients).sum(
            axis=1
        )
        return history_mean + last_level + x_future @ coefficients.T

    drift_indices = rng.choice(len(_DRIFTS), num_draws, p=posterior)
    noise_scale, coefficients = fits.draw(drift_indices, rng)
    random_walk = np.sqrt(_DRIFTS[drift_indices]) * rng.standard_normal(
        (horizon, num_draws)
    ).cumsum(axis=0)
    level_error = np.sqrt(variance[drift_indices]) * rng.standard_normal(num_draws)
    noise = noise_scale * (
        level_error + random_walk + rng.standard_normal((horizon, num_draws))
    )
    means_by_drift = predict_mean(np.arange(len(_DRIFTS)), fits.coefficients)
    return (means_by_drift * posterior).sum(axis=1), predict_mean(
        drift_indices, coefficients
    ) + noise


def predict_one_day_ahead(
    history: np.ndarray,
    num_draws: int,
    rng: np.random.Generator,
    season_days: int = DAYS_PER_WEEK,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step-ahead predictive mean and ``num_draws`` samples for each day.

    Drift and noise are estimated from the full history. Results are NaN until the day's seasonal
    phase has been observed.
    """
    observed = ~np.isnan(history)
    expected = np.full(len(history), np.nan)
    paths = np.full((len(history), num_draws), np.nan)
    if observed.sum() < 2:
        expected[np.cumsum(observed) > observed] = np.nansum(history)
        return expected, np.repeat(expected[:, None], num_draws, axis=1)

    dummies = _build_seasonal_dummies(history, len(history), season_days)
    history_mean = history[observed].mean()
    *states, final_state = _run_kalman_filter(
        np.column_stack([dummies, history - history_mean])
    )
    fits, posterior = _compute_posterior(final_state, observed.sum())
    drift_indices = rng.choice(len(_DRIFTS), num_draws, p=posterior)
    noise = fits.draw(drift_indices, rng)[0] * rng.standard_normal(num_draws)
    for day, state in enumerate(states):
        seen_phases = dummies[:day][observed[:day]].any(axis=0)
        if dummies[day, ~seen_phases].any():
            continue
        products = state.products[:, :-1][:, seen_phases]
        innovations = (dummies[day] - state.levels[:, :-1])[:, seen_phases]
        leverage = np.linalg.solve(
            products[:, :, :-1][:, :, seen_phases], innovations[:, :, None]
        )[:, :, 0]
        means = (
            history_mean
            + state.levels[:, -1]
            + (leverage * products[:, :, -1]).sum(axis=1)
        )
        variances = state.variance + _DRIFTS + 1 + (leverage * innovations).sum(axis=1)
        expected[day] = means @ posterior
        paths[day] = means[drift_indices] + np.sqrt(variances[drift_indices]) * noise
    return expected, paths


def can_fit_seasonality(history: np.ndarray, season_days: int = DAYS_PER_WEEK) -> bool:
    """Return whether the history has enough observations to separate seasonality from noise."""
    observed_days = np.flatnonzero(~np.isnan(history))
    return len(observed_days) >= len(np.unique(observed_days % season_days)) + 2


def _build_seasonal_dummies(
    history: np.ndarray, days: int, season_days: int
) -> np.ndarray:
    """Build one indicator column per observed phase; unobserved phases get the average effect."""
    if not can_fit_seasonality(history, season_days):
        return np.ones((days, 1))
    seen_phases = np.unique(np.flatnonzero(~np.isnan(history)) % season_days)
    indicators = np.equal.outer(np.arange(days) % season_days, seen_phases)
    return np.where(
        indicators.any(axis=1, keepdims=True), indicators, 1 / len(seen_phases)
    )


def _append_controls(
    regressors: np.ndarray, controls: Sequence[np.ndarray], observed_days: np.ndarray
) -> np.ndarray:
    """Append each standardized control whose coefficient is identifiable from ``observed_days``."""
    for control in controls:
        if len(observed_days) < regressors.shape[1] + 3 or not np.ptp(
            control[observed_days]
        ):
            continue
        scaled = (control - control[observed_days].mean()) / control[
            observed_days
        ].std()
        fitted = (
            regressors[observed_days]
            @ np.linalg.lstsq(
                regressors[observed_days], scaled[observed_days], rcond=None
            )[0]
        )
        if np.std(scaled[observed_days] - fitted) > _MIN_UNEXPLAINED_SHARE:
            regressors = np.column_stack([regressors, scaled])
    return regressors


class _FilterState(NamedTuple):
    """Kalman filter state between two days, with one entry per drift value."""

    products: np.ndarray
    log_spread: np.ndarray
    levels: np.ndarray
    variance: np.ndarray


def _run_kalman_filter(columns: np.ndarray) -> Iterator[_FilterState]:
    """Filter each column's level for every drift value, accumulating innovation cross-products.

    Yields the state before each day, followed by the final state.
    """
    num_cols = columns.shape[1]
    levels = np.zeros((len(_DRIFTS), num_cols))
    products = np.zeros((len(_DRIFTS), num_cols, num_cols))
    variance, log_det = np.zeros((2, len(_DRIFTS)))
    for values in columns:
        yield _FilterState(products, log_det, levels, variance)
        variance = variance + _DRIFTS
        if np.isnan(values[-1]):
            continue
        innovation_var = variance + 1
        innovation = values - levels
        products = products + np.einsum(
            "k,ki,kj->kij", 1 / innovation_var, innovation, innovation
        )
        log_det = log_det + np.log(innovation_var)
        variance = variance / innovation_var
        levels = levels + variance[:, None] * innovation
    yield _FilterState(products, log_det, levels, variance)


def _compute_posterior(
    final_state: _FilterState, num_observations: int
) -> tuple[RegressionBatch, np.ndarray]:
    """Return the fitted regression and posterior probability for each drift value."""
    fits = RegressionBatch(final_state.products, num_observations)
    log_posterior = fits.log_evidence - 0.5 * final_state.log_spread
    posterior = np.exp(log_posterior - log_posterior.max())
    return fits, posterior / posterior.sum()
