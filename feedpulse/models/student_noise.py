"""Damped trend model with Student-t noise, robust to outliers such as spikes and outages."""

from __future__ import annotations

from math import lgamma

import numpy as np

from feedpulse.models import damped_trend
from feedpulse.models.damped_trend import PERIOD, Smoother

# Candidate degrees of freedom, ranging from Cauchy to approximately normal noise.
_DOF_GRID = np.geomspace(1, 256, 33)
_SCALE_STEPS = 60
# Without a floor, the scale estimate collapses to zero when nearly every hour is predicted exactly.
_MIN_SCALE = 1e-3


def fit(counts: np.ndarray, damping: float) -> dict[str, np.ndarray]:
    """Return each row's one-step-ahead predictions after its first day, and its noise parameters.

    A least squares fit provides the initial noise estimate. The smoothing weights are then fitted
    by maximum likelihood under that estimate, and the noise is refitted to the new residuals.
    """
    detrended = counts - damped_trend.fit_linear_trends(counts, seasonal=True)[2]
    hourly_values = detrended.T[:, :, None]
    season = damped_trend.seasonal_means(detrended)[:, :, None]

    def compute_residuals(loss_fn) -> np.ndarray:
        weights = damped_trend.optimize_weights(hourly_values, season, damping, loss_fn)
        smoother = Smoother(damping, weights, season)
        return np.hstack([smoother.observe(value) for value in hourly_values])[
            :, PERIOD:
        ]

    scale, dof = np.transpose([fit_noise(row) for row in compute_residuals(np.square)])[
        :, :, None
    ]
    residuals = compute_residuals(
        lambda error: np.log1p(np.square(error / scale) / dof)
    )
    scale, dof = np.transpose([fit_noise(row) for row in residuals])[:, :, None]
    columns = {
        "hour_index": np.arange(PERIOD, counts.shape[1]),
        "actual": counts[:, PERIOD:],
        "fitted": counts[:, PERIOD:] - residuals,
        "noise_scale": scale,
        "noise_df": dof,
    }
    return {
        name: np.broadcast_to(values, residuals.shape)
        for name, values in columns.items()
    }


def fit_noise(residuals: np.ndarray) -> tuple[float, float]:
    """Return the maximum likelihood scale and degrees of freedom of a zero-centred Student-t."""
    squares = np.square(residuals)[:, None]
    dof_grid = _DOF_GRID
    variance = np.full(len(dof_grid), max(squares.mean(), _MIN_SCALE**2))
    for _ in range(_SCALE_STEPS):
        weighted_squares = squares * (dof_grid + 1) / (dof_grid + squares / variance)
        variance = np.maximum(weighted_squares.mean(axis=0), _MIN_SCALE**2)
    log_normalizer = [lgamma((dof + 1) / 2) - lgamma(dof / 2) for dof in dof_grid]
    neg_log_kernel = (
        (dof_grid + 1) / 2 * np.log1p(squares / (dof_grid * variance)).mean(axis=0)
    )
    best_index = np.argmax(
        log_normalizer - np.log(dof_grid * variance) / 2 - neg_log_kernel
    )
    return np.sqrt(variance[best_index]), dof_grid[best_index]
