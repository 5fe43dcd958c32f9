"""Exponential smoothing with a global trend, a damped local trend and seasonality.

Implements the model of Ng, Wang, Chen, Yang and Smyl (2020, arXiv:2004.08492) with normal noise.
After removing the global trend, the one-step forecast is ``level + damping * slope + season``. Each
component is then updated by a fraction of the forecast error, set by the smoothing weights.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

# The default seasonal period in hours, and the forecast horizon used to evaluate a fit.
PERIOD = 24

# The global trend is linear in one of these functions of the elapsed hours.
TREND_SHAPES = {
    "flat": np.zeros_like,
    "linear": np.positive,
    "loglinear": lambda hours: np.log1p(hours / PERIOD),
}

# Search over the square roots of the weights, since small weights need the finest resolution.
_COARSE_GRID_ROOTS = np.array(
    list(product(np.linspace(0, 1, 5), *[np.linspace(0, 1, 4)] * 2))
)
_NEIGHBOUR_OFFSETS = np.array(list(product((0, -1, 1), repeat=3)))
_STEP_SIZES = np.array([0.12, 0.05, 0.02, 0])

# Shrinkage factors to try on the level weight, and the relative improvement needed to select one.
_SHRINK_FACTORS = 0.5 ** np.arange(5)
_MIN_IMPROVEMENT = 0.02


class Smoother:
    """The smoothing recurrence. All arguments broadcast, so one pass updates many models at once."""

    def __init__(
        self, damping, weights, season: Sequence = (0.0,) * PERIOD, level=0.0, slope=0.0
    ):
        level_weight, slope_weight, season_weight = weights
        self.damping = damping
        self.level_gain = level_weight
        self.slope_gain = level_weight * slope_weight
        self.season_gain = (1 - level_weight) * season_weight
        self.level, self.slope = level, slope
        self._upcoming = deque(season)
        self._hours = 0

    def expected(self):
        """Return the one-step-ahead forecast."""
        return self.level + self.damping * self.slope + self._upcoming[0]

    def observe(self, value):
        """Update the state with the next hourly value and return the one-step forecast error."""
        damped_slope = self.damping * self.slope
        offset = self._upcoming.popleft()
        predicted_level = self.level + damped_slope
        error = value - predicted_level - offset
        self.level = predicted_level + self.level_gain * error
        self.slope = damped_slope + self.slope_gain * error
        self._upcoming.append(offset + self.season_gain * error)
        self._hours += 1
        return error

    @property
    def latest_offset(self):
        """The seasonal offset updated by the most recent observation."""
        return self._upcoming[-1]

    @property
    def season(self) -> np.ndarray:
        """The current seasonal offsets, starting at the phase of the first observation."""
        return np.roll(
            np.stack(np.broadcast_arrays(*self._upcoming)), self._hours, axis=0
        )


def fit_linear_trends(
    counts: np.ndarray, seasonal: bool, period: int = PERIOD, trend_form: str = "linear"
) -> tuple[np.ndarray, ...]:
    """Fit a least-squares trend along the last axis; return intercepts, slopes and fitted values.

    With ``seasonal``, the slope is estimated by comparing the same hour across seasonal cycles, so
    that a pattern such as quiet mornings and busy evenings is not mistaken for growth.
    """
    hours = np.arange(counts.shape[-1])
    regressor = TREND_SHAPES[trend_form](hours)
    centred = regressor - (
        seasonal_means(regressor, period)[hours % period]
        if seasonal
        else regressor.mean()
    )
    slope = (counts * centred).sum(axis=-1) / (np.square(centred).sum() or 1.0)
    intercept = counts.mean(axis=-1) - slope * regressor.mean()
    return (
        intercept,
        slope,
        np.asarray(intercept)[..., None] + np.multiply.outer(slope, regressor),
    )


def seasonal_means(values: np.ndarray, period: int = PERIOD) -> np.ndarray:
    """Return each series' mean by hour of the period (first axis), for use as the initial season."""
    if values.shape[-1] < 2 * period:
        raise ValueError(
            f"a model needs at least {2 * period} hours, not {values.shape[-1]}"
        )
    return np.stack([values[..., hour::period].mean(axis=-1) for hour in range(period)])


def trace_states(
    counts: np.ndarray, damping: float, weights: Sequence[float]
) -> dict[str, np.ndarray]:
    """Return each hour's one-step forecast and updated state, starting from a zero state."""
    smoother, states = Smoother(damping, weights), []
    _, _, trend = fit_linear_trends(counts, seasonal=False)
    for count, trend_value in zip(counts.tolist(), trend.tolist()):
        fitted = trend_value + smoother.expected()
        smoother.observe(count - trend_value)
        states.append((fitted, smoother.level, smoother.slope, smoother.latest_offset))
    return dict(zip(("fitted", "level", "local_slope", "season"), np.array(states).T))


def optimize_weights(
    observations: np.ndarray, season: np.ndarray, damping, loss_fn=np.square
) -> np.ndarray:
    """Find the three weights in [0, 1] that minimize the total ``loss_fn`` of one-step errors.

    ``observations`` has time on the first axis and a last axis of size one, which broadcasts over
    the candidates. A coarse grid search is followed by a pattern search that reduces its step size
    whenever no neighbour improves the loss.
    """

    def select_best(sqrt_weights: np.ndarray) -> np.ndarray:
        smoother = Smoother(
            damping, np.moveaxis(sqrt_weights, -1, 0).copy() ** 2, season
        )
        # Some weights make the recurrence unstable; their loss diverges, so they are not selected.
        with np.errstate(over="ignore", invalid="ignore"):
            loss = sum(loss_fn(smoother.observe(value)) for value in observations)
        return np.take_along_axis(
            sqrt_weights, np.nanargmin(loss, axis=-1)[..., None, None], axis=-2
        )

    shape = np.broadcast(observations[0], damping).shape[:-1]
    sqrt_weights = select_best(
        np.broadcast_to(_COARSE_GRID_ROOTS, shape + _COARSE_GRID_ROOTS.shape)
    )
    stages = np.zeros((*shape, 1, 1), int)
    while (step_sizes := _STEP_SIZES.take(stages, mode="clip")).any():
        previous, sqrt_weights = sqrt_weights, select_best(
            np.clip(sqrt_weights + step_sizes * _NEIGHBOUR_OFFSETS, 0, 1)
        )
        stages += (sqrt_weights == previous).all(axis=-1, keepdims=True)
    return np.moveaxis(sqrt_weights, -1, 0) ** 2


def fit(
    counts: np.ndarray,
    dampings: Sequence[float],
    season_hours: int = PERIOD,
    trend_form: str = "linear",
) -> dict[str, np.ndarray]:
    """Fit every row of ``counts`` at every damping; results are indexed by row, then damping.

    The global trend is fitted by least squares, and the weights minimize the squared one-step
    errors. That objective can mistake short-lived fluctuations for level shifts, so a smaller level
    weight is selected if it clearly improves in-sample forecasts up to 24 hours ahead. In that case
    the noise scale is also calibrated to cover the remaining day-ahead errors.
    """
    intercept, slope, trend = fit_linear_trends(counts, True, season_hours, trend_form)
    detrended = counts - trend
    observations = detrended.T[:, :, None, None]
    season = seasonal_means(detrended, season_hours)[:, :, None, None]
    damping = np.asarray(dampings, dtype=float)[:, None]

    weights = np.repeat(
        optimize_weights(observations, season, damping), len(_SHRINK_FACTORS), axis=-1
    )
    weights[0] *= _SHRINK_FACTORS
    smoother = Smoother(damping, weights, season)
    with np.errstate(over="ignore", invalid="ignore"):
        horizon = min(season_hours, PERIOD)
        errors_by_lead = _iter_forecast_errors(smoother, observations, horizon)
        one_step_errors = lead_errors = next(errors_by_lead)
        loss = np.abs(one_step_errors).mean(axis=-1)
        for lead_errors in errors_by_lead:
            loss += np.abs(lead_errors).mean(axis=-1)
        impulse = np.multiply.outer(np.eye(1, horizon)[0], np.ones_like(loss))
        variance_multiplier = np.square(
            simulate_noise_paths(damping, weights, impulse)
        ).sum(axis=0)
        implied_variance = (
            (_SHRINK_FACTORS < 1)
            * np.square(lead_errors).mean(axis=-1)
            / variance_multiplier
        )
        variance = np.maximum(
            np.square(one_step_errors).mean(axis=-1), implied_variance
        )
    loss[..., 0] *= 1 - _MIN_IMPROVEMENT
    best_idx = (*np.indices(loss.shape[:-1]), np.nanargmin(loss, axis=-1))

    shape = (len(counts), len(dampings))
    return {
        "hours": np.full(shape, len(observations)),
        "damping": np.broadcast_to(damping.T, shape),
        "intercept": np.broadcast_to(intercept[:, None], shape),
        "slope": np.broadcast_to(slope[:, None], shape),
        "level": smoother.level[best_idx],
        "local_slope": smoother.slope[best_idx],
        "season": np.moveaxis(smoother.season, 0, -1)[best_idx],
        "level_weight": weights[0][best_idx],
        "slope_weight": weights[1][best_idx],
        "season_weight": weights[2][best_idx],
        "noise_scale": np.sqrt(variance[best_idx]),
        "fit_mae": np.abs(one_step_errors[best_idx][..., PERIOD:]).mean(axis=-1),
    }


def simulate_noise_paths(damping, weights, shocks: np.ndarray) -> np.ndarray:
    """Simulate deviations from the point forecast by propagating each shock through the state."""
    smoother = Smoother(damping, weights)
    paths = np.empty_like(shocks)
    for hour, shock in enumerate(shocks):
        paths[hour] = smoother.expected() + shock
        smoother.observe(paths[hour])
    return paths


def _iter_forecast_errors(
    smoother: Smoother, observations: np.ndarray, horizon: int
) -> Iterator[np.ndarray]:
    """Run the smoother, then yield errors for leads 1 to ``horizon``, with time on the last axis."""
    level, slope, deseasonalized = np.empty(
        (3, *smoother.level_gain.shape, len(observations))
    )
    for hour, value in enumerate(observations):
        level[..., hour], slope[..., hour] = smoother.level, smoother.slope
        deseasonalized[..., hour] = smoother.observe(value)
    # Seasonal offsets update once per period, so the same deseasonalized values apply at every lead.
    damping = np.expand_dims(smoother.damping, -1)
    deseasonalized += level + damping * slope
    for lead in range(horizon):
        slope *= damping
        level += slope
        yield deseasonalized[..., lead:] - level[..., : len(observations) - lead]
