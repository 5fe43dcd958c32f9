"""The damped trend model with a log-linear global trend, fitted by Markov chain Monte Carlo.

Given the three smoothing weights, the trend coefficients and the noise scale have a closed-form
posterior. The chain therefore samples only the weights, which have a uniform prior. It is an
independence sampler: proposals do not depend on the current state, so a whole stage of the chain
is evaluated in one pass of the recurrence. Warm-up adapts the proposal to the posterior.
"""

from __future__ import annotations

import numpy as np

from feedpulse.models.damped_trend import (
    PERIOD,
    TREND_SHAPES,
    Smoother,
    seasonal_means,
    simulate_noise_paths,
)
from feedpulse.models.regression import RegressionBatch

_WARMUP_STAGES = 5
_PROPOSAL_DOF = 4
_MIN_ESS_FRACTION = 0.1

# The recurrence is treated as unstable once a unit regressor's mean squared error reaches this.
_DIVERGENCE_THRESHOLD = 1e6

log_trend = TREND_SHAPES["loglinear"]


class WeightProposal:
    """An adaptive Student-t proposal distribution over the logits of the smoothing weights."""

    def __init__(self, rng: np.random.Generator):
        self._rng = rng
        self._centre = np.full(3, -2.0)
        self._root = 2.0 * np.eye(3)
        self._logits = rng.uniform(-4, -1, (1, 3))

    def draw(self, num_steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the current weights followed by ``num_steps`` proposals, one per column.

        Also returns each column's log prior minus its log proposal density.
        """
        t_scale = np.sqrt(
            _PROPOSAL_DOF / self._rng.chisquare(_PROPOSAL_DOF, (num_steps, 1))
        )
        proposals = (
            self._centre
            + t_scale * self._rng.standard_normal((num_steps, 3)) @ self._root.T
        )
        self._logits = logits = np.vstack([self._logits, proposals])
        log_prior = -(np.logaddexp(0, logits) + np.logaddexp(0, -logits)).sum(axis=1)
        weights = np.exp(-np.logaddexp(0, -logits.T))
        return weights, log_prior - _proposal_log_density(
            logits, self._centre, self._root
        )

    def adapt(self, current_idx: int, log_ratio: np.ndarray) -> None:
        """Refit the proposal using all importance ratios and resume from column ``current_idx``."""
        self._centre, self._root = _fit_proposal(self._logits, log_ratio)
        self._logits = self._logits[[current_idx]]


def stage_lengths(warmup: int, num_draws: int) -> list[int]:
    """Return each stage's length. The proposal adapts between stages, and only the last is kept."""
    return [max(warmup // _WARMUP_STAGES, 1)] * _WARMUP_STAGES + [num_draws]


def sample_chain(
    z: np.ndarray, damping: float, warmup: int, num_draws: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Run one chain and return its post-warm-up draws, each with its final smoother state."""
    proposal = WeightProposal(rng)
    for num_steps in stage_lengths(warmup, num_draws):
        weights, log_prior_ratio = proposal.draw(num_steps)
        smoother, fits, log_likelihood = _evaluate_weights(z, damping, weights)
        draw_indices = _run_metropolis_hastings(log_likelihood + log_prior_ratio, rng)
        proposal.adapt(draw_indices[-1], log_likelihood + log_prior_ratio)

    noise_scale, coefficients = fits.draw(draw_indices, rng)
    return {
        **extract_draw_states(smoother, weights, draw_indices, coefficients),
        "noise_scale": noise_scale,
    }


def init_filter(
    z: np.ndarray, damping: float, weights: np.ndarray, initial_season: np.ndarray
) -> tuple[Smoother, np.ndarray]:
    """Return a smoother over all weight columns and its inputs: both trend regressors and the data."""
    columns = np.column_stack([np.ones(len(z)), log_trend(np.arange(len(z))), z])
    season = initial_season.reshape(PERIOD, 1, -1) * np.array([[0], [0], [1]])
    return Smoother(damping, np.ascontiguousarray(weights), season), columns[:, :, None]


def extract_draw_states(
    smoother: Smoother,
    weights: np.ndarray,
    draw_indices: np.ndarray,
    coefficients: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return each draw's trend, final state and weights from a smoother run over the full series."""
    detrend_coefs = np.vstack([-coefficients.T, np.ones(len(draw_indices))])
    return {
        "intercept": coefficients[:, 0],
        "slope": coefficients[:, 1],
        "level": (smoother.level[:, draw_indices] * detrend_coefs).sum(axis=0),
        "local_slope": (smoother.slope[:, draw_indices] * detrend_coefs).sum(axis=0),
        "season": (smoother.season[:, :, draw_indices] * detrend_coefs).sum(axis=1).T,
        "level_weight": weights[0, draw_indices],
        "slope_weight": weights[1, draw_indices],
        "season_weight": weights[2, draw_indices],
    }


def predict(draws, horizon: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Return the predictive median, 5% and 95% quantiles and mean seasonality over all draws.

    Each draw contributes an antithetic pair of noise paths, which reduces the variance of the
    median. The noise is Student-t if the draws have a ``noise_df``, and normal otherwise.
    """
    hours_ahead = np.arange(1, horizon + 1)
    hours = draws.hours - 1 + hours_ahead
    season = draws.season.reshape(-1, PERIOD).T[hours % PERIOD]
    expected = (
        draws.intercept
        + np.outer(log_trend(hours), draws.slope)
        + draws.level
        + np.outer(np.cumsum(draws.damping**hours_ahead), draws.local_slope)
        + season
    )
    weights = (draws.level_weight, draws.slope_weight, draws.season_weight)
    if hasattr(draws, "noise_df"):
        shocks = rng.standard_t(draws.noise_df, expected.shape)
    else:
        shocks = rng.standard_normal(expected.shape)
    noise = simulate_noise_paths(draws.damping, weights, draws.noise_scale * shocks)
    paths = np.hstack([expected + noise, expected - noise])
    low, median, high = np.quantile(paths, [0.05, 0.5, 0.95], axis=1)
    return {
        "hours_ahead": hours_ahead,
        "prediction_z": median,
        "low_z": low,
        "high_z": high,
        "season_z": season.mean(axis=1),
    }


def _evaluate_weights(z: np.ndarray, damping: float, weights: np.ndarray):
    """Filter both trend regressors and the data under each column of weights."""
    smoother, inputs = init_filter(z, damping, weights, seasonal_means(z - z.mean()))
    gram = np.zeros((3, 3, weights.shape[1]))
    with np.errstate(over="ignore", invalid="ignore"):
        for values in inputs:
            errors = smoother.observe(values)
            gram += errors[:, None] * errors
    is_stable = gram[0, 0] < _DIVERGENCE_THRESHOLD * len(z)
    fits = RegressionBatch(
        np.where(is_stable[:, None, None], gram.T, np.eye(3)), len(z)
    )
    return smoother, fits, np.where(is_stable, fits.log_evidence, -np.inf)


def _proposal_log_density(
    points: np.ndarray, centre: np.ndarray, root: np.ndarray
) -> np.ndarray:
    """Return the log density of the multivariate Student-t proposal, up to a constant."""
    mahalanobis_sq = np.square(np.linalg.solve(root, (points - centre).T)).sum(axis=0)
    return (
        -0.5 * (_PROPOSAL_DOF + len(centre)) * np.log1p(mahalanobis_sq / _PROPOSAL_DOF)
    )


def _run_metropolis_hastings(
    log_ratio: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Start at index 0, accept or reject each later proposal, and return the index after each step."""
    current_idx, draw_indices = 0, []
    for proposed_idx, neg_log_u in enumerate(
        rng.exponential(size=len(log_ratio) - 1), start=1
    ):
        if log_ratio[proposed_idx] + neg_log_u > log_ratio[current_idx]:
            current_idx = proposed_idx
        draw_indices.append(current_idx)
    return np.array(draw_indices)


def _fit_proposal(
    points: np.ndarray, log_ratio: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the importance-weighted mean and the Cholesky factor of the covariance.

    The importance weights are tempered until the effective sample size is large enough.
    """
    for power in 0.8 ** np.arange(100):
        importance_weights = np.exp(power * (log_ratio - log_ratio.max()))
        importance_weights /= importance_weights.sum()
        if 1 / np.square(importance_weights).sum() >= _MIN_ESS_FRACTION * len(points):
            break
    centre = importance_weights @ points
    covariance = (importance_weights * (points - centre).T) @ (points - centre)
    return centre, np.linalg.cholesky(covariance + 1e-4 * np.eye(len(centre)))
