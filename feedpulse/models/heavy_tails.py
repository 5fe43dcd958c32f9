"""The Bayesian damped trend model with Student-t noise, whose degrees of freedom are also sampled.

Each MCMC iteration has three steps:

- The smoothing weights are proposed independently of the current state, so the recurrence runs
  once per stage. The trend moves with them, keeping its standardized offset from the fit.
- Student-t noise is normal noise with a latent precision per hour. Given those precisions, which
  are small for bursts and outages, the trend and the initial season are drawn in a Gibbs step.
- The scale and the degrees of freedom use random-walk Metropolis updates with the precisions
  integrated out, which mixes far better than sampling them conditional on the precisions.

The prior on the degrees of freedom is 1 plus Gamma(2, 0.1), following Juárez and Steel, "Model-based
clustering of non-Gaussian panel data based on skew-t distributions" (2010).
"""

from __future__ import annotations

from math import exp, lgamma, log

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedpulse.models.bayesian_trend import (
    WeightProposal,
    extract_draw_states,
    init_filter,
    stage_lengths,
)
from feedpulse.models.damped_trend import PERIOD, Smoother, seasonal_means

_DOF_PRIOR_RATE = 0.1
# Random-walk step sizes for the log degrees of freedom, in units of 1 / sqrt(series length).
_DOF_STEPS = (8, 20, 50)
# The recurrence is treated as unstable once a unit regressor's mean squared error reaches this.
_DIVERGENCE_THRESHOLD = 1e6


def sample_chain(
    z: np.ndarray, damping: float, warmup: int, num_draws: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Run one chain and return its post-warm-up draws, each with its final smoother state."""
    proposal = WeightProposal(rng)
    noise = _NoiseState(np.diff(np.unique(z)).min(initial=1), rng)
    precisions, params, season = (
        np.ones(len(z)),
        np.zeros(1 + PERIOD),
        seasonal_means(z - z.mean()),
    )
    for num_steps in stage_lengths(warmup, num_draws):
        weights, log_prior_ratio = proposal.draw(num_steps)
        fits = _LinearizedFits(z, damping, weights, season, precisions)
        log_correction = log_prior_ratio + fits.log_volume
        current_idx = 0
        chain = []
        errors = fits.errors(current_idx, params)
        for proposed_idx in range(1, num_steps + 1):
            proposed_errors = fits.errors(proposed_idx, params)
            log_likelihood_ratio = noise.log_density(
                proposed_errors
            ) - noise.log_density(errors)
            if (
                log_likelihood_ratio + log_correction[proposed_idx] + rng.exponential()
                > log_correction[current_idx]
            ):
                current_idx = proposed_idx
                errors = proposed_errors
            noise.walk(errors)
            precisions = noise.draw_precisions(errors)
            params = fits.draw_place(current_idx, precisions, noise.scale, rng)
            errors = fits.errors(current_idx, params)
            trend = fits.trend(current_idx, params)
            chain.append(
                (current_idx, trend, _offsets(params), noise.scale, noise.freedom)
            )
        log_densities = [
            noise.log_density(fits.errors(idx, params)) for idx in range(num_steps + 1)
        ]
        proposal.adapt(current_idx, log_correction + log_densities)

    draw_indices, trends, offsets, scales, dofs = map(np.array, zip(*chain))
    smoother, inputs = init_filter(
        z, damping, weights[:, draw_indices], (season + offsets).T
    )
    for values in inputs:
        smoother.observe(values)
    states = extract_draw_states(
        smoother, weights[:, draw_indices], np.arange(num_draws), trends
    )
    return {**states, "noise_scale": scales, "noise_df": dofs}


class _LinearizedFits:
    """One-step errors as a linear function of a ``params`` vector, for each column of weights.

    The first two entries are the trend's offset from the weighted least-squares fit, whitened so
    that the fit's covariance is the same for all weights; ``log_volume`` is the log Jacobian
    determinant of that transform. The remaining entries adjust the initial season.
    """

    def __init__(
        self,
        z: np.ndarray,
        damping: float,
        weights: np.ndarray,
        season: np.ndarray,
        precisions: np.ndarray,
    ):
        smoother, inputs = init_filter(z, damping, weights, season)
        # Impulse response of the errors to the first seasonal offset. Later ones are lagged copies.
        impulse_smoother = Smoother(damping, weights, np.eye(PERIOD)[0])
        filtered = np.empty((weights.shape[1], 4, len(z)))
        with np.errstate(over="ignore", invalid="ignore"):
            for hour, values in enumerate(inputs):
                filtered[:, :3, hour] = smoother.observe(values).T
                filtered[:, 3, hour] = -impulse_smoother.observe(0.0)
            is_stable = np.square(filtered[:, 0]).mean(axis=1) < _DIVERGENCE_THRESHOLD
        filtered[~is_stable] = inputs.T[:, [0, 1, 2, 2]]
        regressors = filtered[:, :2]
        data = filtered[:, 2]
        self._echoes = filtered[:, 3]
        weighted = regressors * precisions
        covariance = np.linalg.inv(weighted @ regressors.swapaxes(1, 2))
        self._centres = (covariance @ (weighted @ data[..., None]))[..., 0]
        self._roots = np.linalg.cholesky(covariance)
        self._residuals = data - np.einsum("ki,kit->kt", self._centres, regressors)
        self._trends = self._roots.swapaxes(1, 2) @ regressors
        self.log_volume = np.where(
            is_stable, np.linalg.slogdet(self._roots)[1], -np.inf
        )

    def errors(self, proposal_idx: int, params: np.ndarray) -> np.ndarray:
        seasonal_effect = np.convolve(self._echoes[proposal_idx], _offsets(params))[
            : 1 - PERIOD
        ]
        return (
            self._residuals[proposal_idx]
            - params[:2] @ self._trends[proposal_idx]
            - seasonal_effect
        )

    def trend(self, proposal_idx: int, params: np.ndarray) -> np.ndarray:
        return self._centres[proposal_idx] + self._roots[proposal_idx] @ params[:2]

    def draw_place(
        self,
        proposal_idx: int,
        precisions: np.ndarray,
        scale: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        padded = np.concatenate([np.zeros(PERIOD - 1), self._echoes[proposal_idx]])
        lagged_responses = sliding_window_view(padded, len(precisions))[::-1]
        regressors = np.vstack(
            [self._trends[proposal_idx], lagged_responses[:-1] - lagged_responses[-1]]
        )
        weighted = regressors * precisions
        chol = np.linalg.cholesky(weighted @ regressors.T)
        whitened_mean = np.linalg.solve(chol, weighted @ self._residuals[proposal_idx])
        return np.linalg.solve(
            chol.T, whitened_mean + scale * rng.standard_normal(len(chol))
        )


def _offsets(params: np.ndarray) -> np.ndarray:
    """Return the initial season's offsets from the hourly means.

    They are constrained to sum to zero, since the trend already accounts for the level.
    """
    return np.append(params[2:], -params[2:].sum())


class _NoiseState:
    """A chain's current scale and degrees of freedom, with overdispersed initial values.

    Counts are discrete, so the quantization variance of one ``step`` is added to each squared
    error. Otherwise the many identical values in a low-volume series would drive the scale to zero.
    """

    def __init__(self, step: float, rng: np.random.Generator):
        self._rounding, self._rng = step**2 / 12, rng
        self.scale = exp(rng.uniform(-2, 0))
        self.freedom = 1 + exp(rng.uniform(0, 4))

    def log_density(self, errors: np.ndarray) -> float:
        return _log_posterior(errors**2 + self._rounding, self.scale, self.freedom)

    def draw_precisions(self, errors: np.ndarray) -> np.ndarray:
        divisor = self.freedom + (errors**2 + self._rounding) / self.scale**2
        return self._rng.chisquare(self.freedom + 1, len(errors)) / divisor

    def walk(self, errors: np.ndarray) -> None:
        squares = errors**2 + self._rounding
        base_step = len(errors) ** -0.5
        log_prob = _log_posterior(squares, self.scale, self.freedom)
        for dof_step in _DOF_STEPS:
            scale = self.scale * exp(self._rng.normal(0, 2.5 * base_step))
            log_prob = self._offer(squares, log_prob, scale, self.freedom)
            # Heavier tails need a smaller scale, so propose both to stay on the likelihood ridge.
            dof = 1 + (self.freedom - 1) * exp(
                self._rng.normal(0, min(dof_step * base_step, 2))
            )
            scale = self.scale * (1 + 1 / self.freedom) / (1 + 1 / dof)
            log_prob = self._offer(squares, log_prob, scale, dof)

    def _offer(
        self, squares: np.ndarray, log_prob: float, scale: float, dof: float
    ) -> float:
        proposed_log_prob = _log_posterior(squares, scale, dof)
        if proposed_log_prob + self._rng.exponential() <= log_prob:
            return log_prob
        self.scale, self.freedom = scale, dof
        return proposed_log_prob


def _log_posterior(squares: np.ndarray, scale: float, dof: float) -> float:
    """Return the log posterior density of ``log(scale)`` and ``log(dof - 1)``, up to a constant."""
    log_normalizer = lgamma((dof + 1) / 2) - lgamma(dof / 2) - log(dof) / 2 - log(scale)
    neg_log_kernel = (dof + 1) / 2 * np.log1p(squares / (dof * scale**2)).sum()
    log_prior = 2 * log(dof - 1) - _DOF_PRIOR_RATE * dof
    return len(squares) * log_normalizer - neg_log_kernel + log_prior
