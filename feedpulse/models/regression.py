"""Exact posteriors for a batch of Bayesian linear regressions with flat priors.

Both time series models are linear in their coefficients once the smoothing parameters are fixed.
Filtering the regressors along with the target reduces each setting to an ordinary regression.
"""

from __future__ import annotations

import numpy as np


class RegressionBatch:
    """One regression per matrix in ``cross_products``, ordered regressors first and target last."""

    def __init__(self, cross_products: np.ndarray, num_observations: int) -> None:
        precision = cross_products[:, :-1, :-1]
        xty = cross_products[:, :-1, -1]
        self.covariance = np.linalg.inv(precision)
        self.coefficients = np.einsum("kij,kj->ki", self.covariance, xty)
        explained_ss = np.einsum("ki,ki->k", self.coefficients, xty)
        self.residual = np.maximum(
            cross_products[:, -1, -1] - explained_ss, np.finfo(float).tiny
        )
        self.freedom = num_observations - precision.shape[-1]
        self.log_evidence = -0.5 * (
            np.linalg.slogdet(precision)[1] + self.freedom * np.log(self.residual)
        )

    def draw(
        self, indices: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a noise scale and coefficients from the posterior of each selected regression."""
        noise_scale = np.sqrt(
            self.residual[indices] / rng.chisquare(self.freedom, len(indices))
        )
        mean = self.coefficients[indices]
        cholesky_factor = np.linalg.cholesky(self.covariance[indices])
        offsets = np.einsum(
            "kij,kj->ki", cholesky_factor, rng.standard_normal(mean.shape)
        )
        return noise_scale, mean + noise_scale[:, None] * offsets
