"""Document quality classifier using regularized quadratic discriminant analysis on text statistics.

Based on Friedman, "Regularized discriminant analysis" (1989). Good and bad documents are each
modelled as a multivariate Gaussian, fitted on all labelled rows from sufficient statistics
aggregated on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, lit

from feedpulse.llm.frames import select_id_and_text
from feedpulse.llm.text_statistics import STATISTICS, text_statistics

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """One class's Gaussian density, weighted by its prior. The covariance is factorized only once."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        """Compute the Cholesky factor of the covariance and precompute the terms used for scoring."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes.

        This is ``log_scale`` minus half the squared Mahalanobis distance.
        """
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return self.log_scale - 0.5 * (whitened**2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for bad (label 0) and good (label 1) documents."""

    bad: ClassDensity
    good: ClassDensity

    @property
    def tells_apart(self) -> bool:
        """Whether scores depend on the text, which requires a training example of each class."""
        return not np.array_equal(self.bad.mean, self.good.mean)

    def score(self, statistics: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text with these ``text_statistics`` is good."""

        @arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            features = rows.flatten().to_numpy().reshape(len(rows), len(self.good.mean))
            log_odds = self.good.log_density(features) - self.bad.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_probability(statistics)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and text ``statistics``, the only features used for scoring.

    Null text is treated as empty, long text is not truncated, and duplicate rows are preserved.
    Rows with a null id are dropped and other columns are ignored. Empty input produces empty output.
    """
    return select_id_and_text(docs).select(
        "doc_id", text_statistics("text").alias("statistics")
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows from ``extract_features`` whose id has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards
    the diagonal matrix of overall feature variances by ``shrinkage``. This keeps it positive
    definite even when the examples are few or nearly identical.

    Null and other label values are ignored, as are ids with conflicting labels. Duplicate labels
    count once, while duplicate documents each count. If either class has no examples, every text
    gets the same score: the smoothed fraction of good examples, or 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
        )
    quality = col("quality").try_cast("double")
    mean_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("label"))
    )
    sums = _moment_sums(
        features.select("doc_id", "statistics").join(mean_labels, "doc_id")
    )

    counts = sums[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall_stats = _mean_and_covariance(sums.sum(axis=0))
    class_stats = (
        list(map(_mean_and_covariance, sums))
        if counts.all()
        else [overall_stats, overall_stats]
    )
    pooled_covariance = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    shrinkage_target = np.diag(np.maximum(np.diag(overall_stats[1]), _MIN_VARIANCE))
    densities = []
    for prior, (mean, class_covariance) in zip(priors, class_stats):
        covariance = (1 - shrinkage) * (
            (1 - pooling) * class_covariance + pooling * pooled_covariance
        )
        densities.append(
            ClassDensity.of(prior, mean, covariance + shrinkage * shrinkage_target)
        )
    return QualityModel(*densities)


def _moment_sums(examples: DataFrame) -> np.ndarray:
    """Sum the outer products z z' per label, where z is 1 followed by the row's statistics.

    The aggregation runs in the JVM: a second Python UDF in the feature extraction stage would
    double each executor's Python workers, which hold their memory until the application ends.
    """
    z = [lit(1.0), *(col("statistics")[i] for i in range(len(STATISTICS)))]
    row_idx, col_idx = np.triu_indices(len(z))
    product_sums = array(*(F.sum(z[i] * z[j]) for i, j in zip(row_idx, col_idx)))
    by_label = examples.filter(col("label").isin(0, 1)).groupBy(
        col("label").cast("int")
    )
    sums = np.zeros((2, len(z), len(z)))
    for label, totals in by_label.agg(product_sums).collect():
        sums[label, row_idx, col_idx] = sums[label, col_idx, row_idx] = totals
    return sums


def _mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moments = sums / max(sums[0, 0], 1)
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
