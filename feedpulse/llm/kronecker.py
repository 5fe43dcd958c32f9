"""Exact batched integer inner products using Kronecker substitution.

The same component of several candidates is packed into separate bit fields of one wide integer,
with a bias that keeps every field non-negative. A single multiplication by the anchor's component
scales all fields at once, and summing over components leaves each candidate's score in its field.
"""

from __future__ import annotations

import math

import numpy as np

_MACHINE_BITS = 64
# Number of fields per arbitrary-precision Python int, used when scores overflow a machine word.
_FIELDS_PER_BIG_INTEGER = 16
# Bucket boundaries for a vector's largest absolute component. Each bucket is packed separately.
_MAGNITUDE_THRESHOLDS = 2.0 ** np.array([11, 24, 48, 160])


class PackedCandidates:
    """Bit-packed integer vectors for scoring against anchors with norm at most ``anchor_norm``.

    Vectors are the rows of an integer-valued float64 matrix. By the Cauchy-Schwarz inequality,
    scores are bounded by the product of the norms, which determines the field ``width``.
    """

    def __init__(self, candidates: np.ndarray, anchor_norm: int):
        self._count, dimensions = candidates.shape
        self._bias = norm_upper_bound(candidates)
        self._bound = self._bias * max(anchor_norm, 1)
        self.width = max((2 * self._bound).bit_length(), 1)
        self._is_native = self.width < _MACHINE_BITS
        self.fields = (
            _MACHINE_BITS // self.width if self._is_native else _FIELDS_PER_BIG_INTEGER
        )
        self._shifts = [field * self.width for field in range(self.fields)]

        padding = np.zeros((-self._count % self.fields, dimensions))
        biased = self._integers(np.vstack([candidates, padding])) + self._bias
        rows_by_field = np.split(biased, self.fields)
        self._words = sum(
            rows << shift for rows, shift in zip(rows_by_field, self._shifts)
        )

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product of every anchor-candidate pair, as int64 if all scores fit."""
        anchors = self._integers(anchors)
        sums = np.einsum("ad,wd->aw", anchors, self._words)
        # Intermediate sums can borrow across fields and overflow the machine word. Both effects
        # cancel out once the bias is corrected to bring every field back into range.
        bias_correction = (self._bound - self._bias * anchors.sum(axis=1))[:, None]
        sums += sum(bias_correction << shift for shift in self._shifts)
        fields = [(sums >> shift) & (2**self.width - 1) for shift in self._shifts]
        return np.hstack(fields)[:, : self._count] - self._bound

    def _integers(self, values: np.ndarray) -> np.ndarray:
        return (
            values.astype(np.int64)
            if self._is_native
            else np.frompyfunc(int, 1, 1)(values)
        )


def group_by_magnitude(vectors: np.ndarray) -> list[np.ndarray]:
    """Group row indices by vector magnitude, in ascending index order within each group.

    The largest vector in a pack determines the width of every field, so outliers must be packed
    separately.
    """
    buckets = np.digitize(np.abs(vectors).max(axis=1, initial=0), _MAGNITUDE_THRESHOLDS)
    return [np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)]


def norm_upper_bound(vectors: np.ndarray) -> int:
    """Return a positive integer upper bound on the Euclidean norm of every row."""
    # Scaling by a power of two is exact and prevents overflow when squaring large values.
    exponent = max(math.frexp(np.abs(vectors).max(initial=0))[1] - 256, 0)
    norm = np.linalg.norm(np.ldexp(vectors, -exponent), axis=1).max(initial=0)
    return (int(norm * (1 + 1e-9)) + 1) << exponent
