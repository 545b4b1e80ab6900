"""SetSketch: a mergeable, locality-sensitive summary of a set (Ertl, 2021).

Each register draws an exponential value for every element and keeps the minimum, quantized to
powers of ``BASE``, so one byte per register covers any cardinality. Registers of two sets match
with a probability close to their Jaccard similarity, and the sketch of a union is the element-wise
maximum.
"""

from __future__ import annotations

import numpy as np

from curbside.llm.words import mix64

BASE = 1.1
_RATE = 10.0
_MAX_REGISTER_VALUE = 255
_ELEMENTS_PER_BATCH = 256
_GRID = np.linspace(0.0, 1.0, 129)


class SetSketch:
    """Builds sketches with ``size`` registers from sets of well-mixed 64-bit hashes."""

    def __init__(self, size: int):
        self._factors = (
            mix64(np.arange(1, size + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self._draws = np.empty((_ELEMENTS_PER_BATCH, size), np.uint32)

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Compute the registers for a set. An empty set gives all zeros."""
        seeds = (elements.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(seeds), _ELEMENTS_PER_BATCH):
            batch = seeds[start : start + _ELEMENTS_PER_BATCH]
            hashes = np.multiply(batch, self._factors, out=self._draws[: len(batch)])
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        minima = -np.log1p(min_hashes / -float(1 << 32)) / _RATE
        return np.clip(
            1 - np.log(minima) / np.log(BASE), 0, _MAX_REGISTER_VALUE
        ).astype(np.uint8)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of Jaccard similarity, given row-wise pairs of sketches and their set sizes.

    Uses the counts of greater, smaller and equal registers, which is more informative than the
    equal count alone when the set sizes differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._greater = np.count_nonzero(left > right, axis=1)[:, None]
        self._smaller = np.count_nonzero(left < right, axis=1)[:, None]
        self._equal = left.shape[1] - self._greater - self._smaller
        self._share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self._ceiling = np.minimum(left_sizes / right_sizes, right_sizes / left_sizes)[
            :, None
        ]

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood estimate of each pair's Jaccard similarity."""
        grid = self._ceiling * _GRID
        return grid[np.arange(len(grid)), self._log_likelihood(grid).argmax(axis=1)]

    def evidence_against(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio (nats) of the estimate vs similarity >= ``threshold``."""
        mle = self.estimate()[:, None]
        constrained_mle = np.minimum(np.maximum(mle, threshold), self._ceiling)
        return (self._log_likelihood(mle) - self._log_likelihood(constrained_mle))[:, 0]

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def compute_p_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            prob = -np.log1p(
                (other_share * similarity - share) * (1 - 1 / BASE)
            ) / np.log(BASE)
            return np.maximum(prob, 1e-12)

        p_greater = compute_p_greater(self._share, 1 - self._share)
        p_smaller = compute_p_greater(1 - self._share, self._share)
        p_equal = np.maximum(1 - p_greater - p_smaller, 1e-12)
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + self._equal * np.log(p_equal)
        )
