"""Minimum covariance determinant (MCD) estimation for frequency-weighted points.

The search uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999). As in Boudt
et al. (2020), each covariance is regularized by adding the identity matrix, so it stays invertible
when most points share a coordinate value. Features should therefore be scaled so that one unit is
their smallest meaningful difference.
"""

import math
from typing import NamedTuple

import numpy as np

_RANDOM_STARTS = 8
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    if value <= 0:
        return 0.0
    shape, half_value = dof / 2, value / 2
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total += term
        shape += 1
        term *= half_value / shape
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


class Ellipsoid(NamedTuple):
    center: np.ndarray
    covariance: np.ndarray

    @classmethod
    def around(
        cls, points: np.ndarray, counts: np.ndarray, scale: float = 1.0
    ) -> "Ellipsoid":
        center = counts @ points / counts.sum()
        centered = points - center
        scatter = (centered.T * counts) @ centered / counts.sum()
        return cls(center, scale * scatter + np.eye(len(center)))

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        centered = points - self.center
        return (centered @ np.linalg.inv(self.covariance) * centered).sum(axis=1)


def find_mcd_subset(
    points: np.ndarray, counts: np.ndarray, subset_size: int
) -> np.ndarray:
    """Return each point's count in the lowest-determinant subset of `subset_size` found."""

    def run_c_steps(estimate: Ellipsoid) -> tuple[float, np.ndarray]:
        min_determinant, best_subset = math.inf, counts
        while True:
            order = np.argsort(estimate.squared_distances(points), kind="stable")
            subset = np.empty_like(counts)
            subset[order] = np.diff(
                np.minimum(np.cumsum(counts[order]), subset_size), prepend=0
            )
            estimate = Ellipsoid.around(points, subset)
            determinant = np.linalg.det(estimate.covariance)
            if determinant >= min_determinant:
                return min_determinant, best_subset
            min_determinant, best_subset = determinant, subset

    sampled_indices = np.random.default_rng(0).choice(
        len(points), _RANDOM_STARTS, p=counts / counts.sum()
    )
    initial_estimates = [
        Ellipsoid(center, np.eye(len(center)))
        for center in points[np.unique(sampled_indices)]
    ]
    results = map(run_c_steps, [Ellipsoid.around(points, counts), *initial_estimates])
    return min(results, key=lambda result: result[0])[1]


class RobustFit:
    """Reweighted MCD estimator based on the most concentrated `support` fraction of the points."""

    def __init__(self, n_features: int, support: float) -> None:
        def consistency_factor(fraction: float) -> float:
            return fraction / chi_square_cdf(
                chi_square_quantile(fraction, n_features), n_features + 2
            )

        self._support = support
        self._raw_factor = consistency_factor(support)
        self._reach = chi_square_quantile(_REWEIGHTING_QUANTILE, n_features)
        self._final_factor = consistency_factor(_REWEIGHTING_QUANTILE)

    def __call__(self, points: np.ndarray, counts: np.ndarray) -> Ellipsoid:
        subset = find_mcd_subset(
            points, counts, math.ceil(self._support * counts.sum())
        )
        raw_estimate = Ellipsoid.around(points, subset, self._raw_factor)
        is_inlier = raw_estimate.squared_distances(points) <= self._reach
        return Ellipsoid.around(points, counts * is_inlier, self._final_factor)
