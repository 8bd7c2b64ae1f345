"""Multivariate Gaussians estimated from sufficient statistics and evaluated as Spark expressions.

The *moments* of a set of vectors are the upper triangle of the sum of ``[1, x] [1, x]^T``: their
count, sums and sums of products. Moments are additive, so partial aggregates can be merged.
"""

import math
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


def moment_count(dimensions: int) -> int:
    """Return the number of moments for vectors of the given dimensionality."""
    return (dimensions + 1) * (dimensions + 2) // 2


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Compute the moments of the rows of a matrix."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return (augmented.T @ augmented)[np.triu_indices(augmented.shape[1])]


def sum_moments(vector_col: str, dimensions: int) -> Column:
    """Return an aggregate expression that computes the moments of an array column."""
    terms = ["1D", *(f"{vector_col}[{i}]" for i in range(dimensions))]
    sums = [f"sum({a} * {b})" for i, a in enumerate(terms) for b in terms[i:]]
    return expr(f"array({', '.join(sums)})")


def mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance from moments, or zeros if the count is zero."""
    size = math.isqrt(2 * len(moments))
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = np.asarray(moments) / max(moments[0], 1)
    products += np.triu(products, 1).T
    mean = products[0, 1:]
    return mean, products[1:, 1:] - np.outer(mean, mean)


def chi_square_cdf(x: float, dimensions: int) -> float:
    """Return the chi-square CDF at ``x`` with ``dimensions`` degrees of freedom."""
    half_x, shape = x / 2, dimensions / 2
    term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total += term
        shape += 1
        term *= half_x / shape
    return total


@cache
def chi_square_limit(share: float, dimensions: int) -> float:
    """Return the chi-square quantile for probability ``share``, a squared-distance cutoff."""
    low, high = 0.0, 200.0 + 4 * dimensions
    while high - low > 1e-9:
        mid = (low + high) / 2
        if chi_square_cdf(mid, dimensions) < share:
            low = mid
        else:
            high = mid
    return high


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution with a cached Cholesky factor."""

    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        """The lower triangular Cholesky factor of the covariance matrix."""
        return np.linalg.cholesky(self.covariance)

    @cached_property
    def whitening(self) -> np.ndarray:
        """The whitening matrix, which maps ``[1, x]`` to independent standard normal values."""
        inverse = np.linalg.inv(self.cholesky)
        return np.column_stack([-inverse @ self.mean, inverse])

    @property
    def log_determinant(self) -> float:
        """The log-determinant of the covariance matrix."""
        return 2 * float(np.log(np.diag(self.cholesky)).sum())

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row from the mean."""
        return np.square(vectors @ self.whitening[:, 1:].T + self.whitening[:, 0]).sum(
            axis=1
        )


def squared_distance(vector_col: str, whitening_col: str, dimensions: int) -> Column:
    """Return an array column's squared Mahalanobis distance, given a flattened whitening matrix."""
    squares = []
    for i in range(dimensions):
        offset = i * (dimensions + 1)
        terms = [
            f"{whitening_col}[{offset + 1 + j}] * {vector_col}[{j}]"
            for j in range(i + 1)
        ]
        squares.append(f"pow({whitening_col}[{offset}] + {' + '.join(terms)}, 2)")
    return expr(" + ".join(squares))
