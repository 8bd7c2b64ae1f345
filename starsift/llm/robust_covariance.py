"""Minimum covariance determinant (MCD) estimation for many groups of any size.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's vectors.
It is found with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the vectors
nearest to the current estimate and refit. A C-step never increases the determinant.

Each group is hash-partitioned into slices. Each slice first runs C-steps independently from several
initializations. The pooled result is then refined over the whole group, with each slice
contributing its nearest vectors, until the determinant converges. Every step uses all vectors, and
only sums are shuffled. A final reweighting step refits on all inliers to improve precision.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from starsift.llm.gaussians import (
    Gaussian,
    chi_square_limit,
    chi_square_cdf,
    mean_and_scatter,
    moment_count,
    compute_moments,
)
from starsift.llm.jobs import ship_library, store
from starsift.operators.joins import lookup_join, with_group_size
from starsift.storage.scratch import Scratch

SLICE_ROWS = 1024

# Random initializations per slice, and how many of the best overall are run to convergence.
_RANDOM_STARTS, _FINISHED_STARTS = 14, 3

# A group has converged once a step's estimated decrease in log-determinant is below this.
_TOLERANCE = 0.005

# The reweighting step includes all vectors within this quantile of the estimated distribution.
_REWEIGHTED_SHARE = 0.975


@cache
def _consistency_factor(share: float, dimensions: int) -> float:
    """Return the covariance correction for a Gaussian truncated to its central ``share``."""
    return share / chi_square_cdf(chi_square_limit(share, dimensions), dimensions + 2)


def _estimate_gaussian(moments: np.ndarray, share: float) -> Gaussian:
    """Fit a Gaussian from the moments of its central ``share``, adding 1 to each variance."""
    mean, scatter = mean_and_scatter(moments)
    return Gaussian(
        mean, _consistency_factor(share, len(mean)) * scatter + np.eye(len(mean))
    )


def _select_nearest(
    vectors: np.ndarray, distances: np.ndarray, support: float
) -> np.ndarray:
    count = math.ceil(support * len(vectors))
    return vectors[np.argpartition(distances, count - 1)[:count]]


def _concentration_step(
    support: float, vectors: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Return the nearest vectors' moments, followed by the total gain over the previous subset."""
    estimate = _estimate_gaussian(moments, support)
    nearest = _select_nearest(vectors, estimate.squared_distances(vectors), support)
    prev_mean_sq_dist = np.trace(
        np.linalg.solve(estimate.covariance, mean_and_scatter(moments)[1])
    )
    return np.append(
        compute_moments(nearest),
        (prev_mean_sq_dist - estimate.squared_distances(nearest)).sum(),
    )


def _iter_initial_distances(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield initial distances, first from the medians and then from random minimal subsets."""
    deviations = vectors - np.median(vectors, axis=0)
    scaled = deviations / (1 + np.median(np.abs(deviations), axis=0))
    yield np.square(scaled).sum(axis=1)
    yield np.abs(scaled).max(axis=1)
    rng = np.random.default_rng(0)
    for subset in rng.choice(vectors, (_RANDOM_STARTS, vectors.shape[1] + 1)):
        yield _estimate_gaussian(compute_moments(subset), 1).squared_distances(vectors)


def concentrate(support: float, vectors: np.ndarray) -> np.ndarray:
    """Run MCD in memory and return the moments of the selected ``support`` fraction of vectors."""

    def compute_log_determinant(moments: np.ndarray) -> float:
        return _estimate_gaussian(moments, support).log_determinant

    def run_to_convergence(moments: np.ndarray) -> np.ndarray:
        while (step_result := _concentration_step(support, vectors, moments))[
            -1
        ] > _TOLERANCE:
            moments = step_result[:-1]
        return moments

    candidates = [
        compute_moments(_select_nearest(vectors, distances, support))
        for distances in _iter_initial_distances(vectors)
    ]
    return min(
        map(
            run_to_convergence,
            sorted(candidates, key=compute_log_determinant)[:_FINISHED_STARTS],
        ),
        key=compute_log_determinant,
    )


def _reweight(support: float, vectors: np.ndarray, moments: np.ndarray) -> np.ndarray:
    threshold = chi_square_limit(_REWEIGHTED_SHARE, vectors.shape[1])
    return compute_moments(
        vectors[
            _estimate_gaussian(moments, support).squared_distances(vectors) <= threshold
        ]
    )


def _compute_whitening(moments: np.ndarray) -> np.ndarray:
    return _estimate_gaussian(moments, _REWEIGHTED_SHARE).whitening.ravel()


def _as_numpy(cell: pa.ListScalar) -> np.ndarray:
    values = cell.values
    if pa.types.is_list(values.type):
        return values.flatten().to_numpy().reshape(len(values), -1)
    return values.to_numpy()


def _apply_per_row(func: Callable[..., np.ndarray], *column_names: str) -> Column:
    """Apply a NumPy function row by row to columns of vectors or matrices."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [func(*map(_as_numpy, cells)) for cells in zip(*columns, strict=True)]
        return pa.array(results, pa.list_(pa.float64()))

    return arrow_udf(apply, "array<double>")(*column_names)


def _pool_moments(slices: DataFrame, result: Column, dimensions: int) -> DataFrame:
    """Sum slice moments per group. ``gain`` is averaged per vector, or null if not reported."""
    num_moments = moment_count(dimensions)
    sums_sql = ", ".join(f"sum(result[{i}])" for i in range(num_moments))
    return (
        slices.select("group", result.alias("result"))
        .groupBy("group")
        .agg(
            expr(f"array({sums_sql})").alias("moments"),
            expr(f"try_divide(sum(get(result, {num_moments})), sum(result[0]))").alias(
                "gain"
            ),
        )
    )


def robust_estimates(vectors: DataFrame, dimensions: int, support: float) -> DataFrame:
    """Return the flattened ``whitening`` matrix for each ``group`` of finite ``features`` vectors.

    Up to ``1 - support`` of a group may be arbitrary outliers. Every variance is increased by 1,
    so constant features are safe as long as one unit is the smallest meaningful difference.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must be between 0.5 and 1")
    spark = vectors.sparkSession
    ship_library(spark)
    slice_id = pmod(xxhash64("features"), ceil(col("size") / SLICE_ROWS)).alias("slice")
    grouped = with_group_size(vectors, ["group"], "size").groupBy("group", slice_id)
    with Scratch(spark) as input_scratch, Scratch(spark) as state_scratch:
        slices = input_scratch.store(
            grouped.agg(sort_array(collect_list("features")).alias("vectors"))
        )

        def run_step(step_func: Callable, estimates: DataFrame) -> DataFrame:
            result = _apply_per_row(partial(step_func, support), "vectors", "moments")
            return _pool_moments(
                lookup_join(slices, estimates, ["group"], "inner"), result, dimensions
            )

        initial_moments = _apply_per_row(partial(concentrate, support), "vectors")
        estimates = state_scratch.store(
            _pool_moments(slices, initial_moments, dimensions)
        )
        has_converged = coalesce(col("gain") <= _TOLERANCE, lit(False))
        while not estimates.filter(~has_converged).isEmpty():
            updated = run_step(_concentration_step, estimates.filter(~has_converged))
            estimates = state_scratch.supersede(
                estimates.filter(has_converged).unionByName(updated)
            )
        whitening = _apply_per_row(_compute_whitening, "moments").alias("whitening")
        return store(run_step(_reweight, estimates).select("group", whitening))
