"""Product family ratings adjusted for each author's rating bias.

The model is ``rating = mean + author offset + family offset``, fitted by ridge regression. Given
the family offsets, the optimal author offsets have a closed form, which reduces the problem to a
linear system in the family offsets. The conjugate gradient method solves it in a few iterations,
even when one account and one product share a third of all reviews, a skew under which alternating
least squares would converge very slowly.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starsift.errors import NotConvergedError
from starsift.operators.authors import filter_known_authors
from starsift.operators.joins import lookup_join
from starsift.storage.scratch import Scratch

_MAX_ITERATIONS = 500


def _aggregate_by_author_and_family(reviews: DataFrame, reg_param: float) -> DataFrame:
    """Aggregate review counts and rating sums per (author, family) pair.

    ``pull`` is the weight of the pair's reviews in the author's offset.
    """
    pair_stats = (
        filter_known_authors(reviews)
        .groupBy("user_id", "parent_asin")
        .agg(count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    author_totals = pair_stats.groupBy("user_id").agg(
        F.sum("reviews").alias("author_reviews"), F.sum("stars").alias("author_stars")
    )
    weight = col("reviews") / (col("author_reviews") + reg_param)
    return lookup_join(pair_stats, author_totals, ["user_id"], "inner").withColumn(
        "pull", weight
    )


def _build_normal_equations(
    pair_stats: DataFrame, global_mean: float, reg_param: float
) -> DataFrame:
    """Compute each family's diagonal entry, row sum and initial residual at zero offsets."""
    review_count = col("reviews")
    weight = col("pull")
    author_residual = col("author_stars") - global_mean * col("author_reviews")
    return pair_stats.groupBy("parent_asin").agg(
        F.sum(review_count).alias("review_count"),
        (reg_param + F.sum(review_count * (1 - weight))).alias("diagonal"),
        (reg_param * (1 + F.sum(weight))).alias("row_sum"),
        F.sum(
            col("stars") - global_mean * review_count - weight * author_residual
        ).alias("residual"),
        lit(0.0).alias("offset"),
        lit(0.0).alias("direction"),
    )


def _with_matrix_vector_product(
    families: DataFrame, pair_stats: DataFrame
) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``direction``.

    Only authors who reviewed multiple families contribute off-diagonal terms.
    """
    multi_family = pair_stats.filter(col("reviews") < col("author_reviews"))
    with_direction = lookup_join(
        multi_family,
        families.select("parent_asin", "direction"),
        ["parent_asin"],
        "inner",
    )
    weighted_direction = col("reviews") * col("direction")
    author_totals = with_direction.groupBy("user_id").agg(
        F.sum(weighted_direction).alias("author_push")
    )
    family_totals = (
        lookup_join(multi_family, author_totals, ["user_id"], "inner")
        .groupBy("parent_asin")
        .agg(
            F.sum(col("pull") * col("author_push")).alias("returned"),
            F.sum(col("pull") * col("reviews")).alias("own_share"),
        )
    )
    self_term = col("own_share") * col("direction")
    cross_terms = coalesce(col("returned") - self_term, lit(0.0))
    matvec = col("diagonal") * col("direction") - cross_terms
    return families.join(family_totals, "parent_asin", "left").select(
        *families.columns, matvec.alias("response")
    )


def compute_bias_adjusted_ratings(
    reviews: DataFrame, reg_param: float = 5.0, tolerance: float = 0.0005
) -> DataFrame:
    """Return ``review_count`` and ``adjusted_rating`` (global mean + family offset) per family.

    Reviews without an author are excluded. The system is diagonally dominant with no positive
    off-diagonal entries, so the largest ratio of residual to row sum bounds every offset's
    error. Iteration stops when that bound is within ``tolerance`` stars.
    """
    spark = reviews.sparkSession
    residual = col("residual")
    direction = col("direction")
    matvec = col("response")
    preconditioned_residual: Column = residual / col("diagonal")
    checkpoints = Scratch(spark)
    with Scratch(spark) as scratch:
        pair_stats = scratch.store(_aggregate_by_author_and_family(reviews, reg_param))
        global_mean = (
            pair_stats.agg(F.sum("stars") / F.sum("reviews")).first()[0] or 0.0
        )
        families = checkpoints.store(
            _build_normal_equations(pair_stats, global_mean, reg_param)
        )
        prev_rho = float("inf")
        for _ in range(_MAX_ITERATIONS):
            rho, error_bound = families.agg(
                F.sum(residual * preconditioned_residual),
                F.max(F.abs(residual) / col("row_sum")),
            ).first()
            if error_bound is None or error_bound <= tolerance:
                rating = (global_mean + col("offset")).alias("adjusted_rating")
                return families.select("parent_asin", "review_count", rating)

            beta = rho / prev_rho
            with_direction = families.withColumn(
                "direction", preconditioned_residual + beta * direction
            )
            curvature = Observation()
            families = checkpoints.supersede(
                _with_matrix_vector_product(with_direction, pair_stats).observe(
                    curvature, F.sum(direction * matvec).alias("sum")
                )
            )
            step_size, prev_rho = rho / curvature.get["sum"], rho
            families = families.withColumns(
                {
                    "offset": col("offset") + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            ).drop("response")
    raise NotConvergedError(
        f"The rating offsets did not settle in {_MAX_ITERATIONS} passes"
    )
