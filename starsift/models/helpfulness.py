"""Review helpfulness models: a regression to explain votes and a classifier to predict them."""

from itertools import combinations_with_replacement

import numpy
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from starsift.functions.labels import NEUTRAL_RATING
from starsift.functions.numbers import is_non_constant
from starsift.operators.derive import with_image_count
from starsift.sources.tables import from_rows
from starsift.storage.scratch import Scratch

_REGRESSION_SCHEMA = (
    "term string, coefficient double, review_count bigint, r_squared double"
)


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def _regression_features() -> dict[str, Column]:
    """Return the features available at the time a review is posted."""
    return {
        "log_length": log("review_length"),
        "rating": col("rating"),
        "verified": _to_indicator(col("verified_purchase")),
        "has_image": _to_indicator(col("image_count") > 0),
    }


def fit_helpfulness_regression(reviews: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(1 + votes) on length, rating, verification and images.

    Returns one row per term. A single aggregation computes the means and covariances used to
    solve the four normal equations. Negative vote counts are clamped to 0.
    """
    features = _regression_features()
    variables = [*features.values(), log1p(greatest("helpful_vote", lit(0)))]
    examples = with_image_count(reviews).select(
        *[v.alias(f"x{i}") for i, v in enumerate(variables)]
    )
    columns = examples.columns
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    review_count, target_varies, means, covariances = examples.agg(
        count("*"),
        is_non_constant(col(columns[-1])),
        array(*[avg(name) for name in columns]),
        array(*[covar_pop(columns[i], columns[j]) for i, j in index_pairs]),
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if review_count:
        cov_matrix = numpy.empty((len(columns), len(columns)))
        for (i, j), covariance in zip(index_pairs, covariances, strict=True):
            cov_matrix[i, j] = cov_matrix[j, i] = covariance
        slopes = numpy.linalg.lstsq(
            cov_matrix[:-1, :-1], cov_matrix[:-1, -1], rcond=None
        )[0]
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
        if target_varies:
            r_squared = float(slopes @ cov_matrix[:-1, -1] / cov_matrix[-1, -1])
    rows = [
        (term, coefficient, review_count, r_squared)
        for term, coefficient in zip(
            ["intercept", *features], coefficients, strict=True
        )
    ]
    return from_rows(reviews.sparkSession, rows, _REGRESSION_SCHEMA)


def _classifier_features() -> list[Column]:
    return [*_regression_features().values(), F.abs(col("rating") - NEUTRAL_RATING)]


def is_helpful() -> Column:
    """Return whether a review has at least one helpful vote."""
    return col("helpful_vote") >= 1


def train_helpfulness_model(reviews: DataFrame, path: str) -> None:
    """Fit a logistic regression for :func:`is_helpful` and save it to ``path``.

    Two all-zero examples, one per class, act as a prior. They keep the fit well defined when the
    input is empty or contains only one class.
    """
    spark = reviews.sparkSession
    features = _classifier_features()
    examples = with_image_count(reviews).select(
        is_helpful().cast("double").alias("label"), array(*features).alias("values")
    )
    zero_features = [0.0] * len(features)
    prior = from_rows(
        spark, [(0.0, zero_features), (1.0, zero_features)], examples.schema
    )
    with Scratch(spark) as scratch:
        training = scratch.store(examples).union(prior)
        training = training.withColumn("_features", array_to_vector("values"))
        model = LogisticRegression(
            featuresCol="_features", regParam=1e-4, tol=1e-4
        ).fit(training)
    model.write().overwrite().save(path)


def predict_helpfulness(reviews: DataFrame, path: str) -> DataFrame:
    """Add the predicted ``probability`` of a helpful vote, using the model saved at ``path``."""
    features = array_to_vector(array(*_classifier_features()))
    examples = with_image_count(reviews).withColumn("_features", features)
    predictions = LogisticRegressionModel.load(path).transform(examples)
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(*reviews.columns, probability)
