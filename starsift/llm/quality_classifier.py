"""Document quality classifier using regularized quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk
toward the pooled covariance and toward a multiple of the identity (Friedman, 1989). Training is
a single aggregation over all labelled rows, and scoring is a Spark expression.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from starsift.llm.gaussians import (
    Gaussian,
    mean_and_scatter,
    moment_count,
    squared_distance,
    sum_moments,
)
from starsift.llm.text_statistics import FEATURE_UNITS, reliability_factor

_DIMENSIONS = len(FEATURE_UNITS)


@dataclass(frozen=True)
class QualityClassifier:
    """Class distributions for poor and good documents, and the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior: float

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (probability of label 1) per ``document_statistics`` row.

        Short texts are down-weighted toward the prior, and null or empty texts score the prior.
        Long texts are not truncated, and identical texts get the same score. ``doc_id`` is passed
        through even if null or duplicated. Empty input produces empty output, and other columns
        are ignored.
        """
        whitening_matrices = {"poor": self.poor.whitening, "good": self.good.whitening}
        literals = [
            lit(matrix.ravel()).alias(name)
            for name, matrix in whitening_matrices.items()
        ]
        poor_sq_dist, good_sq_dist = (
            squared_distance("features", name, _DIMENSIONS)
            for name in whitening_matrices
        )
        log_det_ratio = self.poor.log_determinant - self.good.log_determinant
        log_odds = (
            self.prior
            + (poor_sq_dist - good_sq_dist + log_det_ratio) / 2 * reliability_factor()
        )
        inputs = statistics.select("doc_id", "n_words", "features", *literals)
        return inputs.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))


def train_quality_classifier(
    statistics: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 1.0
) -> QualityClassifier:
    """Train on all rows of ``document_statistics`` whose ``doc_id`` has a ``quality`` label.

    ``pooling`` is the weight of the pooled covariance, and ``ridge`` is added to every variance.
    Null ids and labels other than 0 and 1 are ignored. Labels are deduplicated, and a document
    with both labels counts in both classes. If either class has no examples, every text scores
    the smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    if not 0 <= pooling <= 1 or ridge <= 0:
        raise ValueError("Pooling must be between 0 and 1, and the ridge above 0")
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    examples = statistics.select("doc_id", "features").join(valid_labels, "doc_id")
    moments_by_label = dict(
        examples.groupBy("quality").agg(sum_moments("features", _DIMENSIONS)).collect()
    )
    moments = [
        moments_by_label.get(label, np.zeros(moment_count(_DIMENSIONS)))
        for label in (0, 1)
    ]
    counts = [sums[0] for sums in moments]
    prior = math.log((counts[1] + 1) / (counts[0] + 1))
    ridge_matrix = ridge * np.eye(_DIMENSIONS)
    if not all(counts):
        fallback = Gaussian(np.zeros(_DIMENSIONS), ridge_matrix)
        return QualityClassifier(fallback, fallback, prior)

    means, scatters = zip(*map(mean_and_scatter, moments), strict=True)
    pooled_covariance = np.average(scatters, axis=0, weights=counts)
    poor, good = (
        Gaussian(
            mean, (1 - pooling) * scatter + pooling * pooled_covariance + ridge_matrix
        )
        for mean, scatter in zip(means, scatters, strict=True)
    )
    return QualityClassifier(poor, good, prior)
