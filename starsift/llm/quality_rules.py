"""Filter out documents that are outliers for their language and source.

Two base rules are applied first. The remaining documents in each cohort are used to fit a minimum
covariance determinant (MCD) estimate, which is robust to outliers. Each document is then evaluated
by its Mahalanobis distance from that estimate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sqrt

from starsift.llm.gaussians import chi_square_limit, squared_distance
from starsift.llm.jobs import with_row_key, row_key, store
from starsift.llm.robust_covariance import robust_estimates
from starsift.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURE_UNITS,
    document_statistics,
    reliability_factor,
)
from starsift.operators.joins import lookup_join

_DIMENSIONS = len(FEATURE_UNITS)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test."""

    min_words: int = 10
    max_repeated_percent: int = 20
    # Fraction of a cohort used to fit the estimate; the rest may be outliers.
    support: float = 0.6
    # Fraction of normally distributed documents expected to pass the outlier test.
    coverage: float = 0.9999
    # Smaller cohorts fall back to the language-level estimate, then to the corpus-level one.
    min_cohort: int = 100


def _cohorts() -> Column:
    """Return a document's three cohorts, from most to least specific."""
    return expr("""array(
            named_struct('level', 0, 'lang', lang, 'source', source),
            named_struct('level', 1, 'lang', lang, 'source', NULL),
            named_struct('level', 2, 'lang', NULL, 'source', NULL))""")


def _estimates_by_origin(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit ``whitening`` per ``lang`` and ``source`` on the most specific large-enough cohort."""
    # Deduplicate so that a heavily duplicated text cannot dominate the estimate.
    vectors = (
        statistics.filter("NOT base_failed")
        .select("lang", "source", "features")
        .distinct()
    )
    members = store(vectors).select("*", explode(_cohorts()).alias("group"))
    origin_counts = members.groupBy("lang", "source", "group").count()
    cohort_sizes = origin_counts.groupBy("group").agg(F.sum("count").alias("size"))
    eligible_cohorts = cohort_sizes.filter(
        (col("size") >= rules.min_cohort) | (col("group.level") == 2)
    )
    candidates = lookup_join(origin_counts, eligible_cohorts, ["group"], "left_semi")
    selected_cohorts = store(
        candidates.groupBy("lang", "source").agg(F.min("group").alias("group"))
    )
    selected_members = lookup_join(
        members, selected_cohorts.select("group").distinct(), ["group"], "left_semi"
    )
    estimates = robust_estimates(
        selected_members.select("group", "features"), _DIMENSIONS, rules.support
    )
    return store(lookup_join(selected_cohorts, estimates, ["group"]).drop("group"))


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    origin_columns = [col(name).cast("string") for name in ("lang", "source")]
    statistics = document_statistics(
        docs, row_key("lang", "source", "text").alias("key"), *origin_columns
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    statistics = store(statistics.withColumn("base_failed", base_failed))

    scored = lookup_join(
        statistics, _estimates_by_origin(statistics, rules), ["lang", "source"]
    )
    distance = sqrt(
        squared_distance("features", "whitening", _DIMENSIONS) * reliability_factor()
    )
    is_inlier = col("distance") <= chi_square_limit(rules.coverage, _DIMENSIONS) ** 0.5
    is_kept = (~col("base_failed") & is_inlier).alias("kept")
    scored = scored.withColumn("distance", distance)
    return scored.select(
        "doc_id", "key", *COUNT_COLUMNS, "base_failed", is_kept, "distance"
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and robust ``distance``.

    ``base_failed`` flags texts that are too short or repetitive. The rest are ``kept`` unless
    their distance, scaled down to allow for noise in short texts, exceeds the chi-square
    threshold. A value exactly at any threshold passes.

    Null and empty texts fail the base rules; there is no maximum length. A null ``lang`` or
    ``source`` is treated as a regular value, and ``doc_id`` is passed through. Duplicate rows
    count once in the estimates and get the same result. The distance is null when no document
    with that language and source passes the base rules. Empty input produces empty output,
    and other columns are ignored.
    """
    return _evaluate_rules(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    rejected_keys = (
        _evaluate_rules(docs, rules)
        .filter("NOT kept")
        .select("key")
        .hint("shuffle_hash")
    )
    return (
        with_row_key(docs, "lang", "source", "text")
        .join(rejected_keys, "key", "left_anti")
        .select("doc.*")
    )
