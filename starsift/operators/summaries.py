"""Descriptive statistics of clean reviews.

Every summary except the correlation is built from mergeable aggregates (count, sum, min and max).
Each therefore accepts either the reviews or the output of :func:`pre_aggregate`, so a job can
compute many summaries from a single scan. Results are unsorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, explode, lit, when

from starsift.errors import MissingColumnsError
from starsift.functions.numbers import (
    AVERAGE_DECIMALS,
    CORRELATION_DECIMALS,
    correlation,
    rounded_mean,
)
from starsift.operators.cleaning import filter_ratings
from starsift.operators.columns import require_columns
from starsift.operators.derive import (
    with_customer_type,
    with_length_bucket,
    with_sentiment,
)
from starsift.schema import PRODUCT_COLUMNS

# Maps the measure name used in a metric, such as ``average_helpful_votes``, to its source column.
MEASURES = {
    "rating": "rating",
    "helpful_votes": "helpful_vote",
    "review_length": "review_length",
}

RATING_METRICS = ("average_rating", "minimum_rating", "maximum_rating")
VOTE_METRICS = (
    "average_helpful_votes",
    "minimum_helpful_votes",
    "maximum_helpful_votes",
)
LENGTH_METRICS = (
    "average_review_length",
    "minimum_review_length",
    "maximum_review_length",
)
COUNT_AND_RATING = ("review_count", "average_rating")

_REVIEW_COUNT_COLUMN = "_reviews"
_MERGE_FUNCTIONS = {"sum": F.sum, "count": F.sum, "minimum": F.min, "maximum": F.max}


def _build_aggregate_inputs(reviews: DataFrame) -> dict[str, dict[str, Column]]:
    """Return the per-row inputs to the sum, count, min and max of each available measure."""
    columns, inputs = reviews.columns, {}
    for measure, name in MEASURES.items():
        if f"_sum_{measure}" in columns:
            inputs[measure] = {
                stat: col(f"_{stat}_{measure}") for stat in _MERGE_FUNCTIONS
            }
        elif name in columns:
            value = col(name)
            inputs[measure] = {
                "sum": value.cast("double"),
                "count": value.isNotNull().cast("long"),
                "minimum": value,
                "maximum": value,
            }
    return inputs


def pre_aggregate(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per ``keys``, reusable by any summary over a subset of them."""
    require_columns(reviews, keys, "This summary")
    weight = (
        col(_REVIEW_COUNT_COLUMN) if _REVIEW_COUNT_COLUMN in reviews.columns else lit(1)
    )
    aggregates = [
        _MERGE_FUNCTIONS[stat](value).alias(f"_{stat}_{measure}")
        for measure, inputs in _build_aggregate_inputs(reviews).items()
        for stat, value in inputs.items()
    ]
    return reviews.groupBy(*keys).agg(
        coalesce(F.sum(weight), lit(0)).alias(_REVIEW_COUNT_COLUMN), *aggregates
    )


def _build_metric_column(totals: DataFrame, name: str) -> Column | None:
    if name == "review_count":
        return col(_REVIEW_COUNT_COLUMN)
    stat, _, measure = name.partition("_")
    if measure not in MEASURES or stat not in ("average", "minimum", "maximum"):
        raise ValueError(f"Unknown metric {name!r}")
    if f"_sum_{measure}" not in totals.columns:
        return None
    if stat == "average":
        return rounded_mean(f"_sum_{measure}", f"_count_{measure}")
    return col(f"_{name}")


def summarize(
    reviews: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Compute ``metrics`` per ``keys``, plus any ``optional`` metrics whose source columns exist.

    A metric is ``review_count``, or ``average_``, ``minimum_`` or ``maximum_`` followed by
    ``rating``, ``helpful_votes`` or ``review_length``. Averages ignore nulls and have two decimals.
    """
    totals = pre_aggregate(reviews, keys)
    exprs = {name: _build_metric_column(totals, name) for name in (*metrics, *optional)}
    missing = sorted(
        {MEASURES[name.partition("_")[2]] for name in metrics if exprs[name] is None}
    )
    if missing:
        raise MissingColumnsError(
            f"This summary needs the missing column(s) {', '.join(missing)}"
        )
    return totals.select(
        *keys, *[expr.alias(name) for name, expr in exprs.items() if expr is not None]
    )


def total_reviews(reviews: DataFrame) -> DataFrame:
    """Return the total review count."""
    return summarize(reviews, [], ["review_count"]).toDF("total_reviews")


def average_rating(reviews: DataFrame) -> DataFrame:
    """The mean rating."""
    return summarize(reviews, [], ["average_rating"])


def rating_statistics(reviews: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum rating."""
    return summarize(reviews, [], RATING_METRICS)


def helpful_vote_statistics(reviews: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum number of helpful votes."""
    return summarize(reviews, [], VOTE_METRICS)


def review_length_statistics(reviews: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum review length."""
    return summarize(reviews, [], LENGTH_METRICS)


def overall_statistics(reviews: DataFrame) -> DataFrame:
    """Return the review count and the mean, minimum and maximum of each available measure."""
    return summarize(
        reviews, [], ["review_count"], [*RATING_METRICS, *LENGTH_METRICS, *VOTE_METRICS]
    )


def rating_distribution(
    reviews: DataFrame, minimum: float | None = None, maximum: float | None = None
) -> DataFrame:
    """Return the review count per rating, optionally filtered to inclusive bounds."""
    return summarize(
        filter_ratings(reviews, minimum, maximum), ["rating"], ["review_count"]
    )


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean review length per rating."""
    return summarize(reviews, ["rating"], ["review_count", "average_review_length"])


def verified_purchase_summary(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating per verified flag; null is a separate group."""
    return summarize(reviews, ["verified_purchase"], COUNT_AND_RATING)


def customer_type_summary(reviews: DataFrame) -> DataFrame:
    """Compare verified and all other purchases by review count, mean rating and mean votes."""
    averages = ["average_rating", "average_helpful_votes"]
    return summarize(
        with_customer_type(reviews), ["customer_type"], ["review_count"], averages
    )


def sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Return the review count per sentiment."""
    return summarize(with_sentiment(reviews), ["sentiment"], ["review_count"])


def reviews_by_year(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating per year."""
    return summarize(reviews, ["review_year"], ["review_count"], ["average_rating"])


def reviews_by_month(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating per calendar month, across all years."""
    return summarize(reviews, ["review_month"], ["review_count"], ["average_rating"])


def reviews_by_year_month(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating for each year and month with reviews."""
    return summarize(
        reviews, ["review_year", "review_month"], ["review_count"], ["average_rating"]
    )


def review_trends(reviews: DataFrame) -> DataFrame:
    """Return the year, month and year-month trends in one table, identified by ``grain``."""
    grain = col("grain")
    monthly_totals = (
        pre_aggregate(reviews, ["review_year", "review_month"])
        .withColumn("grain", explode(lit(["year", "month", "year_month"])))
        .withColumn("review_year", when(grain != "month", col("review_year")))
        .withColumn("review_month", when(grain != "year", col("review_month")))
    )
    return summarize(
        monthly_totals, ["grain", "review_year", "review_month"], COUNT_AND_RATING
    )


def customer_type_trends(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean rating, votes and length per month and customer type."""
    return summarize(
        with_customer_type(reviews),
        ["review_year", "review_month", "customer_type"],
        ["review_count"],
        ["average_rating", "average_helpful_votes", "average_review_length"],
    )


def product_popularity(reviews: DataFrame, grain: str) -> DataFrame:
    """Return the review count per product; ``grain`` is 'variant' or 'family'."""
    return summarize(reviews, [PRODUCT_COLUMNS[grain]], ["review_count"])


def product_statistics(reviews: DataFrame, grain: str) -> DataFrame:
    """Return the review count and the mean, minimum and maximum rating per product."""
    return summarize(
        reviews, [PRODUCT_COLUMNS[grain]], ["review_count", *RATING_METRICS]
    )


def product_performance(reviews: DataFrame, grain: str) -> DataFrame:
    """Return the review count, mean rating and, if available, mean votes per product."""
    return summarize(
        reviews, [PRODUCT_COLUMNS[grain]], COUNT_AND_RATING, ["average_helpful_votes"]
    )


def helpfulness_by_length(reviews: DataFrame) -> DataFrame:
    """Return the review count, mean votes and mean rating per length category."""
    return summarize(
        with_length_bucket(reviews),
        ["review_length_category", "bucket_order"],
        ["review_count", "average_helpful_votes"],
        ["average_rating"],
    )


def length_helpfulness_summary(reviews: DataFrame) -> DataFrame:
    """Return length statistics, mean votes and the correlation between length and votes."""
    require_columns(reviews, ["review_length", "helpful_vote"], "The length analysis")
    length = col("review_length")
    votes = col("helpful_vote")
    return reviews.agg(
        F.round(avg(length), AVERAGE_DECIMALS).alias("average_review_length"),
        F.min(length).alias("minimum_review_length"),
        F.max(length).alias("maximum_review_length"),
        F.round(avg(votes), AVERAGE_DECIMALS).alias("average_helpful_votes"),
        F.round(correlation(length, votes), CORRELATION_DECIMALS).alias(
            "length_helpfulness_correlation"
        ),
    )
