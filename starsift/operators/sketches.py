"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from starsift.functions.labels import rollup_level
from starsift.operators.catalog import categorize_reviews
from starsift.operators.derive import with_sentiment

# 2^14 registers: at most 16 KiB per sketch, and a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# The count error of the frequent-items sketch is at most this factor * rows / counters.
_FREQUENT_ITEMS_ERROR = 3.5


def build_author_sketches(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build a review count and HLL author sketch per category and year, skipping null authors."""
    # Hash the ID first: it reduces shuffle size, and the sketch would ignore an empty string.
    authors = reviews.filter(col("user_id").isNotNull()).select(
        "asin", "review_year", xxhash64("user_id").alias("author")
    )
    return (
        categorize_reviews(authors, metadata)
        .groupBy("category", "review_year")
        .agg(
            count("*").alias("review_count"),
            hll_sketch_agg("author", _REGISTER_BITS).alias("authors"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors from sketches per category and year, per category and overall."""
    return (
        sketches.rollup("category", "review_year")
        .agg(
            rollup_level("category_year", "category", "all").alias("level"),
            F.sum("review_count").alias("review_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("reviewer_estimate"),
        )
        .select("level", "category", "review_year", "review_count", "reviewer_estimate")
    )


def estimate_length_vote_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate length and vote quantiles per sentiment; each estimate is an observed value."""
    measures = ["review_length", "helpful_vote"]
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = [
        percentile_approx(
            col(name).cast("bigint"), fractions, _QUANTILE_ACCURACY
        ).alias(name)
        for name in measures
    ]
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_sentiment(reviews)
        .groupBy("sentiment")
        .agg(count("*").alias("review_count"), *estimates)
        .unpivot(["sentiment", "review_count"], measures, "measure", "estimates")
        .select("*", explode(estimates_by_percentile).alias("quantile_pct", "estimate"))
        .select("sentiment", "measure", "quantile_pct", "review_count", "estimate")
    )


def estimate_popular_products(
    reviews: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find variants with at least ``min_share`` of a year's reviews using a frequent-items sketch.

    No variant below ``min_share - tolerance`` is reported. The count error is less than
    ``tolerance / 2`` times the year's review count.
    """
    num_counters = int(_FREQUENT_ITEMS_ERROR / (tolerance / 2)) + 1
    max_items = int(1 / (min_share - tolerance)) + 1
    top_k = call_function(
        "approx_top_k", col("asin"), lit(max_items), lit(num_counters)
    )
    return (
        reviews.groupBy("review_year")
        .agg(count("*").alias("year_reviews"), top_k.alias("frequent"))
        .select(
            "review_year",
            "year_reviews",
            inline("frequent").alias("asin", "count_estimate"),
        )
        .filter(
            col("count_estimate") >= (min_share - tolerance / 2) * col("year_reviews")
        )
        .select("review_year", "asin", "year_reviews", "count_estimate")
    )
