"""Product-level analytics computed from clean reviews.

Reviews are aggregated before any join or window to avoid skew: a best seller with a third of all
reviews contributes only one row per day, month, length or variant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from starsift.functions.dates import to_month_index, month_index_to_date, to_utc_date
from starsift.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from starsift.functions.numbers import rounded_mean, sample_variance, integer_divide
from starsift.operators.derive import with_image_count, with_sentiment
from starsift.operators.joins import lookup_join
from starsift.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from starsift.operators.windows import with_cumulative_counts, top_per_group

FAMILY_KEY = "parent_asin"


def rating_aggregates() -> list[Column]:
    """Return the ``review_count`` and ``rating_sum`` aggregates used to derive mean ratings."""
    return [F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")]


def _compute_median_lengths(reviews: DataFrame) -> DataFrame:
    """Compute the exact median review length per family from a histogram of lengths."""
    length_window = Window.partitionBy(FAMILY_KEY).orderBy("review_length")
    family_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_count = col("up_to")
    total = col("total")
    return (
        reviews.groupBy(FAMILY_KEY, "review_length")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(length_window),
                "total": F.sum("count").over(family_window),
            }
        )
        .filter(
            (2 * running_count >= total) & (2 * (running_count - col("count")) <= total)
        )
        .groupBy(FAMILY_KEY)
        .agg(avg("review_length").alias("median_review_length"))
    )


def build_scorecard(reviews: DataFrame) -> DataFrame:
    """Summarize reviews, variants, authors, sentiment, median length and date range per family."""
    count_conditions = {
        "positive_count": col("sentiment") == POSITIVE,
        "neutral_count": col("sentiment") == NEUTRAL,
        "negative_count": col("sentiment") == NEGATIVE,
        "verified_count": col("verified_purchase"),
        "image_review_count": col("image_count") > 0,
    }
    totals = (
        with_image_count(with_sentiment(reviews))
        .groupBy(FAMILY_KEY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            count_distinct("asin").alias("variant_count"),
            to_utc_date(F.min("review_date")).alias("first_review_day"),
            to_utc_date(F.max("review_date")).alias("last_review_day"),
        )
    )
    # A second distinct count in the same aggregate would triple its input rows.
    author_counts = reviews.groupBy(FAMILY_KEY).agg(
        F.count("*").alias("review_count"),
        count_distinct("user_id").alias("reviewer_count"),
    )
    return (
        totals.join(author_counts, FAMILY_KEY)
        .join(_compute_median_lengths(reviews), FAMILY_KEY)
        .select(
            FAMILY_KEY,
            "review_count",
            "variant_count",
            "reviewer_count",
            *count_conditions,
            "median_review_length",
            "first_review_day",
            "last_review_day",
        )
    )


def most_helpful_per_sentiment(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return the ``limit`` most helpful reviews per family and sentiment, with their position."""
    order = [
        desc("helpful_vote"),
        "asin",
        "user_id",
        "timestamp",
        "rating",
        "review_length",
    ]
    return top_per_group(
        with_sentiment(reviews), [FAMILY_KEY, "sentiment"], order, limit
    )


def build_rating_history(reviews: DataFrame) -> DataFrame:
    """Compute monthly, trailing-year and cumulative ratings per family and month with reviews."""
    month = to_month_index(col("review_year"), col("review_month"))
    window = Window.partitionBy(FAMILY_KEY).orderBy("month")
    period_columns = []
    for name, frame in {
        "trailing": window.rangeBetween(-11, 0),
        "cumulative": window,
    }.items():
        count = F.sum("review_count").over(frame)
        total = F.sum("rating_sum").over(frame)
        period_columns.append(count.alias(f"{name}_count"))
        period_columns.append(rounded_mean(total, count).alias(f"{name}_rating"))
    return (
        reviews.groupBy(FAMILY_KEY, month.alias("month"))
        .agg(*rating_aggregates())
        .select(
            FAMILY_KEY,
            month_index_to_date(col("month")).alias("month_start"),
            "review_count",
            rounded_mean("rating_sum", "review_count").alias("average_rating"),
            *period_columns,
        )
    )


def with_prior_rating(reviews: DataFrame) -> DataFrame:
    """Add ``prior_count`` and ``prior_rating`` over the family's strictly earlier reviews."""
    window = SlicedWindow([FAMILY_KEY], ["timestamp"])
    measures = {"prior_count": lit(1), "prior_sum": col("rating")}
    return (
        window.totals_before(window.slice(reviews), measures)
        .withColumn("prior_rating", try_divide("prior_sum", "prior_count"))
        .drop("prior_sum", SLICE_COLUMN)
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 10, factor: int = 5, baseline_days: int = 28
) -> DataFrame:
    """Find days when a family has at least ``min_reviews`` and ``factor`` times its recent mean."""
    baseline_window = (
        Window.partitionBy(FAMILY_KEY)
        .orderBy(unix_date("review_day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_count = col("review_count")
    baseline = col("baseline_count")
    return (
        reviews.groupBy(FAMILY_KEY, to_utc_date("review_date").alias("review_day"))
        .agg(
            *rating_aggregates(), count_if("verified_purchase").alias("verified_count")
        )
        .withColumn(
            "baseline_count", coalesce(F.sum(daily_count).over(baseline_window), lit(0))
        )
        .filter(
            (daily_count >= min_reviews)
            & (daily_count * baseline_days >= baseline * factor)
        )
        .select(
            FAMILY_KEY,
            "review_day",
            "review_count",
            "baseline_count",
            rounded_mean("rating_sum", daily_count).alias("average_rating"),
            (daily_count - col("verified_count")).alias("non_verified_count"),
        )
    )


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compute verified minus non-verified mean rating per family, with Welch's t-statistic.

    Only families with at least two reviews in each group are returned.
    """
    is_verified = col("verified_purchase").eqNullSafe(True)
    verified = when(is_verified, col("rating"))
    non_verified = when(~is_verified, col("rating"))
    gap = avg(verified) - avg(non_verified)
    squared_std_error = sum(
        try_divide(sample_variance(group), F.count(group))
        for group in (verified, non_verified)
    )
    return (
        reviews.groupBy(FAMILY_KEY)
        .agg(
            F.count(verified).alias("verified_count"),
            F.count(non_verified).alias("non_verified_count"),
            gap.alias("rating_gap"),
            try_divide(gap, sqrt(squared_std_error)).alias("t_statistic"),
        )
        .filter((col("verified_count") >= 2) & (col("non_verified_count") >= 2))
    )


def variant_rating_gap(reviews: DataFrame) -> DataFrame:
    """Compare each variant's mean rating with that of the other variants in its family."""
    variants = reviews.groupBy(FAMILY_KEY, "asin").agg(*rating_aggregates())
    families = (
        variants.groupBy(FAMILY_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.sum("review_count").alias("family_count"),
            F.sum("rating_sum").alias("family_sum"),
        )
        .filter(col("variants") > 1)
    )
    variant_rating = col("rating_sum") / col("review_count")
    sibling_count = col("family_count") - col("review_count")
    sibling_rating = (col("family_sum") - col("rating_sum")) / sibling_count
    return lookup_join(variants, families, [FAMILY_KEY], "inner").select(
        FAMILY_KEY,
        "asin",
        "review_count",
        variant_rating.alias("average_rating"),
        sibling_count.alias("sibling_count"),
        sibling_rating.alias("sibling_rating"),
        (variant_rating - sibling_rating).alias("rating_gap"),
    )


def rank_by_bayesian_average(reviews: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Rank families by Bayesian average, adding ``prior_weight`` reviews at the global mean.

    Ties share a rank. Ranks are derived from a histogram of ratings to avoid sorting all families.
    """
    totals = reviews.groupBy(FAMILY_KEY).agg(*rating_aggregates())
    global_mean = reviews.agg(avg("rating")).scalar()
    smoothed_sum = col("rating_sum") + prior_weight * global_mean
    bayesian_avg = smoothed_sum / (col("review_count") + prior_weight)
    families = totals.select(
        FAMILY_KEY, "review_count", F.round(bayesian_avg, 6).alias("weighted_rating")
    )
    histogram = families.groupBy("weighted_rating").count()
    sort_key = -col("weighted_rating")
    ranks = with_cumulative_counts(
        histogram, [], sort_key, "count", block=sort_key * 500
    ).select("weighted_rating", (col("count_below") + 1).alias("rating_rank"))
    return lookup_join(families, ranks, ["weighted_rating"])


def review_concentration(reviews: DataFrame) -> DataFrame:
    """Count reviews per percentile of variants, ranked by descending review count.

    Variants with equal counts occupy a range of ranks, which is split arithmetically at the
    percentile boundaries, so only the distinct counts need to be sorted.
    """
    histogram = (
        reviews.groupBy("asin")
        .agg(F.count("*").alias("reviews_each"))
        .groupBy("reviews_each")
        .count()
    )
    rank_ranges = with_cumulative_counts(histogram, [], -col("reviews_each"), "count")
    rank_offset = col("count_below")
    total_variants = col("count_total")
    last_rank = rank_offset + col("count")

    def rank_to_percentile(rank: Column) -> Column:
        return integer_divide(100 * rank + total_variants - 1, total_variants).cast(
            "int"
        )

    def get_max_rank(percentile: Column) -> Column:
        return integer_divide(percentile * total_variants, lit(100))

    percentile = col("product_percentile")
    percentiles = sequence(
        rank_to_percentile(rank_offset + 1), rank_to_percentile(last_rank)
    )
    overlap_start = greatest(rank_offset, get_max_rank(percentile - 1))
    overlap_count = least(last_rank, get_max_rank(percentile)) - overlap_start
    running_window = Window.orderBy(percentile)
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        rank_ranges.withColumn("product_percentile", explode(percentiles))
        .filter(overlap_count > 0)
        .groupBy(percentile)
        .agg(
            F.sum(overlap_count).alias("product_count"),
            F.sum(overlap_count * col("reviews_each")).alias("review_count"),
        )
        .withColumn(
            "cumulative_share",
            F.sum("review_count").over(running_window)
            / F.sum("review_count").over(global_window),
        )
    )
