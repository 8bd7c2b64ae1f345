"""Descriptive statistics and top-N rankings of the clean reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.labels import HIGH_RATING, LOW_RATING, rating_band
from starsift.operators import cleaning, ranking, summaries
from starsift.operators.sql import TOP_FAMILIES_STATEMENT, run_sql
from starsift.queries.common import CLEAN_CTE, sql_correlation, sql_mean
from starsift.sources.tables import read_clean, read_raw_reviews

COUNT_AND_RATING_EXPRS = (
    f"count(*) AS review_count, {sql_mean('rating')} AS average_rating"
)
RATING_MIN_MAX_EXPRS = "min(rating) AS minimum_rating, max(rating) AS maximum_rating"
MEAN_VOTES_EXPR = f"{sql_mean('helpful_vote')} AS average_helpful_votes"
MEAN_LENGTH_EXPR = f"{sql_mean('review_length')} AS average_review_length"
VOTE_STATS_EXPRS = f"""{MEAN_VOTES_EXPR},
    min(helpful_vote) AS minimum_helpful_votes, max(helpful_vote) AS maximum_helpful_votes"""
LENGTH_STATS_EXPRS = f"""{MEAN_LENGTH_EXPR},
    min(review_length) AS minimum_review_length, max(review_length) AS maximum_review_length"""
LENGTH_CORRELATION_EXPR = (
    f"round({sql_correlation('review_length', 'helpful_vote')}, 4) "
    "AS length_helpfulness_correlation"
)

MOST_HELPFUL_CTE = """most_helpful AS (
    SELECT row_number() OVER (
        ORDER BY helpful_vote DESC, asin, user_id NULLS FIRST, "timestamp", rating,
                 title NULLS FIRST, text, parent_asin, verified_purchase NULLS FIRST
    )::INT AS position, *
    FROM clean QUALIFY position <= 20
)"""


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean reviews."""
    return summaries.total_reviews(read_clean(spark, data_dir))


TOTAL_REVIEWS_SQL = f"WITH {CLEAN_CTE} SELECT count(*) AS total_reviews FROM clean"


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean rating."""
    return summaries.average_rating(read_clean(spark, data_dir, "rating"))


AVERAGE_RATING_SQL = (
    f"WITH {CLEAN_CTE} SELECT {sql_mean('rating')} AS average_rating FROM clean"
)


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum rating."""
    return summaries.rating_statistics(read_clean(spark, data_dir, "rating"))


RATING_STATISTICS_SQL = f"""
WITH {CLEAN_CTE} SELECT {sql_mean("rating")} AS average_rating, {RATING_MIN_MAX_EXPRS} FROM clean
"""


def helpful_vote_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum number of helpful votes."""
    return summaries.helpful_vote_statistics(
        read_clean(spark, data_dir, "helpful_vote")
    )


HELPFUL_VOTE_STATISTICS_SQL = f"WITH {CLEAN_CTE} SELECT {VOTE_STATS_EXPRS} FROM clean"


def review_length_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum review length."""
    return summaries.review_length_statistics(
        read_clean(spark, data_dir, "review_length")
    )


REVIEW_LENGTH_STATISTICS_SQL = (
    f"WITH {CLEAN_CTE} SELECT {LENGTH_STATS_EXPRS} FROM clean"
)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean length per rating, labeled with its rating band."""
    reviews = read_clean(spark, data_dir, "rating", "review_length")
    band = rating_band(col("rating")).alias("rating_band")
    return summaries.review_length_by_rating(reviews).select(
        "rating", band, "review_count", "average_review_length"
    )


RATING_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CTE}
SELECT rating, CASE WHEN rating >= 4 THEN 'high' WHEN rating <= 2 THEN 'low' ELSE 'middle' END
           AS rating_band,
       count(*) AS review_count, {MEAN_LENGTH_EXPR}
FROM clean GROUP BY rating
"""


def rating_distribution_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per rating for ratings of 4 stars or more."""
    return summaries.rating_distribution(
        read_clean(spark, data_dir, "rating"), minimum=HIGH_RATING
    )


RATING_DISTRIBUTION_HIGH_SQL = f"""
WITH {CLEAN_CTE} SELECT rating, count(*) AS review_count FROM clean WHERE rating >= 4 GROUP BY ALL
"""


def rating_distribution_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per rating for ratings of 2 stars or fewer."""
    return summaries.rating_distribution(
        read_clean(spark, data_dir, "rating"), maximum=LOW_RATING
    )


RATING_DISTRIBUTION_LOW_SQL = f"""
WITH {CLEAN_CTE} SELECT rating, count(*) AS review_count FROM clean WHERE rating <= 2 GROUP BY ALL
"""


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per sentiment."""
    return summaries.sentiment_summary(read_clean(spark, data_dir, "rating"))


SENTIMENT_SUMMARY_SQL = f"""
WITH {CLEAN_CTE} SELECT sentiment, count(*) AS review_count FROM clean GROUP BY ALL
"""


def verified_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean rating by ``verified_purchase`` (true, false or null)."""
    reviews = read_clean(spark, data_dir, "verified_purchase", "rating")
    return summaries.verified_purchase_summary(reviews)


VERIFIED_PURCHASE_SUMMARY_SQL = f"""
WITH {CLEAN_CTE} SELECT verified_purchase, {COUNT_AND_RATING_EXPRS} FROM clean GROUP BY ALL
"""


def customer_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean rating and mean votes for verified vs. all other purchases."""
    reviews = read_clean(spark, data_dir, "verified_purchase", "rating", "helpful_vote")
    return summaries.customer_type_summary(reviews)


CUSTOMER_TYPE_SUMMARY_SQL = f"""
WITH {CLEAN_CTE} SELECT customer_type, {COUNT_AND_RATING_EXPRS}, {MEAN_VOTES_EXPR} FROM clean GROUP BY ALL
"""


def review_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean rating by year, calendar month and year-month."""
    reviews = read_clean(spark, data_dir, "review_year", "review_month", "rating")
    return summaries.review_trends(reviews)


REVIEW_TRENDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT ['year_month', 'year', 'month'][grouping(review_year, review_month) + 1] AS grain,
       review_year, review_month, {COUNT_AND_RATING_EXPRS}
FROM clean GROUP BY GROUPING SETS (review_year, review_month, (review_year, review_month))
"""


def trend_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last and peak years with their review counts."""
    return ranking.trend_peak(
        summaries.reviews_by_year(read_clean(spark, data_dir, "review_year"))
    )


TREND_PEAK_SQL = f"""
WITH {CLEAN_CTE}, years AS (SELECT review_year, count(*) AS n FROM clean GROUP BY ALL)
SELECT min(review_year) AS first_year, arg_min(n, review_year) AS first_year_reviews,
       max(review_year) AS last_year, arg_max(n, review_year) AS last_year_reviews,
       first(review_year ORDER BY n DESC, review_year) AS peak_year, max(n) AS peak_year_reviews
FROM years
"""


def length_helpfulness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review length and its correlation with helpful votes."""
    reviews = read_clean(spark, data_dir, "review_length", "helpful_vote")
    return summaries.length_helpfulness_summary(reviews)


LENGTH_HELPFULNESS_SUMMARY_SQL = f"""
WITH {CLEAN_CTE} SELECT {LENGTH_STATS_EXPRS}, {MEAN_VOTES_EXPR}, {LENGTH_CORRELATION_EXPR} FROM clean
"""


def helpfulness_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean votes and rating for the five length buckets, flagging the most helpful."""
    reviews = read_clean(spark, data_dir, "review_length", "helpful_vote", "rating")
    return ranking.mark_best_length(summaries.helpfulness_by_length(reviews))


HELPFULNESS_BY_LENGTH_SQL = f"""
WITH {CLEAN_CTE}, lengths AS (
    SELECT review_length_category, bucket_order, count(*) AS review_count, {MEAN_VOTES_EXPR},
           {sql_mean("rating")} AS average_rating
    FROM clean GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY average_helpful_votes DESC, bucket_order) = 1 AS is_best
FROM lengths
"""


def product_popularity_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per variant."""
    return summaries.product_popularity(read_clean(spark, data_dir, "asin"), "variant")


PRODUCT_POPULARITY_VARIANT_SQL = f"""
WITH {CLEAN_CTE} SELECT asin, count(*) AS review_count FROM clean GROUP BY ALL
"""


def product_performance_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean rating and mean helpful votes per variant."""
    reviews = read_clean(spark, data_dir, "asin", "rating", "helpful_vote")
    return summaries.product_performance(reviews, "variant")


PRODUCT_PERFORMANCE_VARIANT_SQL = f"""
WITH {CLEAN_CTE} SELECT asin, {COUNT_AND_RATING_EXPRS}, {MEAN_VOTES_EXPR} FROM clean GROUP BY ALL
"""


def product_statistics_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and the mean, minimum and maximum rating per family."""
    reviews = read_clean(spark, data_dir, "parent_asin", "rating")
    return summaries.product_statistics(reviews, "family")


PRODUCT_STATISTICS_FAMILY_SQL = f"""
WITH {CLEAN_CTE} SELECT parent_asin, {COUNT_AND_RATING_EXPRS}, {RATING_MIN_MAX_EXPRS} FROM clean GROUP BY ALL
"""


def top_products_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most reviewed variants."""
    return ranking.top_products(product_popularity_variant(spark, data_dir), "asin")


TOP_PRODUCTS_VARIANT_SQL = f"""
SELECT row_number() OVER (ORDER BY review_count DESC, asin)::INT AS position,
       * RENAME (asin AS product_id)
FROM ({PRODUCT_POPULARITY_VARIANT_SQL}) QUALIFY position <= 100
"""


def top_product_families_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most reviewed families with their rating range, using the SQL entry point."""
    return run_sql(
        cleaning.build_clean_view(read_raw_reviews(spark, data_dir)),
        TOP_FAMILIES_STATEMENT,
    )


TOP_PRODUCT_FAMILIES_SQL = f"""
SELECT row_number() OVER (ORDER BY review_count DESC, parent_asin)::INT AS position,
       * RENAME (parent_asin AS product_id)
FROM ({PRODUCT_STATISTICS_FAMILY_SQL}) QUALIFY position <= 100
"""


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 reviews by helpful votes, deduplicating only the candidate rows."""
    raw_reviews = read_raw_reviews(spark, data_dir)
    is_valid = cleaning.is_valid_review()
    candidates = cleaning.clean_reviews(
        ranking.vote_contenders(raw_reviews, eligible=is_valid)
    )
    return ranking.most_helpful_reviews(candidates).select(
        *ranking.HELPFUL_REVIEW_COLUMNS
    )


MOST_HELPFUL_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}, {MOST_HELPFUL_CTE} SELECT {", ".join(ranking.HELPFUL_REVIEW_COLUMNS)} FROM most_helpful
"""


def helpful_subset_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution of the 20 most helpful reviews, flagging the mode."""
    return ranking.helpful_subset_ratings(most_helpful_reviews(spark, data_dir))


HELPFUL_SUBSET_RATINGS_SQL = f"""
WITH {CLEAN_CTE}, {MOST_HELPFUL_CTE}
SELECT rating, count(*) AS review_count,
       row_number() OVER (ORDER BY count(*) DESC, rating) = 1 AS is_most_common
FROM most_helpful GROUP BY rating
"""
