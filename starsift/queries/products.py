"""Queries about product families and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from starsift.operators import products
from starsift.operators.products import FAMILY_KEY
from starsift.queries.common import CLEAN_CTE, sql_mean
from starsift.schema import REVIEW_KEY
from starsift.sources.tables import read_clean


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product page summary metrics for each family."""
    measures = ["rating", "verified_purchase", "review_length", "review_date"]
    columns = [FAMILY_KEY, "asin", "user_id", *measures]
    reviews = read_clean(spark, data_dir, *columns, image_count=array_size("images"))
    return products.build_scorecard(reviews)


PRODUCT_SCORECARD_SQL = f"""
WITH {CLEAN_CTE}
SELECT parent_asin, count(*) AS review_count, count(DISTINCT asin) AS variant_count,
       count(DISTINCT user_id) AS reviewer_count,
       count(*) FILTER (sentiment = 'Positive') AS positive_count,
       count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
       count(*) FILTER (sentiment = 'Negative') AS negative_count,
       count(*) FILTER (verified_purchase) AS verified_count,
       count(*) FILTER (image_count > 0) AS image_review_count,
       median(review_length) AS median_review_length,
       min(review_day) AS first_review_day, max(review_day) AS last_review_day
FROM clean GROUP BY parent_asin
"""


def most_helpful_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful reviews per family and sentiment."""
    columns = [*REVIEW_KEY, "rating", "helpful_vote", "review_length"]
    top_reviews = products.most_helpful_per_sentiment(
        read_clean(spark, data_dir, FAMILY_KEY, *columns)
    )
    return top_reviews.select(FAMILY_KEY, "sentiment", "position", *columns)


MOST_HELPFUL_PER_PRODUCT_SQL = f"""
WITH {CLEAN_CTE}
SELECT parent_asin, sentiment, row_number() OVER (
           PARTITION BY parent_asin, sentiment
           ORDER BY helpful_vote DESC, asin, user_id NULLS FIRST, "timestamp", rating, review_length
       )::INT AS position,
       asin, user_id, "timestamp", rating, helpful_vote, review_length
FROM clean QUALIFY position <= 3
"""


def product_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's monthly, trailing 12-month and cumulative mean rating."""
    reviews = read_clean(
        spark, data_dir, FAMILY_KEY, "review_year", "review_month", "rating"
    )
    return products.build_rating_history(reviews)


PRODUCT_RATING_HISTORY_SQL = f"""
WITH {CLEAN_CTE}, dated AS (SELECT *, date_trunc('month', review_day)::DATE AS month_start FROM clean)
SELECT DISTINCT parent_asin, month_start,
       count(*) OVER own AS review_count, {sql_mean("rating", "OVER own")} AS average_rating,
       count(*) OVER recent AS trailing_count,
       {sql_mean("rating", "OVER recent")} AS trailing_rating,
       count(*) OVER ever AS cumulative_count,
       {sql_mean("rating", "OVER ever")} AS cumulative_rating
FROM dated
WINDOW own AS (PARTITION BY parent_asin, month_start),
       ever AS (PARTITION BY parent_asin ORDER BY month_start),
       recent AS (PARTITION BY parent_asin ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING)
"""


def verified_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean ratings of verified and non-verified reviews for each family."""
    reviews = read_clean(spark, data_dir, FAMILY_KEY, "verified_purchase", "rating")
    return products.verified_rating_gap(reviews)


VERIFIED_RATING_GAP_SQL = f"""
WITH {CLEAN_CTE}, kinds AS (
    SELECT parent_asin, verified_purchase IS TRUE AS verified, count(*) AS n, avg(rating) AS mean,
           var_samp(rating) / count(*) AS squared_error
    FROM clean GROUP BY ALL HAVING count(*) >= 2
)
SELECT parent_asin, v.n AS verified_count, o.n AS non_verified_count, v.mean - o.mean AS rating_gap,
       rating_gap / nullif(sqrt(v.squared_error + o.squared_error), 0) AS t_statistic
FROM kinds v JOIN kinds o USING (parent_asin) WHERE v.verified AND NOT o.verified
"""


def variant_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's mean rating with that of the rest of its family."""
    return products.variant_rating_gap(
        read_clean(spark, data_dir, FAMILY_KEY, "asin", "rating")
    )


VARIANT_RATING_GAP_SQL = f"""
WITH {CLEAN_CTE}, variants AS (
    SELECT parent_asin, asin, count(*) AS review_count, sum(rating) AS stars FROM clean GROUP BY ALL
)
SELECT parent_asin, asin, review_count, stars / review_count AS average_rating,
       (sum(review_count) OVER siblings)::BIGINT AS sibling_count,
       sum(stars) OVER siblings / sibling_count AS sibling_rating,
       average_rating - sibling_rating AS rating_gap
FROM variants
WINDOW siblings AS (
    PARTITION BY parent_asin
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY sibling_count > 0
"""


def confident_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all families by Bayesian average rating so that small samples do not dominate."""
    return products.rank_by_bayesian_average(
        read_clean(spark, data_dir, FAMILY_KEY, "rating")
    )


CONFIDENT_PRODUCT_RANKING_SQL = f"""
WITH {CLEAN_CTE}, weighted AS (
    SELECT parent_asin, count(*) AS review_count,
           round((sum(rating) + 10 * (SELECT avg(rating) FROM clean)) / (count(*) + 10), 6)
               AS weighted_rating
    FROM clean GROUP BY parent_asin
)
SELECT *, rank() OVER (ORDER BY weighted_rating DESC) AS rating_rank FROM weighted
"""


def review_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of reviews by variant percentile, most reviewed first."""
    return products.review_concentration(read_clean(spark, data_dir, "asin"))


REVIEW_CONCENTRATION_SQL = f"""
WITH {CLEAN_CTE}, placed AS (
    SELECT count(*) AS n,
           ceil(100 * row_number() OVER (ORDER BY count(*) DESC) / count(*) OVER ())::INT
               AS product_percentile
    FROM clean GROUP BY asin
)
SELECT product_percentile, count(*) AS product_count, sum(n)::BIGINT AS review_count,
       sum(sum(n)) OVER (ORDER BY product_percentile) / sum(sum(n)) OVER () AS cumulative_share
FROM placed GROUP BY product_percentile
"""


def rating_before_each_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its family's point-in-time mean rating over earlier reviews."""
    return products.with_prior_rating(
        read_clean(spark, data_dir, FAMILY_KEY, *REVIEW_KEY, "rating")
    )


RATING_BEFORE_EACH_REVIEW_SQL = f"""
WITH {CLEAN_CTE}
SELECT parent_asin, asin, user_id, "timestamp", rating,
       count(*) OVER earlier AS prior_count, avg(rating) OVER earlier AS prior_rating
FROM clean
WINDOW earlier AS (
    PARTITION BY parent_asin ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a family's review count spikes above its trailing baseline."""
    reviews = read_clean(
        spark, data_dir, FAMILY_KEY, "review_date", "rating", "verified_purchase"
    )
    return products.review_bursts(reviews)


REVIEW_BURSTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT parent_asin, review_day, count(*) AS review_count,
       coalesce(sum(count(*)) OVER (
           PARTITION BY parent_asin ORDER BY review_day
           RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0)::BIGINT AS baseline_count,
       {sql_mean("rating")} AS average_rating,
       count(*) FILTER (verified_purchase IS NOT TRUE) AS non_verified_count
FROM clean GROUP BY parent_asin, review_day
QUALIFY review_count >= 10 AND 28 * review_count >= 5 * baseline_count
"""
