"""Queries for reviewer activity and review text analysis."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import authors, terms
from starsift.queries.common import CLEAN_CTE, ENRICHED_CTE, sql_mean
from starsift.sources.tables import read_clean, read_metadata


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's activity, ratings, helpful votes and most reviewed category."""
    columns = [
        "user_id",
        "asin",
        "parent_asin",
        "rating",
        "helpful_vote",
        "verified_purchase",
    ]
    reviews = read_clean(spark, data_dir, *columns, "review_date")
    return authors.build_author_profiles(reviews, read_metadata(spark, data_dir))


REVIEWER_PROFILES_SQL = f"""
WITH {ENRICHED_CTE}, favourites AS (
    SELECT user_id, category AS top_category FROM enriched WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS family_count,
       count(*) FILTER (verified_purchase) AS verified_count,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, {sql_mean("rating")} AS average_rating,
       min(review_day) AS first_review_day, max(review_day) AS last_review_day, top_category
FROM clean LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for author cohorts defined by first review year."""
    return authors.compute_cohort_retention(
        read_clean(spark, data_dir, "user_id", "review_year")
    )


REVIEWER_COHORT_RETENTION_SQL = f"""
WITH {CLEAN_CTE}, members AS (
    SELECT user_id, review_year, min(review_year) OVER (PARTITION BY user_id) AS cohort_year
    FROM clean WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_year, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_year, review_year, count(DISTINCT user_id) AS active_reviewers,
       count(*) AS review_count, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_year) GROUP BY cohort_year, review_year, cohort_size
"""


def sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's document frequency in negative and positive reviews."""
    return terms.sentiment_terms(read_clean(spark, data_dir, "rating", "text"))


SENTIMENT_TERMS_SQL = rf"""
WITH {CLEAN_CTE}, used AS (
    SELECT sentiment,
           unnest(list_distinct(regexp_extract_all(replace(lower(text), '<br />', ' '), '\pL+')))
               AS word
    FROM clean WHERE sentiment <> 'Neutral'
)
SELECT word, count(*) FILTER (sentiment = 'Positive') AS positive_reviews,
       count(*) FILTER (sentiment = 'Negative') AS negative_reviews,
       ((negative_reviews + 1) / (SELECT count(*) + 2 FROM clean WHERE sentiment = 'Negative'))
           / ((positive_reviews + 1)
              / (SELECT count(*) + 2 FROM clean WHERE sentiment = 'Positive'))
           AS complaint_ratio
FROM used GROUP BY word HAVING count(*) >= 5
"""


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics per category and summarize the ratings for each topic."""
    reviews = read_clean(spark, data_dir, "asin", "rating", "text")
    return terms.extract_review_topics(reviews, read_metadata(spark, data_dir))
