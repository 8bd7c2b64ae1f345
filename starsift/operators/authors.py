"""Review author profiles and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from starsift.functions.dates import to_utc_date
from starsift.functions.numbers import rounded_mean
from starsift.operators.catalog import categorize_reviews
from starsift.operators.windows import first_per_group


def filter_known_authors(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null ``user_id``."""
    return reviews.filter(col("user_id").isNotNull())


def build_author_profiles(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Summarize each author's activity, mean rating, helpful votes and most reviewed category."""
    reviews = filter_known_authors(reviews)
    activity = reviews.groupBy("user_id").agg(
        count("*").alias("review_count"),
        count_distinct("parent_asin").alias("family_count"),
        count_if("verified_purchase").alias("verified_count"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        rounded_mean(F.sum("rating"), count("*")).alias("average_rating"),
        to_utc_date(F.min("review_date")).alias("first_review_day"),
        to_utc_date(F.max("review_date")).alias("last_review_day"),
    )
    by_category = (
        categorize_reviews(reviews, metadata)
        .filter(col("category").isNotNull())
        .groupBy("user_id", col("category").alias("top_category"))
        .count()
    )
    top_categories = first_per_group(
        by_category, ["user_id"], [desc("count"), "top_category"]
    )
    return activity.join(top_categories.drop("count"), "user_id", "left")


def compute_cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute yearly author retention, with cohorts defined by the year of the first review."""
    author_years = (
        filter_known_authors(reviews)
        .groupBy("user_id", "review_year")
        .count()
        .withColumn(
            "cohort_year", F.min("review_year").over(Window.partitionBy("user_id"))
        )
    )
    # Every member is active in the cohort's first year, so the peak active count is its size.
    cohort_size = F.max("active_reviewers").over(Window.partitionBy("cohort_year"))
    return (
        author_years.groupBy("cohort_year", "review_year")
        .agg(count("*").alias("active_reviewers"), F.sum("count").alias("review_count"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_reviewers") / col("cohort_size"))
    )
