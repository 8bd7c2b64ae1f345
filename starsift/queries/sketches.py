"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.sinks.tables import write_table
from starsift.sources.tables import read_clean, read_metadata
from starsift.storage.scratch import new_scratch_folder


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reviewer sketch per category and year, and estimate all distinct counts from them."""
    reviews = read_clean(spark, data_dir, "asin", "user_id", "review_year")
    sketch_df = sketches.build_author_sketches(reviews, read_metadata(spark, data_dir))
    return sketches.estimate_distinct_authors(
        write_table(sketch_df, new_scratch_folder(spark, "sketches"))
    )


def approx_length_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of review length and helpful votes per sentiment."""
    reviews = read_clean(spark, data_dir, "rating", "review_length", "helpful_vote")
    return sketches.estimate_length_vote_quantiles(reviews)


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: variants with at least 0.5% of a year's reviews."""
    return sketches.estimate_popular_products(
        read_clean(spark, data_dir, "asin", "review_year")
    )
