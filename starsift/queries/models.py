"""Queries that train models on the reviews. Predictive models are evaluated on a holdout year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from starsift.functions.dates import year_start_millis
from starsift.models import helpfulness, rating_bias, text_sentiment
from starsift.models.product_category import predict_categories
from starsift.models.recommendations import recommend_families
from starsift.models.segments import segment_authors
from starsift.models.volume_forecast import forecast_volume
from starsift.operators.cleaning import build_clean_view
from starsift.operators.derive import with_sentiment
from starsift.schema import REVIEW_KEY
from starsift.sources.tables import (
    read_clean,
    read_metadata,
    read_raw_reviews,
    read_valid,
)
from starsift.storage.scratch import new_scratch_folder

HOLDOUT_YEAR = 2024


def _split_train_test(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews at the start of the holdout year; both filters are pushed down to the scan."""
    is_train = col("timestamp") < year_start_millis(HOLDOUT_YEAR)
    return reviews.filter(is_train), reviews.filter(~is_train)


def _read_helpfulness_features(
    spark: SparkSession, data_dir: str, *also: str
) -> DataFrame:
    columns = [*also, "helpful_vote", "review_length", "rating", "verified_purchase"]
    return read_clean(spark, data_dir, *columns, image_count=array_size("images"))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product family's rating, adjusted for reviewer bias."""
    reviews = read_clean(spark, data_dir, "user_id", "parent_asin", "rating")
    return rating_bias.compute_bias_adjusted_ratings(reviews)


def text_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout review's sentiment from its text, alongside the rating-based label."""
    train_df, test_df = _split_train_test(
        build_clean_view(read_raw_reviews(spark, data_dir))
    )
    model_path = new_scratch_folder(spark, "sentiment_model")
    text_sentiment.train_sentiment_model(train_df, model_path)
    predictions = text_sentiment.predict_sentiment(with_sentiment(test_df), model_path)
    return predictions.select(*REVIEW_KEY, "sentiment", "predicted_sentiment")


def helpfulness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress helpful votes on review length, rating, verified purchase status and images."""
    return helpfulness.fit_helpfulness_regression(
        _read_helpfulness_features(spark, data_dir)
    )


def helpful_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout review's probability of a helpful vote, alongside the actual label."""
    train_df, test_df = _split_train_test(
        _read_helpfulness_features(spark, data_dir, *REVIEW_KEY)
    )
    model_path = new_scratch_folder(spark, "helpfulness_model")
    helpfulness.train_helpfulness_model(train_df, model_path)
    return helpfulness.predict_helpfulness(test_df, model_path).select(
        *REVIEW_KEY, helpfulness.is_helpful().alias("is_helpful"), "probability"
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 families per training-set reviewer, excluding any they reviewed in that set."""
    train_df, _ = _split_train_test(read_valid(spark, data_dir))
    return recommend_families(train_df)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewers into five segments by activity, rating, length and verified purchases."""
    reviews = read_clean(
        spark, data_dir, "user_id", "rating", "review_length", "verified_purchase"
    )
    return segment_authors(reviews)


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each variant's category from its review text, alongside the catalog category."""
    reviews = read_clean(spark, data_dir, "asin", "text")
    return predict_categories(reviews, read_metadata(spark, data_dir))


def review_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly review counts per category for the holdout year."""
    reviews = read_clean(spark, data_dir, "asin", "review_year", "review_month")
    return forecast_volume(reviews, read_metadata(spark, data_dir), HOLDOUT_YEAR)
