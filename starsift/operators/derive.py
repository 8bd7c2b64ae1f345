"""Derived review columns: length, time, image count and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    month,
    substring_index,
    unix_millis,
    when,
    year,
)
from pyspark.sql.types import BooleanType, NumericType, TimestampNTZType, TimestampType

from starsift.functions import labels
from starsift.functions.dates import millis_to_timestamp, parse_timestamp, to_utc_date
from starsift.operators.columns import require_columns

TIME_COLUMNS = ("review_date", "review_year", "review_month")


def derive_review_length(reviews: DataFrame, null_as_zero: bool = False) -> DataFrame:
    """Add ``review_length``, the number of code points in the untrimmed text."""
    require_columns(reviews, ["text"], "The review length")
    length = F.length("text")
    return reviews.withColumn(
        "review_length", coalesce(length, lit(0)) if null_as_zero else length
    )


def derive_review_time(reviews: DataFrame) -> DataFrame:
    """Add ``review_date``, ``review_year`` and ``review_month``, all in UTC.

    ``timestamp`` may hold epoch milliseconds of any numeric type, timestamps, or strings. Values
    without a time zone are interpreted as UTC.
    """
    require_columns(reviews, ["timestamp"], "The review time")
    source = col("timestamp")
    source_type = reviews.schema["timestamp"].dataType
    if isinstance(source_type, NumericType):
        timestamp = millis_to_timestamp(source.try_cast("bigint"))
    elif isinstance(source_type, TimestampType):
        timestamp = millis_to_timestamp(unix_millis(source))
    elif isinstance(source_type, TimestampNTZType):
        timestamp = parse_timestamp(substring_index(source.cast("string"), ".", 1))
    else:
        timestamp = parse_timestamp(source.cast("string"))
    utc_date = to_utc_date("review_date")
    return reviews.withColumn("review_date", timestamp).withColumns(
        {"review_year": year(utc_date), "review_month": month(utc_date)}
    )


def derive_missing_columns(reviews: DataFrame, derive_time: bool = True) -> DataFrame:
    """Add missing length and (if ``derive_time``) time columns, preserving existing values."""
    for part in ("year", "month"):
        if f"review_{part}" not in reviews.columns and part in reviews.columns:
            reviews = reviews.withColumn(f"review_{part}", col(part).try_cast("int"))
    if "review_length" not in reviews.columns and "text" in reviews.columns:
        reviews = derive_review_length(reviews, null_as_zero=True)
    temp_names = {
        name: f"_given_{name}" for name in TIME_COLUMNS if name in reviews.columns
    }
    if (
        derive_time
        and len(temp_names) < len(TIME_COLUMNS)
        and "timestamp" in reviews.columns
    ):
        reviews = (
            derive_review_time(reviews.withColumnsRenamed(temp_names))
            .drop(*temp_names)
            .withColumnsRenamed(
                {temp_name: name for name, temp_name in temp_names.items()}
            )
        )
    return reviews


def with_image_count(reviews: DataFrame) -> DataFrame:
    """Add ``image_count`` if it is missing; the count is null when ``images`` is null."""
    if "image_count" in reviews.columns:
        return reviews
    require_columns(reviews, ["images"], "The image count")
    return reviews.withColumn("image_count", array_size("images"))


def with_sentiment(reviews: DataFrame, unknown: str | None = None) -> DataFrame:
    """Add ``sentiment``. For uncleaned data, ``unknown`` labels ratings outside 1 to 5."""
    require_columns(reviews, ["rating"], "The sentiment")
    label = labels.sentiment(col("rating"))
    if unknown is not None:
        label = when(labels.is_valid_rating(col("rating")), label).otherwise(unknown)
    return reviews.withColumn("sentiment", label)


def with_customer_type(reviews: DataFrame) -> DataFrame:
    """Add ``customer_type`` from a boolean or string ``verified_purchase`` column."""
    require_columns(reviews, ["verified_purchase"], "The customer type")
    verified = col("verified_purchase")
    if not isinstance(reviews.schema["verified_purchase"].dataType, BooleanType):
        verified = labels.is_verified(verified)
    return reviews.withColumn("customer_type", labels.customer_type(verified))


def with_length_bucket(reviews: DataFrame) -> DataFrame:
    """Add ``review_length_category`` and its ordinal, ``bucket_order`` (shortest first)."""
    if "bucket_order" not in reviews.columns:
        require_columns(reviews, ["review_length"], "The length category")
        reviews = reviews.withColumn(
            "bucket_order", labels.length_category_ordinal(col("review_length"))
        )
    return reviews.withColumn(
        "review_length_category", labels.length_category(col("bucket_order"))
    )


def with_labels(reviews: DataFrame) -> DataFrame:
    """Add the sentiment, customer type and length category."""
    return with_length_bucket(with_customer_type(with_sentiment(reviews)))
