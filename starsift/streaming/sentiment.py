"""Daily review counts by sentiment, updated incrementally from the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.dates import millis_to_timestamp, to_utc_date
from starsift.functions.labels import sentiment
from starsift.operators.deliveries import classify_delivery
from starsift.plans.maintenance import (
    RATING_SUM_TYPE,
    ReviewMeasures,
    to_decimal_rating,
    mean_rating,
)
from starsift.storage.keyed_table import TotalsTable
from starsift.streaming.feed import FeedJob


def _compute_increments(measures: DataFrame) -> DataFrame:
    sign, rating = col("sign"), col("rating")
    return measures.select(
        to_utc_date(millis_to_timestamp(col("timestamp"))).alias("review_day"),
        sentiment(rating).alias("sentiment"),
        sign.alias("review_count"),
        to_decimal_rating(sign * rating).alias("rating_sum"),
    )


class DailySentiment(FeedJob):
    """Counts each review once by review date, using the rating from its first on-time delivery.

    Deduplication state is stored in a table rather than the streaming state store. On-time reviews
    are recent, so each micro-batch reads only the latest periods of that table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reviews = ReviewMeasures(spark, self.path("reviews"), winner="first")
        self.days = TotalsTable(
            spark,
            self.path("days"),
            f"review_day date, sentiment string, review_count bigint, rating_sum {RATING_SUM_TYPE}",
            ["review_day", "sentiment"],
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.filter(classify_delivery() == "on_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reviews.merge(batch_df)
        self.reviews.update_totals(self.days, _compute_increments)

    def read(self) -> DataFrame:
        daily_totals = self.days.read().filter(col("review_count") > 0)
        return daily_totals.select(
            "review_day", "sentiment", "review_count", mean_rating("review_count")
        )
