"""Delivery and low-rating counts per category over a sliding seven-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, date_sub, explode

from starsift.functions.dates import to_utc_date
from starsift.functions.labels import LOW_RATING
from starsift.operators.catalog import with_category
from starsift.operators.cleaning import keep_valid_reviews
from starsift.plans.maintenance import RATING_SUM_TYPE, to_decimal_rating, mean_rating
from starsift.storage.keyed_table import TotalsTable
from starsift.streaming.feed import FeedJob

WINDOW_DAYS = 7

_SUMS = ("delivery_count", "low_rating_count", "rating_sum")


def compute_window_increments(deliveries: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the increments that ``deliveries`` contribute to each window and category.

    Deliveries are pre-aggregated by product and day before joining the catalog and exploding
    each day into its windows, so a hot product contributes only one row per day.
    """
    rating = col("rating")
    daily_totals = deliveries.groupBy(
        "asin", to_utc_date("arrived_at").alias("day")
    ).agg(
        count("*").alias("delivery_count"),
        count_if(rating <= LOW_RATING).alias("low_rating_count"),
        F.sum(to_decimal_rating(rating)).alias("rating_sum"),
    )
    window_starts = array(*[date_sub("day", offset) for offset in range(WINDOW_DAYS)])
    return with_category(daily_totals, metadata).select(
        explode(window_starts).alias("window_start"), "category", *_SUMS
    )


class CategoryTrend(FeedJob):
    """Maintains arrival-time windows starting at each UTC midnight, including partial windows."""

    def __init__(self, spark: SparkSession, folder: str, metadata: DataFrame):
        super().__init__(spark, folder)
        self.metadata = metadata
        self.windows = TotalsTable(
            spark,
            self.path("windows"),
            "window_start date, category string, delivery_count bigint, low_rating_count bigint, "
            f"rating_sum {RATING_SUM_TYPE}",
            ["window_start", "category"],
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        valid_df = keep_valid_reviews(deliveries)
        return valid_df.select(
            "delivery_id", "batch_no", "arrived_at", "asin", "rating"
        )

    def store(self, df: DataFrame, trigger_id: int) -> None:
        """Commit micro-batch ``n`` as table version ``n + 1``, so that retries are idempotent."""
        if self.windows.version() <= trigger_id:
            new_df = self.first_deliveries(df, trigger_id)
            self.windows.add(compute_window_increments(new_df, self.metadata))

    def read(self) -> DataFrame:
        return self.windows.read().select(
            "window_start",
            "category",
            "delivery_count",
            "low_rating_count",
            mean_rating("delivery_count"),
        )
