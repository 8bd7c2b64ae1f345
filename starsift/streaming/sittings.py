"""Sessionize streaming reviews by author to detect accounts that post in bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.operators.authors import filter_known_authors
from starsift.operators.deliveries import classify_delivery
from starsift.operators.sittings import (
    SESSION_GAP_MILLIS,
    SESSION_SCHEMA,
    update_sessions,
)
from starsift.plans.maintenance import ReviewMeasures
from starsift.storage.keyed_table import KeyedTable
from starsift.streaming.feed import FeedJob


def _drop_merged_sessions(sessions: DataFrame) -> DataFrame:
    """Filter out the tombstones of sessions that were merged into another session."""
    return sessions.filter(col("review_count") > 0)


class AuthorSittings(FeedJob):
    """Maintains a table of reviewer sessions built from on-time reviews.

    Spark's session windows emit a session only after it closes. This job exposes open sessions
    after every micro-batch, and a later arrival can still extend a session or merge two.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reviews = ReviewMeasures(spark, self.path("reviews"), winner="first")
        self.sittings = KeyedTable(
            spark, self.path("sittings"), SESSION_SCHEMA, ["user_id", "first_timestamp"]
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return filter_known_authors(deliveries).filter(classify_delivery() == "on_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reviews.merge(batch_df)
        for changes in self.reviews.changes_unseen_by(self.sittings):
            new_reviews = changes.filter(col("replaced").isNull())
            # Filtering on session end time is safe: it never decreases, even in a tombstone.
            cutoff = new_reviews.agg(F.min("timestamp") - SESSION_GAP_MILLIS).scalar()
            within_gap = col("last_timestamp") >= cutoff
            existing = _drop_merged_sessions(
                self.sittings.read_matching(new_reviews.select("user_id"), within_gap)
            )
            self.sittings.commit(update_sessions(existing, new_reviews))

    def read(self) -> DataFrame:
        return _drop_merged_sessions(self.sittings.read())
