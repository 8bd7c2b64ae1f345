"""Sessionization of each author's reviews, using a 30-minute inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, when

from starsift.functions.dates import MILLIS_PER_MINUTE

SESSION_GAP_MILLIS = 30 * MILLIS_PER_MINUTE

SESSION_SCHEMA = (
    "user_id string, first_timestamp bigint, last_timestamp bigint, review_count bigint"
)


def update_sessions(sessions: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Merge new reviews into their authors' sessions and return the new or changed sessions.

    A session is keyed by author and start time. If it now starts earlier, or was merged into an
    earlier session, its old key is returned as a tombstone with a ``review_count`` of 0.

    Reviews in the same 30-minute bucket always share a session, so they are pre-aggregated. This
    limits even the busiest account to 48 rows per day in the merge.
    """
    start = col("first_timestamp")
    end = col("last_timestamp")
    count = col("review_count")
    buckets = (
        new_reviews.groupBy("user_id", floor(col("timestamp") / SESSION_GAP_MILLIS))
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count("*").alias("review_count"),
        )
        .select(*sessions.columns, lit(True).alias("is_new"))
    )
    intervals = buckets.unionByName(sessions.withColumn("is_new", lit(False)))

    user_window = Window.partitionBy("user_id").orderBy(start, "is_new")
    prev_end = F.max(end).over(user_window.rowsBetween(Window.unboundedPreceding, -1))
    session_window = Window.partitionBy("user_id", "sitting")
    is_start = col("opens")
    return (
        intervals.withColumn(
            "opens", coalesce(start - prev_end > SESSION_GAP_MILLIS, lit(True))
        )
        .withColumn("sitting", count_if(is_start).over(user_window))
        .withColumns(
            {
                "last_timestamp": F.max(end).over(session_window),
                "review_count": when(
                    is_start, F.sum(count).over(session_window)
                ).otherwise(0),
                "changed": F.max("is_new").over(session_window),
            }
        )
        .filter(col("changed") & (is_start | ~col("is_new")))
        .select(*sessions.columns)
    )
