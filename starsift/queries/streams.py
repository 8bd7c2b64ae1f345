"""Queries that replay archived input through the streaming jobs, with stops and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starsift.queries.common import (
    CATALOG_CTE,
    DELIVERIES_CTE,
    VALID_REVIEW_PREDICATE,
    sql_mean,
)
from starsift.queries.files import LANDED_CLEAN_CTE
from starsift.sinks.landing import land_json_lines
from starsift.sources.tables import read_feed, read_metadata, read_table
from starsift.storage import filesystem
from starsift.storage.scratch import new_scratch_folder
from starsift.streaming.category_trend import CategoryTrend
from starsift.streaming.feed import replay
from starsift.streaming.helpful import MostHelpfulList
from starsift.streaming.ingest import LandingIngest
from starsift.streaming.routing import DeliveryRouting
from starsift.streaming.sentiment import DailySentiment
from starsift.streaming.sittings import AuthorSittings

_NUM_LANDING_BATCHES = 2

_DELAY_MILLIS_EXPR = 'epoch_ms(arrived_at) - "timestamp"'
_ON_TIME_PREDICATE = f"{_DELAY_MILLIS_EXPR} <= 7 * 86400000"


def stream_ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived files in batches, clean them as a stream, and return the stored reviews."""
    lines = read_table(spark, data_dir, "review_lines")
    job = LandingIngest(spark, new_scratch_folder(spark, "stream_ingest"))
    landing_dir = filesystem.join(job.folder, "landing")
    file_batch_id = pmod(xxhash64("file_name"), lit(_NUM_LANDING_BATCHES))
    for batch_id in range(_NUM_LANDING_BATCHES):
        land_json_lines(lines.filter(file_batch_id == batch_id), landing_dir)
        job.catch_up(landing_dir)
    id_columns = ["asin", "parent_asin", "user_id", "timestamp"]
    return job.read().select(
        *id_columns, "rating", "helpful_vote", "verified_purchase", "review_length"
    )


STREAM_INGEST_REVIEW_FILES_SQL = f"""
WITH {LANDED_CLEAN_CTE}
SELECT asin, parent_asin, user_id, "timestamp", rating, helpful_vote, verified_purchase,
       review_length
FROM clean
"""


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean rating of on-time reviews per event date and sentiment."""
    job = DailySentiment(spark, new_scratch_folder(spark, "daily_sentiment"))
    return replay(read_feed(spark, data_dir), job)


STREAM_DAILY_SENTIMENT_SQL = f"""
WITH {DELIVERIES_CTE}, firsts AS (
    FROM deliveries WHERE {_ON_TIME_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY asin, user_id, "timestamp" ORDER BY batch_no, arrived_at, delivery_id
    ) = 1
)
SELECT review_day, sentiment, count(*) AS review_count, {sql_mean("rating")} AS average_rating
FROM firsts GROUP BY ALL
"""


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and low ratings per category over a 7-day window with a 1-day slide."""
    metadata = read_metadata(spark, data_dir)
    job = CategoryTrend(spark, new_scratch_folder(spark, "category_trend"), metadata)
    return replay(read_feed(spark, data_dir), job)


STREAM_CATEGORY_TREND_SQL = f"""
WITH {DELIVERIES_CTE}, {CATALOG_CTE}, windowed AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE - unnest(range(7))::INT AS window_start,
           category, rating
    FROM deliveries LEFT JOIN products USING (asin)
)
SELECT window_start, category, count(*) AS delivery_count,
       count(*) FILTER (rating <= 2) AS low_rating_count, {sql_mean("rating")} AS average_rating
FROM windowed GROUP BY ALL
"""


def stream_late_review_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's destination table and its delay from event time to arrival."""
    job = DeliveryRouting(spark, new_scratch_folder(spark, "routing"))
    routed_deliveries = replay(read_feed(spark, data_dir), job)
    return routed_deliveries.select("delivery_id", "batch_no", "route", "delay_ms")


STREAM_LATE_REVIEW_ROUTING_SQL = f"""
SELECT DISTINCT delivery_id, batch_no,
       CASE WHEN ({VALID_REVIEW_PREDICATE}) IS NOT TRUE THEN 'invalid' WHEN {_ON_TIME_PREDICATE} THEN 'on_time'
            ELSE 'late' END AS route,
       {_DELAY_MILLIS_EXPR} AS delay_ms
FROM review_feed
"""


def stream_most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published snapshot of the 20 most helpful reviews in the feed."""
    job = MostHelpfulList(spark, new_scratch_folder(spark, "most_helpful"))
    return replay(read_feed(spark, data_dir), job)


STREAM_MOST_HELPFUL_REVIEWS_SQL = f"""
WITH {DELIVERIES_CTE}, latest AS (
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY asin, user_id, "timestamp"
        ORDER BY batch_no DESC, arrived_at DESC, delivery_id DESC
    ) = 1
)
SELECT row_number() OVER (ORDER BY helpful_vote DESC, asin, user_id NULLS FIRST, "timestamp")::INT
           AS position,
       asin, user_id, "timestamp", rating, helpful_vote, delivery_id
FROM latest QUALIFY position <= 20
"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reviewer's on-time reviews, including sessions that are still open."""
    job = AuthorSittings(spark, new_scratch_folder(spark, "sittings"))
    return replay(read_feed(spark, data_dir), job)


STREAM_REVIEWER_SESSIONS_SQL = f"""
WITH reviews AS (
    SELECT DISTINCT user_id, asin, "timestamp" AS written
    FROM review_feed WHERE {VALID_REVIEW_PREDICATE} AND {_ON_TIME_PREDICATE} AND user_id IS NOT NULL
), gaps AS (
    SELECT *, written - lag(written) OVER (PARTITION BY user_id ORDER BY written) AS gap
    FROM reviews
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY written) AS sitting
    FROM gaps
)
SELECT user_id, min(written) AS first_timestamp, max(written) AS last_timestamp,
       count(*) AS review_count
FROM numbered GROUP BY user_id, sitting
"""
