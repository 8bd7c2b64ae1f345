"""Batch jobs that update stored tables from the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift.operators.cleaning import clean_reviews
from starsift.operators.deliveries import build_version_history
from starsift.plans.cleaning import backfill_year
from starsift.plans.maintenance import ProductPerformance, ReviewTable
from starsift.queries.common import (
    CLEAN_CTE,
    DELIVERIES_CTE,
    REVIEW_COLUMN_LIST,
    sql_cleaned,
    sql_mean,
)
from starsift.schema import REVIEW_KEY
from starsift.sinks.tables import write_reviews, write_table
from starsift.sources.tables import read_feed, read_raw_reviews
from starsift.storage.scratch import new_scratch_folder
from starsift.streaming.feed import split_into_runs

_NUM_RUNS = 2


def backfill_review_year(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Write the clean reviews, backfill one year with late deliveries and return yearly totals."""
    raw = read_raw_reviews(spark, data_dir)
    table_path = new_scratch_folder(spark, "backfill")
    write_reviews(clean_reviews(raw), table_path, by_year=True)
    return (
        backfill_year(table_path, year, raw, read_feed(spark, data_dir))
        .groupBy("review_year")
        .agg(
            count("*").alias("review_count"),
            F.sum("helpful_vote").alias("total_helpful_votes"),
        )
        .withColumn("rebuilt", col("review_year").eqNullSafe(year))
    )


_COMBINED_REVIEWS_SUBQUERY = f"""(
    SELECT {REVIEW_COLUMN_LIST} FROM raw_reviews UNION SELECT {REVIEW_COLUMN_LIST} FROM review_feed
)"""

BACKFILL_REVIEW_YEAR_SQL = f"""
WITH {CLEAN_CTE}, pooled AS ({sql_cleaned(_COMBINED_REVIEWS_SUBQUERY)})
SELECT review_year, count(*) AS review_count, sum(helpful_vote)::BIGINT AS total_helpful_votes,
       review_year = 2024 AS rebuilt
FROM (FROM clean WHERE review_year <> 2024 UNION ALL FROM pooled WHERE review_year = 2024)
GROUP BY review_year
"""


def upsert_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table initialized from the raw reviews and return its current rows."""
    table = ReviewTable(spark, new_scratch_folder(spark, "current_reviews"))
    table.start_from(read_raw_reviews(spark, data_dir))
    for deliveries in split_into_runs(read_feed(spark, data_dir), _NUM_RUNS):
        table.merge(deliveries)
    return table.read().select(
        *REVIEW_KEY, "rating", "helpful_vote", "review_length", "delivery_id"
    )


UPSERT_REVIEW_FEED_SQL = f"""
WITH {CLEAN_CTE}, {DELIVERIES_CTE}
SELECT asin, user_id, "timestamp", rating, helpful_vote, review_length, delivery_id
FROM (FROM clean UNION ALL BY NAME FROM deliveries)
QUALIFY row_number() OVER (
    PARTITION BY asin, user_id, "timestamp"
    ORDER BY batch_no DESC NULLS LAST, arrived_at DESC, delivery_id DESC,
             helpful_vote DESC, rating DESC, review_length DESC
) = 1
"""


def incremental_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product aggregates from the raw reviews and update them incrementally from the feed."""
    performance = ProductPerformance(
        spark, new_scratch_folder(spark, "product_performance")
    )
    performance.start_from(read_raw_reviews(spark, data_dir))
    for deliveries in split_into_runs(read_feed(spark, data_dir), _NUM_RUNS):
        performance.merge(deliveries)
    return performance.read()


INCREMENTAL_PRODUCT_PERFORMANCE_SQL = f"""
SELECT asin, count(*) AS review_count, {sql_mean("rating")} AS average_rating,
       {sql_mean("helpful_vote")} AS average_helpful_votes
FROM ({UPSERT_REVIEW_FEED_SQL}) GROUP BY asin
"""


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each feed review's rating, text and votes."""
    history = build_version_history(read_feed(spark, data_dir))
    return write_table(history, new_scratch_folder(spark, "history"))


REVIEW_VERSION_HISTORY_SQL = f"""
WITH {DELIVERIES_CTE}, changes AS (
    FROM deliveries
    QUALIFY (rating, text, helpful_vote) IS DISTINCT FROM lag((rating, text, helpful_vote)) OVER (
        PARTITION BY asin, user_id, "timestamp" ORDER BY batch_no, arrived_at, delivery_id
    )
)
SELECT asin, user_id, "timestamp", (row_number() OVER review)::INT AS version_no, delivery_id,
       rating, helpful_vote, review_length, make_timestamp(epoch_us(arrived_at)) AS valid_from,
       make_timestamp(lead(epoch_us(arrived_at)) OVER review) AS valid_to
FROM changes
WINDOW review AS (
    PARTITION BY asin, user_id, "timestamp" ORDER BY batch_no, arrived_at, delivery_id
)
"""
