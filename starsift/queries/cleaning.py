"""Queries for individual cleaning rules, the full cleaning stage and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.fingerprints import fingerprint
from starsift.functions.labels import HIGH_RATING
from starsift.operators import audits, cleaning, coercion
from starsift.operators.columns import select_available
from starsift.operators.derive import TIME_COLUMNS, with_image_count, with_labels
from starsift.plans.cleaning import clean_and_store, quarantine_rejects
from starsift.queries.common import CLEAN_CTE, new_output_layout
from starsift.schema import REVIEW_COLUMNS, REVIEW_KEY
from starsift.sinks.reports import write_report
from starsift.sinks.tables import write_reviews
from starsift.sources.stored_reviews import read_clean_table
from starsift.sources.tables import read_clean, read_raw_reviews, read_table

# Review columns with the nested images array replaced by an image count.
FLAT_COLUMNS = tuple(
    "image_count" if name == "images" else name for name in REVIEW_COLUMNS
)
FLAT_CLEAN_COLUMNS = (*FLAT_COLUMNS, "review_length", *TIME_COLUMNS)
FLAT_CLEAN_COLUMN_LIST = ", ".join(f'"{name}"' for name in FLAT_CLEAN_COLUMNS)

_FLAT_RAW_COLUMN_LIST = ", ".join(
    "len(images)::INT AS image_count" if name == "images" else f'"{name}"'
    for name in REVIEW_COLUMNS
)

# Columns to include in a review extract, if present in the table.
_EXTRACT_COLUMNS = (
    "asin",
    "parent_asin",
    "rating",
    "title",
    "text",
    "verified_purchase",
    "helpful_vote",
    "review_length",
    "year",
    "month",
)


def _select_flat_columns(reviews: DataFrame) -> DataFrame:
    return with_image_count(reviews).select(*FLAT_COLUMNS)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 on the raw reviews and return the stored clean table."""
    layout = new_output_layout(spark, "clean_reviews")
    clean_and_store(read_raw_reviews(spark, data_dir), layout)
    cleaned = read_clean_table(spark, layout.clean_reviews)
    return with_image_count(cleaned).select(*FLAT_CLEAN_COLUMNS)


CLEAN_REVIEWS_SQL = f"WITH {CLEAN_CTE} SELECT {FLAT_CLEAN_COLUMN_LIST} FROM clean"


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw reviews, without applying other rules."""
    return _select_flat_columns(
        cleaning.drop_exact_duplicates(read_raw_reviews(spark, data_dir))
    )


DROP_EXACT_DUPLICATES_SQL = (
    f"SELECT {_FLAT_RAW_COLUMN_LIST} FROM (SELECT DISTINCT * FROM raw_reviews)"
)


def keep_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw reviews to valid ratings, without applying other rules."""
    return _select_flat_columns(
        cleaning.keep_valid_ratings(read_raw_reviews(spark, data_dir))
    )


KEEP_VALID_RATINGS_SQL = (
    f"SELECT {_FLAT_RAW_COLUMN_LIST} FROM raw_reviews WHERE rating BETWEEN 1 AND 5"
)


def fill_helpful_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null helpful votes in the raw reviews with 0, without applying other rules."""
    return _select_flat_columns(
        cleaning.fill_helpful_votes(read_raw_reviews(spark, data_dir))
    )


FILL_HELPFUL_VOTES_SQL = f"""
SELECT {_FLAT_RAW_COLUMN_LIST}
FROM (SELECT * REPLACE (coalesce(helpful_vote, 0) AS helpful_vote) FROM raw_reviews)
"""


def drop_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw reviews with null or blank text, without applying other rules."""
    return _select_flat_columns(
        cleaning.drop_blank_text(read_raw_reviews(spark, data_dir))
    )


DROP_BLANK_TEXT_SQL = (
    f"SELECT {_FLAT_RAW_COLUMN_LIST} FROM raw_reviews WHERE trim(text, ' ') <> ''"
)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's position, type, row count and null count."""
    return audits.profile_columns(read_raw_reviews(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each raw column."""
    return audits.count_nulls(read_raw_reviews(spark, data_dir))


NULL_AUDIT_SQL = "SELECT count(*) - count(COLUMNS(*)) FROM raw_reviews"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule removes or changes, in execution order."""
    return audits.cleaning_audit(read_raw_reviews(spark, data_dir))


CLEANING_AUDIT_SQL = """
WITH counts AS (
    SELECT (SELECT count(*) FROM raw_reviews) AS collected, count(*) AS single,
           count(*) FILTER (rating BETWEEN 1 AND 5) AS rated,
           count(*) FILTER (rating BETWEEN 1 AND 5 AND helpful_vote IS NULL) AS filled,
           count(*) FILTER (rating BETWEEN 1 AND 5 AND trim(text, ' ') <> '') AS kept
    FROM (SELECT DISTINCT * FROM raw_reviews)
), steps (step_no, step_name, rows_before, rows_after, rows_changed) AS (
    SELECT 1, 'duplicates', collected, single, 0 FROM counts
    UNION ALL SELECT 2, 'rating', single, rated, 0 FROM counts
    UNION ALL SELECT 3, 'helpful_vote', rated, rated, filled FROM counts
    UNION ALL SELECT 4, 'text', rated, kept, 0 FROM counts
)
SELECT step_no, step_name, rows_before, rows_after, rows_before - rows_after AS rows_removed,
       rows_changed
FROM steps
"""


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected reviews with their rejection reason and return the stored rows."""
    layout = new_output_layout(spark, "rejected_reviews")
    quarantined = quarantine_rejects(read_raw_reviews(spark, data_dir), layout)
    return quarantined.select(
        *REVIEW_KEY, "rating", "text", "helpful_vote", "reason", "rows_removed"
    )


REJECTED_REVIEWS_SQL = """
WITH copies AS (
    SELECT *, count(*) AS n FROM raw_reviews GROUP BY ALL
), reasons AS (
    SELECT *, 'duplicate' AS reason, n - 1 AS rows_removed FROM copies WHERE n > 1
    UNION ALL SELECT *, 'invalid_rating', 1 FROM copies WHERE (rating BETWEEN 1 AND 5) IS NOT TRUE
    UNION ALL SELECT *, 'blank_text', 1 FROM copies
    WHERE rating BETWEEN 1 AND 5 AND coalesce(trim(text, ' '), '') = ''
)
SELECT asin, user_id, "timestamp", rating, text, helpful_vote, reason, rows_removed FROM reasons
"""


def repeated_review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review keys with multiple versions after cleaning, which cause double counting."""
    columns = [*REVIEW_KEY, "rating", "helpful_vote"]
    reviews = read_clean(spark, data_dir, *columns, text=fingerprint("text"))
    return audits.repeated_review_keys(reviews)


REPEATED_REVIEW_KEYS_SQL = f"""
WITH {CLEAN_CTE}
SELECT asin, user_id, "timestamp", count(*) AS version_count,
       count(DISTINCT rating) AS distinct_ratings, count(DISTINCT text) AS distinct_texts,
       min(helpful_vote) AS minimum_helpful_votes, max(helpful_vote) AS maximum_helpful_votes
FROM clean GROUP BY ALL HAVING count(*) > 1
"""


def coerce_untyped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast an all-string export to typed columns and report parse failure counts per column."""
    typed = coercion.coerce_reviews(read_table(spark, data_dir, "untyped_reviews"))
    failure_counts = typed.agg(*coercion.unreadable_counts()).first().asDict()
    write_report(
        spark,
        new_output_layout(spark, "coerce").report("unreadable_values"),
        failure_counts,
    )
    return typed.select(
        "row_id",
        "rating",
        "helpful_vote",
        *TIME_COLUMNS,
        "customer_type",
        "review_length",
        "bad_values",
    )


COERCE_UNTYPED_REVIEWS_SQL = r"""
WITH trimmed AS (
    SELECT row_id, text, verified_purchase, trim(rating, ' ') AS stars,
           trim(helpful_vote, ' ') AS votes, trim("timestamp", ' ') AS written
    FROM untyped_reviews
), typed AS (
    SELECT *,
           CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast(stars AS DOUBLE) END AS rating,
           CASE WHEN votes SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast(votes AS DOUBLE) END
               AS helpful_vote,
           CASE WHEN written SIMILAR TO '-?\d+'
                THEN try(make_timestamp(try_cast(written AS BIGINT) // 1000 * 1000000))
                WHEN written SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)?'
                THEN try_strptime(written, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ'])
           END AS review_date
    FROM trimmed
)
SELECT row_id, rating, helpful_vote, review_date, year(review_date)::INT AS review_year,
       month(review_date)::INT AS review_month,
       if(lower(verified_purchase) = 'true', 'Verified Purchase', 'Non-Verified Purchase')
           AS customer_type,
       coalesce(length(text), 0)::INT AS review_length,
       (stars IS NOT NULL AND rating IS NULL)::INT
           + (votes IS NOT NULL AND helpful_vote IS NULL)::INT
           + (written IS NOT NULL AND review_date IS NULL)::INT AS bad_values
FROM typed
"""


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each clean review with its sentiment, customer type and length category."""
    reviews = read_clean(
        spark, data_dir, *REVIEW_KEY, "rating", "verified_purchase", "review_length"
    )
    return with_labels(reviews).select(
        *REVIEW_KEY,
        "rating",
        "sentiment",
        "customer_type",
        "review_length",
        "review_length_category",
        "bucket_order",
    )


LABEL_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT asin, user_id, "timestamp", rating, sentiment, customer_type, review_length,
       review_length_category, bucket_order
FROM clean
"""


def high_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean reviews rated 4 or higher, selecting the available extract columns."""
    reviews = cleaning.clean_reviews(read_raw_reviews(spark, data_dir))
    return select_available(
        cleaning.filter_ratings(reviews, minimum=HIGH_RATING), _EXTRACT_COLUMNS
    )


HIGH_RATED_REVIEWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT asin, parent_asin, rating, title, text, verified_purchase, helpful_vote, review_length
FROM clean WHERE rating >= 4
"""


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of the clean reviews across Spark partitions."""
    return audits.profile_partitions(
        cleaning.clean_reviews(read_raw_reviews(spark, data_dir))
    )


def stored_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean reviews partitioned by year and summarize file row counts and sizes."""
    reviews = cleaning.clean_reviews(read_raw_reviews(spark, data_dir))
    stored = write_reviews(
        reviews, new_output_layout(spark, "layout").clean_reviews, by_year=True
    )
    return audits.summarize_file_layout(stored, "review_year")
