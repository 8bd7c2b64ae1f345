"""Shared query helpers for output paths and reusable SQL fragments."""

from pyspark.sql import SparkSession

from starsift.plans.layout import OutputLayout
from starsift.schema import REVIEW_COLUMNS
from starsift.storage.scratch import new_scratch_folder


def new_output_layout(spark: SparkSession, name: str) -> OutputLayout:
    """Return an output layout rooted at a new scratch directory on shared cluster storage."""
    return OutputLayout(new_scratch_folder(spark, name))


def sql_mean(expression: str, over: str = "") -> str:
    """Build SQL for a mean rounded to two decimals.

    Scaling before the division avoids floating-point error on rounding ties.
    """
    return f"round(100 * sum({expression}) {over} / count({expression}) {over}) / 100"


def sql_correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, which evaluates to null when undefined."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def sql_cleaned(source: str) -> str:
    """Build SQL that selects valid ``source`` rows, fills null votes and adds derived columns."""
    return f"""
    SELECT * REPLACE (coalesce(helpful_vote, 0) AS helpful_vote),
           length(text)::INT AS review_length,
           len(images)::INT AS image_count,
           make_timestamp("timestamp" // 1000 * 1000000) AS review_date,
           review_date::DATE AS review_day,
           year(review_date)::INT AS review_year,
           month(review_date)::INT AS review_month,
           CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral'
                ELSE 'Negative' END AS sentiment,
           if(verified_purchase, 'Verified Purchase', 'Non-Verified Purchase') AS customer_type,
           CASE WHEN review_length < 50 THEN 1 WHEN review_length < 200 THEN 2
                WHEN review_length < 500 THEN 3 WHEN review_length < 1000 THEN 4
                ELSE 5 END AS bucket_order,
           ['Very Short (<50)', 'Short (50-199)', 'Medium (200-499)', 'Long (500-999)',
            'Very Long (1000+)'][bucket_order] AS review_length_category
    FROM {source} WHERE {VALID_REVIEW_PREDICATE}
    """


VALID_REVIEW_PREDICATE = "rating BETWEEN 1 AND 5 AND trim(text, ' ') <> ''"

REVIEW_COLUMN_LIST = ", ".join(f'"{name}"' for name in REVIEW_COLUMNS)

CLEAN_CTE = f"clean AS ({sql_cleaned('(SELECT DISTINCT * FROM raw_reviews)')})"

DELIVERIES_CTE = (
    f"deliveries AS ({sql_cleaned('(SELECT DISTINCT * FROM review_feed)')})"
)

CATALOG_CTE = """products AS (
    SELECT * RENAME (title AS product_title), true AS listed
    FROM product_metadata WHERE asin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asin
        ORDER BY price NULLS LAST, category NULLS LAST, brand NULLS LAST, title NULLS LAST
    ) = 1
)"""

ENRICHED_CTE = f"{CLEAN_CTE}, {CATALOG_CTE}, enriched AS (SELECT * FROM clean LEFT JOIN products USING (asin))"
