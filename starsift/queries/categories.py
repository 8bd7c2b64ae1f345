"""Queries that join the clean reviews with the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import catalog, categories
from starsift.queries.common import (
    CATALOG_CTE,
    CLEAN_CTE,
    ENRICHED_CTE,
    sql_correlation,
    sql_mean,
)
from starsift.sources.tables import read_clean, read_metadata


def metadata_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products with missing metadata, conflicting metadata or no reviews."""
    reviews = read_clean(spark, data_dir, "asin")
    return catalog.audit_metadata_coverage(reviews, read_metadata(spark, data_dir))


METADATA_COVERAGE_AUDIT_SQL = f"""
WITH {CLEAN_CTE}, reviewed AS (
    SELECT asin, count(*) AS reviews FROM clean GROUP BY asin
), listed AS (
    SELECT asin, count(*) AS copies, count(DISTINCT (title, brand, category, price)) AS versions
    FROM product_metadata WHERE asin IS NOT NULL GROUP BY asin
)
SELECT asin, coalesce(reviews, 0) AS review_count, coalesce(copies, 0) AS metadata_rows,
       coalesce(versions, 0) AS metadata_versions,
       CASE WHEN copies IS NULL THEN 'no_metadata' WHEN versions > 1 THEN 'conflicting'
            WHEN reviews IS NULL THEN 'no_reviews' ELSE 'matched' END AS status
FROM reviewed FULL JOIN listed USING (asin)
"""


def category_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reviews by category and brand, with category subtotals and a grand total."""
    reviews = read_clean(spark, data_dir, "asin", "user_id", "rating", "helpful_vote")
    return categories.summarize_brands(reviews, read_metadata(spark, data_dir))


CATEGORY_BRAND_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT ['brand', 'category', NULL, 'all'][grouping(category, brand) + 1] AS level, category, brand,
       count(*) AS review_count, count(DISTINCT asin) AS product_count,
       count(DISTINCT user_id) AS reviewer_count, {sql_mean("rating")} AS average_rating,
       {sql_mean("helpful_vote")} AS average_helpful_votes
FROM (SELECT * REPLACE (nullif(trim(lower(brand), ' '), '') AS brand) FROM enriched)
GROUP BY ROLLUP (category, brand) HAVING count(*) > 0
"""


def top_products_per_category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed variants per category and year."""
    reviews = read_clean(spark, data_dir, "asin", "review_year")
    return categories.top_products_per_year(reviews, read_metadata(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_YEAR_SQL = f"""
WITH {ENRICHED_CTE}
SELECT category, review_year,
       row_number() OVER (PARTITION BY category, review_year ORDER BY count(*) DESC, asin)::INT
           AS position,
       asin, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category, review_year) AS review_share
FROM enriched GROUP BY category, review_year, asin QUALIFY position <= 10
"""


def price_quartile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings by price quartile within each category."""
    reviews = read_clean(spark, data_dir, "asin", "rating")
    return categories.price_quartile_ratings(reviews, read_metadata(spark, data_dir))


PRICE_QUARTILE_RATINGS_SQL = f"""
WITH {CLEAN_CTE}, {CATALOG_CTE}, priced AS (
    SELECT asin, category, price,
           (1 + 4 * (rank() OVER (PARTITION BY category ORDER BY price) - 1)
              // count(*) OVER (PARTITION BY category))::INT AS price_quartile
    FROM products WHERE price > 0 AND isfinite(price)
)
SELECT category, price_quartile, count(DISTINCT asin) AS product_count,
       min(price) AS minimum_price, max(price) AS maximum_price, count(rating) AS review_count,
       {sql_mean("rating")} AS average_rating
FROM priced LEFT JOIN clean USING (asin) GROUP BY ALL
"""


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly review counts per category, with year-over-year growth."""
    reviews = read_clean(spark, data_dir, "asin", "review_year", "review_month")
    return categories.monthly_growth(reviews, read_metadata(spark, data_dir))


CATEGORY_MONTHLY_GROWTH_SQL = f"""
WITH {ENRICHED_CTE}, counts AS (
    SELECT category, date_trunc('month', review_day)::DATE AS month_start, count(*) AS n
    FROM enriched GROUP BY ALL
), calendar AS (
    SELECT category,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE, 0
    FROM counts GROUP BY category
), series AS (
    SELECT category, month_start, sum(n)::BIGINT AS review_count
    FROM (FROM counts UNION ALL FROM calendar) GROUP BY ALL
)
SELECT *,
       lag(review_count, 12) OVER (PARTITION BY category ORDER BY month_start) AS prior_year_count,
       (review_count - prior_year_count) / nullif(prior_year_count, 0) AS growth
FROM series
"""


def length_helpfulness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of review length and helpful votes per category."""
    reviews = read_clean(spark, data_dir, "asin", "review_length", "helpful_vote")
    return categories.correlate_length_and_votes(
        reviews, read_metadata(spark, data_dir)
    )


def _sql_mean_rank(column: str) -> str:
    return f"""rank() OVER (PARTITION BY category ORDER BY {column})
        + (count(*) OVER (PARTITION BY category, {column}) - 1) / 2"""


LENGTH_HELPFULNESS_BY_CATEGORY_SQL = f"""
WITH {ENRICHED_CTE}, ranked AS (
    SELECT *, {_sql_mean_rank("review_length")} AS length_rank,
           {_sql_mean_rank("helpful_vote")} AS vote_rank
    FROM enriched
)
SELECT category, count(*) AS review_count,
       {sql_correlation("review_length", "helpful_vote")} AS pearson,
       {sql_correlation("length_rank", "vote_rank")} AS spearman
FROM ranked GROUP BY category
"""
