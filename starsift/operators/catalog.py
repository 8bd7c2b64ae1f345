"""Product catalog deduplication, review enrichment and metadata coverage checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from starsift.operators.cleaning import COPY_COUNT_COLUMN, deduplicate_with_counts
from starsift.operators.columns import require_columns
from starsift.operators.joins import lookup_join, salted_lookup_join
from starsift.operators.windows import first_per_group
from starsift.schema import CATALOG_SCHEMA

# Sort order for conflicting rows of an asin (ascending, nulls last); the first row is kept.
_DEDUP_ORDER_COLUMNS = ("price", "category", "brand", "title")


def deduplicate_catalog(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` (default: all) of the top-ranked row for each non-null asin.

    Sort columns after the last requested one cannot affect the result and are pruned, which
    keeps long titles out of the shuffle.
    """
    require_columns(metadata, CATALOG_SCHEMA.names, "The product catalog")
    columns = columns or CATALOG_SCHEMA.names[1:]
    sort_columns = _DEDUP_ORDER_COLUMNS[
        : max(map(_DEDUP_ORDER_COLUMNS.index, columns)) + 1
    ]
    products = metadata.filter(col("asin").isNotNull()).select("asin", *sort_columns)
    order = [asc_nulls_last(name) for name in sort_columns]
    return first_per_group(products, ["asin"], order).select("asin", *columns)


def with_category(totals: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``category`` (null if unknown) to rows that are already aggregated per asin."""
    return lookup_join(totals, deduplicate_catalog(metadata, "category"), ["asin"])


def categorize_reviews(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Like :func:`with_category`, but for individual reviews, which may be skewed by asin."""
    return salted_lookup_join(
        reviews, deduplicate_catalog(metadata, "category"), ["asin"]
    )


def enrich_with_products(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``has_metadata``, ``product_title``, ``brand``, ``category`` and ``price``.

    Reviews are never dropped or duplicated, regardless of how many catalog rows match their asin.
    """
    require_columns(reviews, ["asin"], "Enrichment")
    products = deduplicate_catalog(metadata).select(
        "asin",
        lit(True).alias("has_metadata"),
        col("title").alias("product_title"),
        "brand",
        "category",
        "price",
    )
    return salted_lookup_join(reviews, products, ["asin"]).withColumn(
        "has_metadata", col("has_metadata").isNotNull()
    )


def audit_metadata_coverage(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return review, catalog row and version counts and a ``status`` per asin in either table."""
    require_columns(metadata, CATALOG_SCHEMA.names, "The product catalog")
    review_counts = reviews.groupBy("asin").agg(count("*").alias("review_count"))
    metadata_counts = (
        deduplicate_with_counts(metadata, keep=[col("asin")])
        .groupBy("asin")
        .agg(
            F.sum(COPY_COUNT_COLUMN).alias("metadata_rows"),
            count("*").alias("metadata_versions"),
        )
    )
    status = (
        when(col("metadata_rows") == 0, "no_metadata")
        .when(col("metadata_versions") > 1, "conflicting")
        .when(col("review_count") == 0, "no_reviews")
        .otherwise("matched")
    )
    return (
        review_counts.join(metadata_counts, "asin", "full")
        .filter(col("asin").isNotNull())
        .fillna(0)
        .withColumn("status", status)
    )
