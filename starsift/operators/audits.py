"""Data quality audits: column profiles, rejected rows, and partition and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starsift.functions.names import quoted
from starsift.operators.cleaning import (
    COPY_COUNT_COLUMN,
    REQUIRED_COLUMNS,
    deduplicate_with_counts,
    has_valid_rating,
    has_valid_text,
)
from starsift.operators.columns import require_columns
from starsift.operators.joins import lookup_join
from starsift.schema import REVIEW_KEY
from starsift.storage.scratch import materialize

# Cleaning rules in order, each mapped to its before and after row count columns.
CLEANING_STEPS = {
    "duplicates": ("raw_rows", "distinct_rows"),
    "rating": ("distinct_rows", "rated_rows"),
    "helpful_vote": ("rated_rows", "rated_rows"),
    "text": ("rated_rows", "kept_rows"),
}

# Helper columns added while auditing the cleaning rules.
AUDIT_COLUMNS = (COPY_COUNT_COLUMN, "_rated", "_has_text", "_lacks_vote")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*[count_if(quoted(name).isNull()).alias(name) for name in df.columns])


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and null count, computed in one scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(quoted(name).isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def rule_flag_columns() -> list[Column]:
    """Return the per-row flags required by :func:`rule_count_aggregates`."""
    return [
        has_valid_rating().alias("_rated"),
        has_valid_text().alias("_has_text"),
        col("helpful_vote").isNull().alias("_lacks_vote"),
    ]


def rule_count_aggregates() -> list[Column]:
    """Return aggregates over deduplicated rows that count rows before and after each rule."""
    valid_rating = col("_rated")
    return [
        coalesce(F.sum(COPY_COUNT_COLUMN), lit(0)).alias("raw_rows"),
        count("*").alias("distinct_rows"),
        count_if(valid_rating).alias("rated_rows"),
        count_if(valid_rating & col("_lacks_vote")).alias("filled_votes"),
        count_if(valid_rating & col("_has_text")).alias("kept_rows"),
    ]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the input, output, removed and changed rows of each cleaning rule in one scan."""
    require_columns(raw, REQUIRED_COLUMNS, "The cleaning audit")
    steps = [
        struct(
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
            col(before).alias("rows_before"),
            col(after).alias("rows_after"),
            (col(before) - col(after)).alias("rows_removed"),
            (col("filled_votes") if name == "helpful_vote" else lit(0)).alias(
                "rows_changed"
            ),
        )
        for step_no, (name, (before, after)) in enumerate(
            CLEANING_STEPS.items(), start=1
        )
    ]
    counts = deduplicate_with_counts(raw, keep=rule_flag_columns()).agg(
        *rule_count_aggregates()
    )
    return counts.select(inline(array(*steps)))


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with ``reason`` and ``rows_removed`` added.

    Each group of exact duplicates yields one row for the duplicates removed, and another if the
    retained row fails validation.
    """
    require_columns(raw, REQUIRED_COLUMNS, "Listing rejected reviews")
    reasons = array(
        when(col(COPY_COUNT_COLUMN) > 1, "duplicate"),
        when(~has_valid_rating(), "invalid_rating").when(
            ~has_valid_text(), "blank_text"
        ),
    )
    rows_removed = when(
        col("reason") == "duplicate", col(COPY_COUNT_COLUMN) - 1
    ).otherwise(1)
    return (
        deduplicate_with_counts(raw)
        .withColumn("reason", explode(reasons))
        .filter(col("reason").isNotNull())
        .withColumn("rows_removed", rows_removed)
        .drop(COPY_COUNT_COLUMN)
    )


def repeated_review_keys(reviews: DataFrame) -> DataFrame:
    """Find review keys with multiple versions and summarize how the versions differ.

    Key hashes are counted first, so the distinct counts run only on the few candidate duplicates.
    The reviews are materialized once and reused for both passes.
    """
    hashed = materialize(reviews.withColumn("_key_hash", xxhash64(*REVIEW_KEY)))
    duplicate_hashes = hashed.groupBy("_key_hash").count().filter(col("count") > 1)
    return (
        lookup_join(hashed, duplicate_hashes, ["_key_hash"], "left_semi")
        .groupBy(*REVIEW_KEY)
        .agg(
            count("*").alias("version_count"),
            count_distinct("rating").alias("distinct_ratings"),
            count_distinct("text").alias("distinct_texts"),
            F.min("helpful_vote").alias("minimum_helpful_votes"),
            F.max("helpful_vote").alias("maximum_helpful_votes"),
        )
        .filter(col("version_count") > 1)
    )


def profile_partitions(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty Spark partition to check for skew."""
    return (
        df.select(spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(count("*").alias("row_count"))
    )


def summarize_file_layout(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows, files and bytes per ``keys``. ``df`` must be read directly from files."""
    file_stats = df.groupBy(
        *keys, col("_metadata.file_path"), col("_metadata.file_size").alias("bytes")
    ).agg(count("*").alias("rows"))
    return file_stats.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("file_count"),
        F.max("rows").alias("largest_file_rows"),
        F.sum("bytes").alias("total_bytes"),
    )
