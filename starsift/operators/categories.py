"""Category and brand insights from clean reviews and product metadata.

Reviews are aggregated per asin before joining to the catalog. A null category is always treated
as a separate group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    log,
    lower,
    nullif,
    posexplode,
    sequence,
    sqrt,
    trim,
    try_divide,
    when,
)

from starsift.functions.dates import to_month_index, month_index_to_date
from starsift.functions.labels import rollup_level
from starsift.functions.numbers import (
    is_finite,
    rounded_mean,
    is_non_constant,
    integer_divide,
)
from starsift.operators.catalog import deduplicate_catalog, with_category
from starsift.operators.joins import lookup_join
from starsift.operators.products import rating_aggregates
from starsift.operators.windows import with_cumulative_counts, top_per_group

# Block width in log-price units for ranking prices; each block spans about 0.1%.
_LOG_PRICE_BLOCK = 0.001


def count_by_category(reviews: DataFrame, metadata: DataFrame, *keys: str) -> DataFrame:
    """Compute ``review_count`` per category and ``keys``."""
    per_product = reviews.groupBy("asin", *keys).count()
    return (
        with_category(per_product, metadata)
        .groupBy("category", *keys)
        .agg(F.sum("count").alias("review_count"))
    )


def count_by_category_month(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute ``review_count`` per category and ``month`` index, for months with reviews."""
    month = to_month_index(col("review_year"), col("review_month"))
    return count_by_category(reviews.withColumn("month", month), metadata, "month")


def summarize_brands(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Roll up review, product and author metrics to the brand, category and overall ``level``.

    Brand names are lowercased and trimmed before grouping.
    """
    brands = deduplicate_catalog(metadata, "category", "brand").withColumn(
        "brand", nullif(trim(lower("brand")), lit(""))
    )
    level = rollup_level("brand", "category", "all")

    def rollup_by_brand(per_product: DataFrame, *measures: Column) -> DataFrame:
        with_brand = lookup_join(per_product, brands, ["asin"])
        return with_brand.rollup("category", "brand").agg(
            level.alias("level"), *measures
        )

    totals = rollup_by_brand(
        reviews.groupBy("asin").agg(
            *rating_aggregates(), F.sum("helpful_vote").alias("vote_sum")
        ),
        F.sum("review_count").alias("review_count"),
        F.count("*").alias("product_count"),
        rounded_mean(F.sum("rating_sum"), F.sum("review_count")).alias(
            "average_rating"
        ),
        rounded_mean(F.sum("vote_sum"), F.sum("review_count")).alias(
            "average_helpful_votes"
        ),
    )
    author_counts = rollup_by_brand(
        reviews.select("asin", "user_id"),
        count_distinct("user_id").alias("reviewer_count"),
    )
    group_keys = ["level", "category", "brand"]
    return lookup_join(totals, author_counts, group_keys).select(
        *group_keys,
        "review_count",
        "product_count",
        "reviewer_count",
        "average_rating",
        "average_helpful_votes",
    )


def top_products_per_year(
    reviews: DataFrame, metadata: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most reviewed variants per category and year, with their share of reviews."""
    group_keys = ["category", "review_year"]
    products = with_category(
        reviews.groupBy("asin", "review_year").agg(F.count("*").alias("review_count")),
        metadata,
    )
    totals = products.groupBy(*group_keys).agg(
        F.sum("review_count").alias("group_reviews")
    )
    top_products = top_per_group(
        products, group_keys, [desc("review_count"), "asin"], top_n
    )
    share = col("review_count") / col("group_reviews")
    return lookup_join(top_products, totals, group_keys).select(
        *group_keys, "position", "asin", "review_count", share.alias("review_share")
    )


def price_quartile_ratings(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Summarize products, price range, reviews and mean rating per category and price quartile.

    Only products with a finite, positive price are included. Equal prices share a quartile.
    """
    price = col("price")
    priced = deduplicate_catalog(metadata, "category", "price").filter(
        (price > 0) & is_finite(price)
    )
    histogram = priced.groupBy("category", "price").agg(F.count("*").alias("products"))
    block = log(price) / _LOG_PRICE_BLOCK
    ranked = with_cumulative_counts(histogram, ["category"], price, "products", block)
    review_totals = (
        priced.join(reviews.groupBy("asin").agg(*rating_aggregates()), "asin")
        .groupBy("category", "price")
        .agg(
            F.sum("review_count").alias("reviews"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    quartile = 1 + integer_divide(4 * col("count_below"), col("count_total"))
    return (
        lookup_join(ranked, review_totals, ["category", "price"])
        .groupBy("category", quartile.cast("int").alias("price_quartile"))
        .agg(
            F.sum("products").alias("product_count"),
            F.min(price).alias("minimum_price"),
            F.max(price).alias("maximum_price"),
            coalesce(F.sum("reviews"), lit(0)).alias("review_count"),
            rounded_mean(F.sum("rating_sum"), F.sum("reviews")).alias("average_rating"),
        )
    )


def monthly_growth(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return gap-filled monthly review counts per category, with year-over-year growth."""
    window = Window.partitionBy("category").orderBy("month")
    month = col("month")
    count = col("review_count")
    prior_count = col("prior_year_count")
    exploded_months = posexplode(sequence(month, "gap_end")).alias("offset", "month")
    series = (
        count_by_category_month(reviews, metadata)
        .withColumn("gap_end", coalesce(lead(month).over(window) - 1, month))
        .select("category", count, exploded_months)
        .withColumn("review_count", when(col("offset") == 0, count).otherwise(0))
    )
    return series.withColumn("prior_year_count", lag(count, 12).over(window)).select(
        "category",
        month_index_to_date(month).alias("month_start"),
        count,
        prior_count,
        try_divide(count - prior_count, prior_count).alias("growth"),
    )


def _compute_centered_ranks(counts: DataFrame, measure: str) -> DataFrame:
    """Compute the average rank of each ``measure`` value, centered on its category's mean rank."""
    histogram = counts.groupBy("category", measure).agg(
        F.sum("review_count").alias("count")
    )
    centered_rank = col("count_below") + (col("count") - col("count_total")) / 2
    return with_cumulative_counts(
        histogram, ["category"], col(measure), "count"
    ).select("category", measure, centered_rank.alias(f"{measure}_rank"))


def correlate_length_and_votes(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the Pearson and exact Spearman correlation of length and votes per category.

    Both use counts per (length, votes) pair, which avoids ranking individual reviews.
    """
    length = col("review_length")
    votes = col("helpful_vote")
    weight = col("review_count")
    counts = count_by_category(reviews, metadata, "review_length", "helpful_vote")
    means = counts.groupBy("category").agg(
        (F.sum(weight * length.cast("double")) / F.sum(weight)).alias("mean_length"),
        (F.sum(weight * votes.cast("double")) / F.sum(weight)).alias("mean_votes"),
    )
    ranked = lookup_join(counts, means, ["category"])
    for measure in ("review_length", "helpful_vote"):
        ranked = lookup_join(
            ranked, _compute_centered_ranks(counts, measure), ["category", measure]
        )

    def weighted_corr(x: Column, y: Column) -> Column:
        denominator = sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
        return when(
            is_non_constant(length) & is_non_constant(votes),
            try_divide(F.sum(weight * x * y), denominator),
        )

    return ranked.groupBy("category").agg(
        F.sum(weight).alias("review_count"),
        weighted_corr(length - col("mean_length"), votes - col("mean_votes")).alias(
            "pearson"
        ),
        weighted_corr(col("review_length_rank"), col("helpful_vote_rank")).alias(
            "spearman"
        ),
    )
