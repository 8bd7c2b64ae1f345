"""Predict a product's category from the words in its reviews.

A word's weight for a category is ``(P(category | word) - P(category)) / (1 - P(category))``, before
smoothing. Each product is assigned the category with the highest total weight across its reviews.

Products are hashed into folds, and each fold is scored with weights learned from the other folds.
These out-of-fold predictions never use a product's own label, so disagreements with the catalog
are worth reviewing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    try_divide,
    when,
)

from starsift.functions.text import WHOLE_REVIEW, distinct_words
from starsift.operators.catalog import categorize_reviews
from starsift.operators.joins import lookup_join, salted_lookup_join
from starsift.operators.windows import first_per_group
from starsift.storage.scratch import materialize

_NUM_FOLDS = 5

# Pseudocount of uninformative reviews added to each word, which down-weights rare words.
_SMOOTHING = 4

# Weights are summed as fixed-point integers so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 1_000_000


def _count_words_out_of_fold(tokenized: DataFrame) -> DataFrame:
    """Count the out-of-fold reviews containing each word, per fold and category."""
    word = explode(array_append("words", WHOLE_REVIEW)).alias("word")
    out_of_fold_counts = array(
        *[count_if(col("fold") != fold) for fold in range(_NUM_FOLDS)]
    )
    return (
        tokenized.filter(col("category").isNotNull())
        .select("fold", "category", word)
        .groupBy("word", "category")
        .agg(out_of_fold_counts.alias("outside"))
        .select("word", "category", posexplode("outside").alias("fold", "uses"))
        .filter(col("uses") > 0)
    )


def _compute_word_weights(tokenized: DataFrame, min_weight: float) -> DataFrame:
    """Compute each word's per-review weight (``evidence``) by fold and category."""
    word_counts = materialize(_count_words_out_of_fold(tokenized))
    totals = word_counts.groupBy("word", "fold").agg(F.sum("uses").alias("total"))
    total = col("total")
    share = col("share")
    prior = col("usual_share")
    shares = lookup_join(word_counts, totals, ["word", "fold"]).withColumn(
        "share", col("uses") / total
    )
    priors = shares.filter(col("word") == WHOLE_REVIEW).select(
        "category", "fold", share.alias("usual_share")
    )
    weight = try_divide(share - prior, 1 - prior) * total / (total + _SMOOTHING)
    return (
        lookup_join(shares, priors, ["category", "fold"])
        .filter(weight >= min_weight)
        .select(
            "word",
            "fold",
            "category",
            floor(_FIXED_POINT_SCALE * weight).alias("evidence"),
        )
    )


def _leave_one_out_majority_category(products: DataFrame) -> Column:
    """Return the most common category excluding the current row, always one of the top two."""
    top_categories = (
        products.dropna(subset=["known_category"])
        .groupBy(col("known_category").alias("name"))
        .count()
        .orderBy(desc("count"), "name")
        .limit(2)
        .agg(collect_list(struct("count", "name")))
    )

    def sort_key(category: Column) -> Column:
        other_count = category["count"] - category["name"].eqNullSafe(
            col("known_category")
        ).cast("int")
        return when(
            other_count > 0, struct(-other_count, category["name"].alias("name"))
        )

    return array_min(
        array(*[sort_key(get(top_categories.scalar(), i)) for i in (0, 1)])
    )["name"]


def predict_categories(
    reviews: DataFrame, metadata: DataFrame, min_weight: float = 0.1
) -> DataFrame:
    """Return ``review_count``, ``known_category`` and ``predicted_category`` per reviewed asin.

    Products with no weighted words fall back to the most common category. The prediction is null
    only if no other reviewed asin has a category. Weights below ``min_weight`` are pruned so that
    each word maps to few categories; 0 keeps all non-negative weights.
    """
    fold = pmod(F.hash("asin"), lit(_NUM_FOLDS)).alias("fold")
    words = distinct_words(col("text")).alias("words")
    categorized = categorize_reviews(reviews, metadata)
    tokenized = materialize(categorized.select("asin", "category", fold, words))

    review_words = tokenized.select("asin", "fold", explode("words").alias("word"))
    category_scores = (
        salted_lookup_join(
            review_words, _compute_word_weights(tokenized, min_weight), ["word", "fold"]
        )
        .dropna(subset=["evidence"])
        .groupBy("asin", "category")
        .agg(F.sum("evidence").alias("evidence"))
    )
    best_categories = first_per_group(
        category_scores, ["asin"], [desc("evidence"), "category"]
    )
    products = materialize(
        tokenized.groupBy("asin", col("category").alias("known_category")).agg(
            count("*").alias("review_count")
        )
    )
    prediction = coalesce("category", _leave_one_out_majority_category(products))
    return products.join(best_categories, "asin", "left").select(
        "asin", "review_count", "known_category", prediction.alias("predicted_category")
    )
