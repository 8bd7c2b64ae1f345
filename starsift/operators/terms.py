"""Review text analysis: sentiment terms and topic extraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    greatest,
    lit,
)

from starsift.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from starsift.functions.numbers import AVERAGE_DECIMALS, rounded_mean
from starsift.functions.opinions import extract_aspect_terms
from starsift.functions.text import WHOLE_REVIEW, distinct_words
from starsift.operators.catalog import categorize_reviews
from starsift.operators.derive import with_sentiment
from starsift.operators.joins import lookup_join
from starsift.operators.sliced_window import SlicedWindow
from starsift.storage.scratch import materialize


def sentiment_terms(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Count the positive and negative reviews containing each word, with its ``complaint_ratio``.

    This is the word's likelihood ratio in negative versus positive reviews, with add-one smoothing.
    """
    non_neutral = with_sentiment(reviews).filter(col("sentiment") != NEUTRAL)
    is_positive = col("sentiment") == POSITIVE
    is_negative = col("sentiment") == NEGATIVE
    positive = col("positive_reviews")
    negative = col("negative_reviews")
    class_ratio = non_neutral.agg(
        (count_if(is_positive) + 2) / (count_if(is_negative) + 2)
    )
    return (
        non_neutral.select(
            "sentiment", explode(distinct_words(col("text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            count_if(is_positive).alias("positive_reviews"),
            count_if(is_negative).alias("negative_reviews"),
        )
        .filter(positive + negative >= min_reviews)
        .withColumn(
            "complaint_ratio", (negative + 1) / (positive + 1) * class_ratio.scalar()
        )
    )


def _aggregate_word_stats(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Aggregate review counts, ratings and aspect-term counts per category and word.

    Categories are joined before tokenizing, so map-side aggregation reduces each task's words to
    a vocabulary.
    """
    text = col("text")
    terms = array_union(distinct_words(text), "subjects")
    return (
        with_sentiment(categorize_reviews(reviews, metadata))
        .withColumn("subjects", extract_aspect_terms(text))
        .withColumn("word", explode(array_append(terms, WHOLE_REVIEW)))
        .groupBy("category", "word")
        .agg(
            F.count("*").alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            count_if(col("sentiment") == NEGATIVE).alias("negative_count"),
            count_if(array_contains("subjects", col("word"))).alias("subject_count"),
        )
    )


def extract_review_topics(
    reviews: DataFrame, metadata: DataFrame, min_aspect_share: float = 0.15
) -> DataFrame:
    """Extract each category's review topics, ranked by frequency, with rating statistics.

    Topics are derived from the data: a word qualifies if at least ``min_aspect_share`` of the
    reviews containing it, and at least two, use it as an aspect term, as in "the battery is ..."
    or "slow delivery". Every review containing the word then counts towards the topic; a two-word
    topic counts only reviews that use it as an aspect term. ``rating_gap`` compares those reviews
    with the whole category. ``lift`` is near 1 for a topic that all categories share, such as
    delivery, and high for category-specific components.
    """
    word_stats = materialize(_aggregate_word_stats(reviews, metadata))
    count, word = col("review_count"), col("word")
    category_stats = word_stats.filter(word == WHOLE_REVIEW).select(
        "category",
        count.alias("category_reviews"),
        (col("rating_sum") / count).alias("category_rating"),
    )
    total_reviews = category_stats.agg(F.sum("category_reviews")).scalar()
    topics = (
        word_stats.groupBy(word)
        .agg(
            F.sum(count).alias("topic_reviews"), F.sum("subject_count").alias("judged")
        )
        .filter(
            col("judged") >= greatest(lit(2), min_aspect_share * col("topic_reviews"))
        )
    )
    window = SlicedWindow(["category"], ["negated_count", "word"])
    topic_stats = window.slice(
        word_stats.join(topics, "word").withColumn("negated_count", -count)
    )
    ranked = window.totals_before(topic_stats, {"commoner": lit(1)})
    share = count / col("category_reviews")
    gap = col("rating_sum") / count - col("category_rating")
    return lookup_join(ranked, category_stats, ["category"]).select(
        "category",
        (col("commoner") + 1).cast("int").alias("position"),
        word.alias("topic"),
        count,
        share.alias("review_share"),
        rounded_mean("rating_sum", count).alias("average_rating"),
        F.round(gap, AVERAGE_DECIMALS).alias("rating_gap"),
        (col("negative_count") / count).alias("negative_share"),
        (share * total_reviews / col("topic_reviews")).alias("lift"),
    )
