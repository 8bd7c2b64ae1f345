"""Segment authors by review count, average rating, review length and verified purchase share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from starsift.functions.numbers import is_non_constant
from starsift.operators.authors import filter_known_authors
from starsift.storage.scratch import materialize

_SEED = 7


def _features() -> list[Column]:
    return [
        log("review_count"),
        col("average_rating"),
        log("average_review_length"),
        col("verified_share"),
    ]


def segment_authors(reviews: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each author's review metrics and ``segment``, using k-means on standardized features.

    Segments are numbered from 0 in ascending order of average rating.
    """
    authors = materialize(
        filter_known_authors(reviews)
        .groupBy("user_id")
        .agg(
            count("*").alias("review_count"),
            avg("rating").alias("average_rating"),
            avg("review_length").alias("average_review_length"),
            (count_if("verified_purchase") / count("*")).alias("verified_share"),
        )
    )
    feature_stats = authors.agg(
        *[
            when(is_non_constant(feature), array(avg(feature), stddev_pop(feature)))
            for feature in _features()
        ]
    ).first()
    if not any(feature_stats):
        return authors.withColumn("segment", lit(0))

    standardized = [
        (feature - stats[0]) / stats[1] if stats else lit(0.0)
        for feature, stats in zip(_features(), feature_stats, strict=True)
    ]
    author_features = authors.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(k=num_segments, seed=_SEED, tol=0.01).fit(author_features)
    centroid_ratings = [centroid[1] for centroid in model.clusterCenters()]
    clusters_by_rating = sorted(
        range(len(centroid_ratings)), key=centroid_ratings.__getitem__
    )
    segment = array_position(lit(clusters_by_rating), col("prediction")) - 1
    return model.transform(author_features).select(
        *authors.columns, segment.cast("int").alias("segment")
    )
