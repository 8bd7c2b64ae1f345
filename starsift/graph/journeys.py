"""Per-author sequences of reviewed product families, used to link families at linear cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starsift.operators.authors import filter_known_authors
from starsift.operators.sliced_window import SLICE_COLUMN, SlicedWindow


def author_journeys(reviews: DataFrame) -> DataFrame:
    """Return ``first_reviewed`` and the ``previous`` family reviewed, per author and family."""
    first_reviews = (
        filter_known_authors(reviews)
        .groupBy("user_id", "parent_asin")
        .agg(F.min("timestamp").alias("first_reviewed"))
    )
    window = SlicedWindow(["user_id"], ["first_reviewed", "parent_asin"])
    return window.lag(window.slice(first_reviews), "parent_asin", "previous").drop(
        SLICE_COLUMN
    )


def count_family_transitions(journeys: DataFrame) -> DataFrame:
    """Count the authors (``weight``) who moved directly from family ``source`` to ``target``."""
    return (
        journeys.filter(col("previous").isNotNull())
        .groupBy(col("previous").alias("source"), col("parent_asin").alias("target"))
        .agg(count("*").alias("weight"))
    )
