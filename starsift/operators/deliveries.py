"""Classification, deduplication and version history of review feed deliveries."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from starsift.functions.dates import MILLIS_PER_DAY
from starsift.functions.fingerprints import fingerprint
from starsift.operators import cleaning
from starsift.operators.derive import derive_review_length
from starsift.operators.joins import ROWS_PER_TASK
from starsift.operators.sliced_window import SlicedWindow
from starsift.operators.windows import first_per_group
from starsift.schema import FEED_ORDER, REVIEW_KEY, REVIEW_SORT_KEY

LATE_AFTER_MILLIS = 7 * MILLIS_PER_DAY

KeepStrategy = Literal["first", "last"]


def delay_millis() -> Column:
    """Return arrival time minus event time in milliseconds; negative for future-dated reviews."""
    return unix_millis("arrived_at") - col("timestamp")


def classify_delivery() -> Column:
    """Label a delivery 'invalid' (fails cleaning), else 'late' (over seven days) or 'on_time'."""
    return (
        when(~cleaning.is_valid_review(), "invalid")
        .when(delay_millis() > LATE_AFTER_MILLIS, "late")
        .otherwise("on_time")
    )


def deduplicate_review_versions(raw: DataFrame) -> DataFrame:
    """Return one clean row per review, preferring most votes, highest rating, then longest text.

    Deduplicating by key also removes exact duplicates, so they need no separate shuffle.
    """
    reviews = cleaning.fill_and_derive_columns(cleaning.keep_valid_reviews(raw))
    order = [desc("helpful_vote"), desc("rating"), desc("review_length")]
    return first_per_group(
        reviews, REVIEW_SORT_KEY, [*order, xxhash64(*reviews.columns)]
    )


def deduplicate_deliveries(deliveries: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Keep each review's first or last delivery in feed order."""
    direction = asc if keep == "first" else desc
    return first_per_group(
        deliveries, REVIEW_SORT_KEY, [direction(name) for name in FEED_ORDER]
    )


def build_version_history(
    feed: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build an SCD Type 2 history of each review's rating, text and votes, with validity periods.

    Duplicate deliveries create no new version, so no separate deduplication is needed. Text is
    shuffled as a fingerprint, and a review with more than ``rows_per_task`` deliveries is split
    across tasks.
    """
    valid = derive_review_length(
        cleaning.fill_helpful_votes(cleaning.keep_valid_reviews(feed))
    )
    output_columns = ["rating", "helpful_vote", "review_length"]
    content = struct(*output_columns, fingerprint("text").alias("text")).alias(
        "content"
    )

    window = SlicedWindow(REVIEW_SORT_KEY, FEED_ORDER, rows_per_task)
    deliveries = window.slice(valid.select(*REVIEW_KEY, *FEED_ORDER, content))
    changes = window.lag(deliveries, "content", "before").filter(
        "content IS DISTINCT FROM before"
    )
    versions = window.totals_before(changes, {"earlier_versions": lit(1)})
    return window.lead(versions, "arrived_at", "valid_to").select(
        *REVIEW_KEY,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "delivery_id",
        *[f"content.{name}" for name in output_columns],
        col("arrived_at").alias("valid_from"),
        "valid_to",
    )
