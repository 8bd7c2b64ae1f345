"""Incrementally maintain stored tables as deliveries insert and update reviews.

A review table holds one deduplicated delivery per review. Each change includes the previous
values, so a totals table can consume the changes version by version, subtracting the old values
and adding the new ones. Merges are idempotent: a replayed delivery never supersedes a stored row.
If a run fails between the commits to the two tables, the next run applies the pending changes.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from starsift.functions.dates import MILLIS_PER_DAY, year_start_millis
from starsift.functions.numbers import rounded_mean
from starsift.operators.cleaning import fill_and_derive_columns, keep_valid_reviews
from starsift.operators.columns import conform_to_schema
from starsift.operators.deliveries import (
    KeepStrategy,
    deduplicate_review_versions,
    deduplicate_deliveries,
)
from starsift.operators.joins import lookup_join
from starsift.schema import (
    CLEAN_REVIEW_SCHEMA,
    FEED_ORDER,
    FEED_SCHEMA,
    REVIEW_SORT_KEY,
)
from starsift.storage import filesystem
from starsift.storage.keyed_table import KeyedTable, TotalsTable

# Store totals as decimals so that subtracting a rating introduces no floating-point error.
RATING_SUM_TYPE = "decimal(30,12)"

_FIELDS = {field.name: field for field in [*CLEAN_REVIEW_SCHEMA, *FEED_SCHEMA]}
_MEASURES = ("rating", "helpful_vote")

_NUM_PRODUCT_BUCKETS = 16

# Clamp out-of-range timestamps to the first or last period to bound the number of partitions.
_EARLIEST = year_start_millis(1990)
_LATEST = year_start_millis(2100)


def review_period(days: int) -> Column:
    """Return the index of the ``days``-day period containing the review timestamp."""
    clamped_timestamp = least(greatest("timestamp", lit(_EARLIEST)), lit(_LATEST))
    return floor(clamped_timestamp / (days * MILLIS_PER_DAY))


def product_bucket() -> Column:
    """Return the asin hash bucket used to partition product tables."""
    return pmod(xxhash64("asin"), lit(_NUM_PRODUCT_BUCKETS))


class ReviewTable(KeyedTable):
    """Table with all columns of each review's last valid delivery in feed order.

    Reviews are partitioned by the period of their timestamp, and a merge reads only the partitions
    in the incoming batch. ``period_days`` must not change after the table is created.
    """

    winner: KeepStrategy = "last"
    _fields: Sequence[StructField] = tuple(_FIELDS.values())

    def __init__(self, spark: SparkSession, path: str, period_days: int = 365):
        schema = StructType(list(self._fields))
        super().__init__(
            spark, path, schema, REVIEW_SORT_KEY, review_period(period_days)
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize a new table from the raw reviews, deduplicated to one version each.

        These rows have no feed position and are ordered before any delivery.
        """
        self.initialize(deduplicate_review_versions(raw))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries, which may be duplicated or out of order."""
        # Any delivery supersedes a row from the initial load, so scans can skip those files.
        self.commit(self._winners(deliveries, rivals=col("delivery_id").isNotNull()))

    def _winners(self, deliveries: DataFrame, rivals: Column) -> DataFrame:
        """Return the deliveries to upsert, with the previous measures in ``replaced``.

        Deliveries are compared only with stored rows that match the ``rivals`` predicate.
        """
        position = struct(*FEED_ORDER)
        stored_position = col("_held")
        stored = self.read_matching(
            deliveries.select(*self.key), rivals, self.parts_of(deliveries)
        )
        previous_measures = struct(*_MEASURES).alias("replaced")
        stored = stored.select(*self.key, position.alias("_held"), previous_measures)
        deduplicated = deduplicate_deliveries(
            fill_and_derive_columns(keep_valid_reviews(deliveries)), self.winner
        )
        should_upsert = stored_position.isNull() | (
            position > stored_position
            if self.winner == "last"
            else position < stored_position
        )
        return lookup_join(deduplicated, stored, self.key).filter(should_upsert)


class ReviewMeasures(ReviewTable):
    """Narrow table with the rating and votes of each review's first or last valid delivery.

    Each change stores the previous measures in ``replaced`` for incremental downstream updates.
    """

    _fields = (
        *[_FIELDS[name] for name in (*REVIEW_SORT_KEY, *_MEASURES, *FEED_ORDER)],
        StructField("replaced", StructType([_FIELDS[name] for name in _MEASURES])),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        winner: KeepStrategy = "last",
        period_days: int = 30,
    ):
        super().__init__(spark, path, period_days)
        self.winner = winner

    def initialize(self, df: DataFrame) -> None:
        """Initialize the table, rebalancing by period to avoid small files.

        The rows are narrow, so the lower file count is worth the shuffle.
        """
        projected = conform_to_schema(df, self.schema).withColumn("period", self.part)
        super().initialize(projected.hint("rebalance", "period"))

    def merge(self, deliveries: DataFrame) -> None:
        self.commit(self._winners(deliveries, rivals=lit(True)))

    def changes_unseen_by(self, downstream: KeyedTable) -> Iterator[DataFrame]:
        """Return the change sets pending for ``downstream``, which must commit once per set."""
        return map(self.changes, range(downstream.version() + 1, self.version() + 1))

    def update_totals(
        self, totals: TotalsTable, compute_deltas: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply this table's pending changes to ``totals``.

        ``compute_deltas`` receives each changed review's new measures with ``sign`` 1 and its
        previous measures with ``sign`` -1, and returns the delta rows to add to ``totals``.
        """
        new_measures = struct(lit(1).alias("sign"), *_MEASURES)
        previous_measures = struct(
            lit(-1).alias("sign"), *[f"replaced.{name}" for name in _MEASURES]
        )
        for changes in self.changes_unseen_by(totals):
            signed_measures = changes.select(
                *self.key, inline(array(new_measures, previous_measures))
            )
            totals.add(compute_deltas(signed_measures.dropna(subset=["rating"])))


def to_decimal_rating(rating: Column) -> Column:
    """Cast a rating to the decimal type used for totals."""
    return rating.cast(RATING_SUM_TYPE)


def mean_rating(count_column: str) -> Column:
    """Return the rounded mean rating from a totals table's ``rating_sum`` and ``count_column``."""
    return rounded_mean(col("rating_sum").cast("double"), count_column).alias(
        "average_rating"
    )


def _compute_product_deltas(measures: DataFrame) -> DataFrame:
    sign = col("sign")
    return measures.groupBy("asin").agg(
        F.sum(sign).alias("review_count"),
        F.sum(to_decimal_rating(sign * col("rating"))).alias("rating_sum"),
        F.sum(sign * col("helpful_vote")).alias("vote_sum"),
    )


class ProductPerformance:
    """Incremental review count, mean rating and mean votes per variant, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.reviews = ReviewMeasures(spark, filesystem.join(folder, "reviews"))
        self.totals = TotalsTable(
            spark,
            filesystem.join(folder, "products"),
            f"asin string, review_count bigint, rating_sum {RATING_SUM_TYPE}, vote_sum bigint",
            ["asin"],
            product_bucket(),
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the review and totals tables from raw reviews, unless already initialized."""
        self.reviews.start_from(raw)
        initial_measures = self.reviews.read().withColumn("sign", lit(1))
        self.totals.initialize(_compute_product_deltas(initial_measures))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries and update the totals of the affected products only."""
        self.reviews.merge(deliveries)
        self.reviews.update_totals(self.totals, _compute_product_deltas)

    def read(self) -> DataFrame:
        """Return the current performance metrics for each variant."""
        return self.totals.read().select(
            "asin",
            "review_count",
            mean_rating("review_count"),
            rounded_mean("vote_sum", "review_count").alias("average_helpful_votes"),
        )
