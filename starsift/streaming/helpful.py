"""Top-N ranking of the most helpful reviews, updated incrementally as vote counts change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from starsift.operators.joins import lookup_join
from starsift.operators.ranking import MOST_HELPFUL_COUNT
from starsift.operators.windows import top_rows
from starsift.plans.maintenance import ReviewMeasures
from starsift.schema import REVIEW_KEY
from starsift.storage.keyed_table import KeyedTable
from starsift.streaming.feed import FeedJob

_LIST_COLUMNS = (
    "position int, asin string, user_id string, timestamp bigint, rating double, "
    "helpful_vote bigint, delivery_id bigint"
)


class MostHelpfulList(FeedJob):
    """Publishes the top N reviews by helpful votes after each micro-batch.

    Vote counts can decrease, so any review may re-enter the top N. Current counts are therefore
    stored for all reviews, without the review text. That table is fully re-ranked only when a top
    review drops to or below the cutoff; otherwise changes are merged into the existing ranking.
    """

    def __init__(
        self, spark: SparkSession, folder: str, count: int = MOST_HELPFUL_COUNT
    ):
        super().__init__(spark, folder)
        self.count = count
        self.reviews = ReviewMeasures(spark, self.path("reviews"))
        self.published = KeyedTable(
            spark, self.path("list"), _LIST_COLUMNS, ["position"]
        )

    def store(self, df: DataFrame, trigger_id: int) -> None:
        self.reviews.merge(df)
        for changes in self.reviews.changes_unseen_by(self.published):
            order_by = [desc("helpful_vote"), *REVIEW_KEY]
            self.published.commit(
                top_rows(self._contenders(changes), order_by, self.count)
            )

    def _contenders(self, changes: DataFrame) -> DataFrame:
        """Return the top N merged with ``changes``, or all reviews if one may have dropped out."""
        top_arrow = self.published.read().drop("position").toArrow()
        top_df = self.spark.createDataFrame(top_arrow)
        if top_arrow.num_rows == self.count:
            votes = col("helpful_vote")
            cutoff = min(top_arrow["helpful_vote"].to_pylist())
            decreased = changes.filter(
                (votes < col("replaced.helpful_vote")) & (votes <= cutoff)
            )
            if not lookup_join(decreased, top_df, REVIEW_KEY, "left_semi").isEmpty():
                return self.reviews.read()
        unchanged = lookup_join(top_df, changes, REVIEW_KEY, "left_anti")
        return unchanged.unionByName(changes.select(*top_df.columns))

    def read(self) -> DataFrame:
        return self.published.read()
