"""Skew-resistant running totals, lag and lead.

A regular window sends all rows of a key to one task. Here, hot keys are first range-partitioned
into ordered slices. The window runs within each slice, and only a total or a boundary row carries
over to the next slice. Without hot keys, the plan is that of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from starsift.operators.joins import ROWS_PER_TASK, find_hot_keys, lookup_join
from starsift.operators.windows import first_per_group
from starsift.storage.scratch import materialize

# Slice ID: 0 for non-hot keys; the slices of hot keys are numbered from 1.
SLICE_COLUMN = "_slice"

# A key is also hot if it has more than one core's share of the rows, and at least this many.
_MIN_HOT_KEY_ROWS = 50_000

# Hot keys are detected from a sample of about this many rows per task.
_SAMPLES_PER_TASK = 200

# Slices are hash-partitioned across tasks, which is uneven when there are only a few. The upper
# limit bounds the size of the broadcast between slices, which has one row per slice.
_FEWEST_SLICES, _MOST_SLICES = 32, 100_000


def _filter_hot_key_rows(sliced: DataFrame) -> DataFrame:
    return sliced.filter(col(SLICE_COLUMN) > 0)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and ordered by the non-null columns in ``order``.

    Call :meth:`slice` first. Its result can pass through any chain of filters and the other
    methods, which then share one shuffle. Results are the same for any ``rows_per_task``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    rows_per_task: int = ROWS_PER_TASK

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``. Slices are evenly sized, so tied rows can span several.

        Boundaries come from a sample, so rows are materialized to keep them stable for later steps.
        """
        df = materialize(df)
        hot_keys = self._hot_keys(df)
        unsliced = df.withColumn(SLICE_COLUMN, lit(0))
        if hot_keys.isEmpty():
            return unsliced

        # Half-size slices leave room for the non-hot keys that share a task with them.
        num_slices = min(
            max(2 * hot_keys.agg(F.sum("_tasks")).first()[0], _FEWEST_SLICES),
            _MOST_SLICES,
        )
        sliced = materialize(
            lookup_join(df, hot_keys, self.keys, "left_semi")
            .withColumn("_tie_break", monotonically_increasing_id())
            .repartitionByRange(num_slices, *self.keys, *self.order, "_tie_break")
            .drop("_tie_break")
            .withColumn(SLICE_COLUMN, spark_partition_id() + 1)
        )
        return lookup_join(unsliced, hot_keys, self.keys, "left_anti").unionByName(
            sliced
        )

    def lag(self, sliced: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the previous row's ``input_col`` as ``output_col``; null for a key's first row.

        ``input_col`` must not contain nulls.
        """
        return self._neighbour(sliced, input_col, output_col, asc, desc)

    def lead(self, sliced: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``input_col`` as ``output_col``; null for a key's last row.

        ``input_col`` must not contain nulls.
        """
        return self._neighbour(sliced, input_col, output_col, desc, asc)

    def totals_before(
        self, sliced: DataFrame, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Add the running total of each named measure over the key's strictly earlier rows."""
        with_measures = sliced.withColumns(dict(measures))
        offsets = self._carried_totals(
            _filter_hot_key_rows(with_measures), list(measures)
        )
        running_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *self.order
        )
        tie_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)

        def build_running_total(name: str) -> Column:
            tied_sum = when(self._is_at_border(), col(f"_tied_{name}")).otherwise(0)
            prior_slices_sum = coalesce(f"_carried_{name}", lit(0)) - tied_sum
            current_slice_sum = F.sum(name).over(running_window) - F.sum(name).over(
                tie_window
            )
            return (prior_slices_sum + current_slice_sum).alias(name)

        joined = lookup_join(
            with_measures, broadcast(offsets), [*self.keys, SLICE_COLUMN]
        )
        return joined.select(*sliced.columns, *map(build_running_total, measures))

    def _hot_keys(self, materialized: DataFrame) -> DataFrame:
        rows_per_core = (
            materialized.count()
            / materialized.sparkSession.sparkContext.defaultParallelism
        )
        threshold = min(self.rows_per_task, max(rows_per_core, _MIN_HOT_KEY_ROWS))
        fraction = min(1.0, _SAMPLES_PER_TASK / threshold)
        sample = materialized.select(*self.keys).sample(fraction, seed=0)
        return find_hot_keys(sample, self.keys, threshold * fraction)

    def _neighbour(
        self,
        sliced: DataFrame,
        input_col: str,
        output_col: str,
        forward: Callable,
        backward: Callable,
    ) -> DataFrame:
        """Compute a lag in ``forward`` order, carrying each slice's last row over to the next."""
        reverse_order = [backward(column) for column in (*self.keys, *self.order)]
        boundary_rows = first_per_group(
            _filter_hot_key_rows(sliced), [SLICE_COLUMN], reverse_order
        ).select(
            *self.keys,
            col(input_col).alias(output_col),
            F.lead(SLICE_COLUMN)
            .over(Window.orderBy(forward(SLICE_COLUMN)))
            .alias(SLICE_COLUMN),
        )
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(forward, self.order)
        )
        joined = lookup_join(
            sliced, broadcast(boundary_rows), [*self.keys, SLICE_COLUMN]
        )
        return joined.withColumn(
            output_col, coalesce(F.lag(input_col).over(window), output_col)
        )

    def _is_at_border(self) -> Column:
        return struct(*self.order) == col("_border")

    def _carried_totals(
        self, hot_rows: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        """Compute each key's totals from earlier slices; at most one key crosses each boundary.

        ``_carried_*`` sums all its earlier rows, ``_tied_*`` only those that tie with ``_border``.
        """
        slice_keys = [*self.keys, SLICE_COLUMN]
        key_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        tie_window = Window.partitionBy(*self.keys, "_border").orderBy(SLICE_COLUMN)
        boundaries = (
            hot_rows.groupBy(*slice_keys)
            .agg(F.max(struct(*self.order)).alias("_border"))
            .withColumn("_next", F.lead(SLICE_COLUMN).over(key_window))
            .filter(col("_next").isNotNull())
        )
        boundary_values = {
            name: when(self._is_at_border(), col(name)) for name in measures
        }
        return (
            lookup_join(hot_rows, broadcast(boundaries), slice_keys, "inner")
            .groupBy(*slice_keys, "_border", "_next")
            .agg(
                *[F.sum(name).alias(name) for name in measures],
                *[
                    F.sum(value).alias(f"_at_{name}")
                    for name, value in boundary_values.items()
                ],
            )
            .select(
                *self.keys,
                "_border",
                "_next",
                *[
                    F.sum(name).over(key_window).alias(f"_carried_{name}")
                    for name in measures
                ],
                *[
                    F.sum(f"_at_{name}").over(tie_window).alias(f"_tied_{name}")
                    for name in measures
                ],
            )
            .withColumnRenamed("_next", SLICE_COLUMN)
        )
