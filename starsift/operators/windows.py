"""Top-N rows and exact ranks, without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from starsift.operators.joins import lookup_join

Ordering = Sequence[Column | str]


def top_rows(df: DataFrame, order: Ordering, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``, assigned after the limit."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``limit`` rows
    from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def with_cumulative_counts(
    histogram: DataFrame,
    keys: Sequence[str],
    value: Column,
    count_col: str,
    block: Column | None = None,
) -> DataFrame:
    """Add ``count_below`` and ``count_total`` to a histogram with one row per keys and value.

    Values are grouped into blocks by ``floor(block)``; ``block`` must be non-decreasing in
    ``value``. By default a block covers 2,048 consecutive integers. Each window partition holds at
    most one block, or one row per block.
    """
    bins = histogram.withColumn(
        "_block", floor(value / 2048 if block is None else block)
    )
    running_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        bins.groupBy(*keys, "_block")
        .agg(F.sum(count_col).alias("_size"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(running_window) - col("_size")).alias("count_below"),
            F.sum("_size").over(group_window).alias("count_total"),
        )
    )
    block_running_count = F.sum(count_col).over(
        Window.partitionBy(*keys, "_block").orderBy(value)
    )
    return (
        lookup_join(bins, block_offsets, [*keys, "_block"])
        .withColumn(
            "count_below", col("count_below") + block_running_count - col(count_col)
        )
        .drop("_block")
    )
