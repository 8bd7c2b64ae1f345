"""Parquet table writers. Every write overwrites existing data at the target path."""

from pyspark.sql import DataFrame, DataFrameWriter

from starsift.storage import filesystem

YEAR_COLUMN = "review_year"


def _writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**filesystem.MARK_SUCCESS)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(filesystem.literal(path))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` without repartitioning and return a DataFrame that reads the output."""
    _writer(rows).parquet(path)
    return _read_back(rows, path)


def write_partitioned_by_year(rows: DataFrame, path: str) -> DataFrame:
    """Write a table like :func:`write_table`, but partitioned by year."""
    _writer(rows).option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=YEAR_COLUMN
    )
    return _read_back(rows, path)


def write_reviews(reviews: DataFrame, path: str, by_year: bool = False) -> DataFrame:
    """Write clean reviews and return a DataFrame that reads the output.

    ``by_year`` partitions the output so each year can be read or rebuilt independently. This adds
    a rebalance shuffle, which splits a large year across tasks and coalesces a small one into a
    single file.
    """
    if not by_year:
        return write_table(reviews, path)
    return write_partitioned_by_year(reviews.hint("rebalance", YEAR_COLUMN), path)
