"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.errors import MissingInputError
from starsift.operators.cleaning import (
    select_clean_columns,
    fill_and_derive_columns,
    keep_valid_reviews,
)
from starsift.schema import CLEAN_REVIEW_SCHEMA, FEED_SCHEMA
from starsift.storage import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory, raising ``MissingInputError`` if it does not exist."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(filesystem.literal(path))


def read_review_table(spark: SparkSession, path: str) -> DataFrame:
    """Read stored clean reviews, using the declared schema if an empty table has no data files."""
    try:
        return read_parquet(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_parquet(spark, path, CLEAN_REVIEW_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table."""
    return read_parquet(spark, table_path(data_dir, name))


def read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, uncleaned reviews."""
    return read_table(spark, data_dir, "raw_reviews")


def read_clean(
    spark: SparkSession, data_dir: str, *columns: str, **computed: Column
) -> DataFrame:
    """Read the raw reviews, clean them on the fly and select the given columns."""
    return select_clean_columns(read_raw_reviews(spark, data_dir), *columns, **computed)


def read_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw reviews without removing exact duplicates.

    This saves a shuffle for analyses that only need to know who reviewed what, and when.
    """
    return fill_and_derive_columns(
        keep_valid_reviews(read_raw_reviews(spark, data_dir))
    )


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product catalog, including duplicate and conflicting records."""
    return read_table(spark, data_dir, "product_metadata")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed deliveries of new and updated reviews."""
    return read_parquet(spark, table_path(data_dir, "review_feed"), FEED_SCHEMA)


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)
