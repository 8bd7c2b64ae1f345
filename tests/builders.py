"""Test data builders for reviews, deliveries and products. All values are synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.operators.cleaning import clean_reviews
from starsift.schema import CATALOG_SCHEMA, FEED_SCHEMA, REVIEW_SCHEMA
from starsift.sources.tables import from_rows

MINUTE = 60_000
DAY = 24 * 60 * MINUTE


def millis(iso_timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    parsed = datetime.datetime.fromisoformat(iso_timestamp).replace(tzinfo=datetime.UTC)
    return int(parsed.timestamp() * 1000)


FEED_START = millis("2025-01-01")


def review(**overrides) -> dict:
    """Build a valid review and apply ``overrides``. ``parent_asin`` defaults to ``asin``."""
    defaults = {
        "asin": "A",
        "parent_asin": overrides.get("asin", "A"),
        "user_id": "u",
        "rating": 5.0,
        "title": "Fine",
        "text": "Works well.",
        "images": [],
        "timestamp": millis("2020-05-04"),
        "helpful_vote": 0,
        "verified_purchase": True,
    }
    return defaults | overrides


def delivery(
    delivery_id: int, batch_no: int = 1, delay: int = MINUTE, **overrides
) -> dict:
    """Build a delivery that arrives ``delay`` milliseconds after its review timestamp."""
    payload = review(**{"timestamp": FEED_START} | overrides)
    epoch = datetime.datetime.fromtimestamp(0, datetime.UTC)
    arrived_at = epoch + datetime.timedelta(milliseconds=payload["timestamp"] + delay)
    return {
        "delivery_id": delivery_id,
        "batch_no": batch_no,
        "arrived_at": arrived_at,
    } | payload


def product(asin: str | None, **overrides) -> dict:
    """Build a product catalog record."""
    defaults = {
        "asin": asin,
        "title": "Kettle",
        "brand": "Acme",
        "category": "Home",
        "price": 10.0,
    }
    return defaults | overrides


def json_line(**overrides) -> str:
    """Build a review and serialize it as one line of JSON."""
    return json.dumps(review(**overrides))


def table(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``records`` with the given schema."""
    return from_rows(
        spark, [[record[name] for name in schema.names] for record in records], schema
    )


def raw_reviews_df(spark: SparkSession, *reviews: Mapping) -> DataFrame:
    """Create a DataFrame of raw reviews."""
    return table(spark, reviews, REVIEW_SCHEMA)


def clean_reviews_df(spark: SparkSession, *reviews: Mapping) -> DataFrame:
    """Create a DataFrame from the given reviews and clean it."""
    return clean_reviews(raw_reviews_df(spark, *reviews))


def feed_df(spark: SparkSession, *deliveries: Mapping) -> DataFrame:
    """Create a DataFrame of feed deliveries."""
    return table(spark, deliveries, FEED_SCHEMA)


def catalog_df(spark: SparkSession, *products: Mapping) -> DataFrame:
    """Create a DataFrame of product metadata."""
    return table(spark, products, CATALOG_SCHEMA)


def write_raw_reviews(folder: Path, reviews: list[dict]) -> str:
    """Write ``reviews`` to ``raw_reviews.parquet`` in ``folder`` and return the directory path."""
    arrow_table = pyarrow.Table.from_pylist(reviews, to_arrow_schema(REVIEW_SCHEMA))
    pyarrow.parquet.write_table(arrow_table, folder / "raw_reviews.parquet")
    return str(folder)


def write_lines(path: Path, *lines: str) -> None:
    """Write ``lines`` to a UTF-8 file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_json(path: str | Path) -> dict:
    """Load a job report from a JSON file."""
    return json.loads(Path(path).read_text())
