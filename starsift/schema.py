"""Declared schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


IMAGES_TYPE = ArrayType(StructType(_fields(url=StringType(), kind=StringType())))

REVIEW_SCHEMA = StructType(
    _fields(
        asin=StringType(),
        parent_asin=StringType(),
        user_id=StringType(),
        rating=DoubleType(),
        title=StringType(),
        text=StringType(),
        images=IMAGES_TYPE,
        timestamp=LongType(),
        helpful_vote=LongType(),
        verified_purchase=BooleanType(),
    )
)

CLEAN_REVIEW_SCHEMA = StructType(
    REVIEW_SCHEMA.fields
    + _fields(
        review_length=IntegerType(),
        review_date=TimestampType(),
        review_year=IntegerType(),
        review_month=IntegerType(),
    )
)

FEED_SCHEMA = StructType(
    _fields(delivery_id=LongType(), batch_no=IntegerType(), arrived_at=TimestampType())
    + REVIEW_SCHEMA.fields
)

CATALOG_SCHEMA = StructType(
    _fields(
        asin=StringType(),
        title=StringType(),
        brand=StringType(),
        category=StringType(),
        price=DoubleType(),
    )
)

REVIEW_COLUMNS = tuple(REVIEW_SCHEMA.names)

# Natural key of a review across its versions. Null user IDs compare as equal.
REVIEW_KEY = ("asin", "user_id", "timestamp")

# The same key, reordered for joins and windows. Spark sorts fastest when the leading column
# has high cardinality.
REVIEW_SORT_KEY = ("timestamp", "user_id", "asin")

# The order in which feed deliveries are applied.
FEED_ORDER = ("batch_no", "arrived_at", "delivery_id")

# Product ID column by level: a sellable variant, or the family grouping its colours and sizes.
PRODUCT_COLUMNS = {"variant": "asin", "family": "parent_asin"}
