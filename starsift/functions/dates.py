"""UTC date and timestamp helpers for reviews.

Date parts are derived with epoch arithmetic, so they are independent of the session time zone.
"""

import calendar

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    pmod,
    substring,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_DAY = SECONDS_PER_DAY * 1000

# Spark stores timestamps as 64-bit epoch microseconds.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_EPOCH_PATTERN = r"\A-?\d+\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z"


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch millis to a timestamp, truncated toward zero to seconds; null on overflow."""
    seconds = call_function("div", millis, lit(1000))
    return when(
        millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        timestamp_seconds(seconds),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse epoch milliseconds, a date or a datetime as UTC; return null for anything else."""
    value = trim(text)
    utc_text = when(value.rlike(_DATE_PATTERN), concat(value, lit("T00:00:00Z"))).when(
        value.rlike(_DATETIME_PATTERN), concat(substring(value, 1, 19), lit("Z"))
    )
    return when(
        value.rlike(_EPOCH_PATTERN), millis_to_timestamp(value.try_cast("bigint"))
    ).otherwise(utc_text.try_cast("timestamp"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_month_index(year: Column, month: Column) -> Column:
    """Return months since January of year 0, so month differences can be found by subtraction."""
    return year * 12 + month - 1


def month_index_to_date(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`to_month_index`."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )


def year_start_millis(year: int) -> int:
    """Return the lowest epoch milliseconds that :func:`millis_to_timestamp` maps to ``year``.

    Filtering the raw timestamp on this bound lets Parquet skip row groups from other years.
    """
    start = calendar.timegm((year, 1, 1, 0, 0, 0)) * 1000
    return start if start > 0 else start - 999
