"""Edge-case tests for the column expressions used by the business rules."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions import dates, numbers, text
from starsift.functions.fingerprints import row_fingerprint, set_fingerprint
from starsift.sources.tables import from_rows
from tests.compare import assert_rows, rows

NAN = float("nan")


def utc(iso_timestamp: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(iso_timestamp)


@pytest.mark.parametrize("year", [1969, 1970, 1971, 2024])
def test_year_start_millis_is_exact_year_boundary(spark, year):
    start_ms = dates.year_start_millis(year)
    day = dates.to_utc_date(dates.millis_to_timestamp(col("id")))
    assert rows(spark.range(start_ms - 1, start_ms + 1).select(F.year(day))) == [
        (year - 1,),
        (year,),
    ]


def test_correlation_is_null_when_undefined(spark):
    pairs = [
        *[("constant", float(x), 0.1) for x in range(7)],
        ("single", 1.0, 2.0),
        *[
            ("line", 1.0, 6.0),
            ("line", 2.0, 4.0),
            ("line", 3.0, 2.0),
            ("line", 9.0, None),
        ],
    ]
    df = from_rows(spark, pairs, "case string, x double, y double")
    result = df.groupBy("case").agg(numbers.correlation(col("x"), col("y")))
    assert_rows(result, [("constant", None), ("single", None), ("line", -1.0)])


def test_rounded_mean_rounds_half_away_from_zero(spark):
    totals = from_rows(
        spark, [(201, 200), (-201, 200), (0, 0)], "total bigint, count bigint"
    )
    assert_rows(
        totals.select(numbers.rounded_mean("total", "count")),
        [(1.01,), (-1.01,), (None,)],
    )


def test_row_fingerprints_distinguish_null_positions_and_empty_values(spark):
    values = [("a", None, None), (None, "a", None), ("a", "", None), ("", "a", None)]
    values += [
        ("a", None, items) for items in ([], [None], [None, "x"], ["x", None], ["x"])
    ]
    df = from_rows(
        spark, values * 2, "first string, second string, items array<string>"
    )
    fingerprints = rows(df.select(*row_fingerprint(df.schema).values()))
    assert len(set(fingerprints)) == len(values)


def test_set_fingerprints_ignore_order(spark):
    members = [(1, "a"), (1, "b"), (2, "b"), (2, "a"), (3, "a")]
    grouped = from_rows(spark, members, "id int, element string").groupBy("id")
    (_, first), (_, second), (_, third) = rows(grouped.agg(set_fingerprint("element")))
    assert first == second != third
