"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import datetime
import math
from pathlib import Path

import duckdb
import pandas
from pyspark.sql import DataFrame

from starsift.queries.common import CLEAN_CTE


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*values, strict=True))


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because their rounding may differ."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        float_keys = [
            (
                (math.inf if math.isnan(value) else value,)
                if isinstance(value, float)
                else ()
            )
            for value in row
        ]
        return exact_keys, float_keys

    return sorted(map(tuple, records), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` matches the expected rows, in any order and within float tolerance."""
    actual, expected = rows(df), sort_rows(expected)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that two DataFrames have identical rows in any order, including nested values."""
    left_rows, right_rows = (
        sorted(repr(list(row.values())) for row in df.toArrow().to_pylist())
        for df in (left_df, right_df)
    )
    assert left_rows == right_rows


def to_pandas(df: DataFrame) -> pandas.DataFrame:
    """Collect a small Spark DataFrame into pandas via Arrow."""
    return df.toArrow().to_pandas()


def run_duckdb(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def read_clean_reviews_pandas(data_dir: str) -> pandas.DataFrame:
    """Clean the reviews in ``data_dir`` with DuckDB and return them as a pandas DataFrame."""
    columns, records = run_duckdb(f"WITH {CLEAN_CTE} FROM clean", data_dir)
    return pandas.DataFrame(records, columns=columns)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as DuckDB's result for ``query``."""
    columns, expected = run_duckdb(query, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()
