"""Tests for cleaning rules, derived review columns and the stored clean table."""

import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starsift.errors import MissingColumnsError, StarsiftError
from starsift.operators import audits, cleaning, columns, derive
from starsift.plans.cleaning import backfill_year, clean_and_store
from starsift.plans.layout import OutputLayout
from starsift.queries.cleaning import stored_layout_audit
from starsift.sinks.tables import write_reviews
from starsift.sources.tables import from_rows, read_raw_reviews
from tests.builders import clean_reviews_df, millis, raw_reviews_df, read_json, review
from tests.compare import assert_rows, assert_same_rows, rows


def test_cleaning_report_accounts_for_every_row(spark, tmp_path):
    layout = OutputLayout(tmp_path)
    reviews = raw_reviews_df(
        spark,
        *[review()] * 3,
        review(helpful_vote=None),
        review(rating=None, text=None),
        review(rating=float("nan")),
        review(text="  ", helpful_vote=None),
    )
    report = clean_and_store(reviews, layout)

    removed = {rule: counts["rows_removed"] for rule, counts in report.rules.items()}
    assert removed == {"duplicates": 2, "rating": 2, "helpful_vote": 0, "text": 1}
    assert (report.input_rows, report.filled_votes, report.rows_written) == (7, 2, 2)
    null_counts = {name: count for name, count in report.input_nulls.items() if count}
    assert null_counts == {"rating": 1, "text": 1, "helpful_vote": 2}
    assert (
        read_json(layout.report("cleaning"))["files_written"]
        == report.files_written
        > 0
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="rating, timestamp"):
        clean_and_store(
            raw_reviews_df(spark, review()).drop("rating", "timestamp"),
            OutputLayout(tmp_path),
        )


def test_fingerprint_cleaning_matches_full_row_cleaning(spark, awkward_data):
    reviews = read_raw_reviews(spark, awkward_data)
    expected_df = cleaning.clean_reviews(reviews)
    assert_same_rows(cleaning.build_clean_view(reviews), expected_df)
    subset = ["asin", "helpful_vote", "review_year"]
    assert_same_rows(
        cleaning.select_clean_columns(reviews, *subset), expected_df.select(*subset)
    )


@pytest.mark.parametrize(
    ("column_type", "value"),
    [
        ("bigint", 1_609_459_199_999),
        ("double", 1_609_459_199_999.0),
        ("decimal(20,0)", Decimal(1_609_459_199_999)),
        ("string", "2020-12-31 23:59:59"),
        ("timestamp", datetime.datetime(2020, 12, 31, 23, 59, 59, 5000, datetime.UTC)),
        ("timestamp_ntz", datetime.datetime(2020, 12, 31, 23, 59, 59, 5000)),
    ],
)
def test_review_time_is_utc_regardless_of_input_type(spark, column_type, value):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    derived_df = derive.derive_review_time(
        from_rows(tokyo_session, [(value,)], f"timestamp {column_type}")
    )
    expected_time = datetime.datetime(2020, 12, 31, 23, 59, 59)
    assert rows(derived_df, *derive.TIME_COLUMNS) == [(expected_time, 2020, 12)]


def test_only_missing_columns_are_derived(spark):
    schema = "text string, timestamp bigint, year string"
    derived_df = derive.derive_missing_columns(
        from_rows(spark, [(None, 0, "1999")], schema)
    )
    assert rows(derived_df, "review_length", "review_year", "review_month") == [
        (0, 1999, 1)
    ]


def test_invalid_ratings_get_custom_sentiment_label(spark):
    ratings = from_rows(spark, [(None,), (float("nan"),), (4.0,)], "rating double")
    labelled = derive.with_sentiment(ratings, unknown="Unknown")
    assert rows(labelled, "sentiment") == [("Positive",), ("Unknown",), ("Unknown",)]


def test_column_aliases_resolve_to_first_case_insensitive_match(spark):
    df = spark.range(1).select("id", "id", "id").toDF("product", " ASIN ", "Count")
    aliases = {
        "id": ("asin", "product"),
        "reviews": ("review_count", "count"),
        "x": ("absent",),
    }
    assert columns.resolve_column_aliases(df, aliases) == {
        "id": " ASIN ",
        "reviews": "Count",
    }
    selected = columns.select_available(df, ["Count", "x", "product"])
    assert selected.columns == ["Count", "product"]


def test_column_profile_does_not_count_nan_or_empty_as_null(spark):
    values = [(float("nan"), "", []), (None, " ", [None]), (None, None, None)]
    df = from_rows(spark, values, "rating double, text string, tags array<string>")
    assert_rows(
        audits.profile_columns(df),
        [
            ("rating", 1, "double", 3, 2),
            ("text", 2, "string", 3, 1),
            ("tags", 3, "array<string>", 3, 1),
        ],
    )


def test_partition_profile_counts_rows_per_partition(spark):
    profile = audits.profile_partitions(spark.range(0, 10, numPartitions=2))
    assert rows(profile) == [(0, 5), (1, 5)]


def test_layout_audit_covers_every_stored_review(spark, small_data, small_clean):
    audit = stored_layout_audit(spark, small_data)
    assert_same_rows(
        audit.select("review_year", "row_count"),
        small_clean.groupBy("review_year").count(),
    )
    for _, row_count, file_count, largest_file_rows, total_bytes in rows(audit):
        assert 0 < largest_file_rows <= row_count <= largest_file_rows * file_count
        assert total_bytes > 0


def test_backfill_is_idempotent_and_overwrites_only_target_partition(spark, tmp_path):
    old = review(timestamp=millis("2023-12-31"))
    new = review(timestamp=millis("2024-01-01"))
    write_reviews(clean_reviews_df(spark, old, new), str(tmp_path), by_year=True)

    def get_2023_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("review_year=2023/*")
        }

    mtimes_before = get_2023_file_mtimes()
    late_df = raw_reviews_df(
        spark, new, new | {"helpful_vote": 3}, old | {"helpful_vote": 9}
    )
    for _ in range(2):
        result_df = backfill_year(
            str(tmp_path), 2024, raw_reviews_df(spark, old, new), late_df
        )
        assert rows(result_df, "review_year", "helpful_vote") == [
            (2023, 0),
            (2024, 0),
            (2024, 3),
        ]
    assert mtimes_before and get_2023_file_mtimes() == mtimes_before


def test_backfill_rejects_table_not_partitioned_by_year(spark, tmp_path):
    write_reviews(clean_reviews_df(spark, review()), str(tmp_path))
    with pytest.raises(StarsiftError, match="not stored by year"):
        backfill_year(str(tmp_path), 2020, raw_reviews_df(spark, review()))
