"""Tests for compaction and erasure on a year-partitioned table, including interrupted runs."""

from pathlib import Path

import pyarrow.parquet
import pytest
from starsift.plans.erasure import ErasureReport, erase_authors, product_table
from starsift.plans.layout import OutputLayout
from starsift.sinks.tables import write_reviews
from starsift.sources.tables import from_rows
from tests.builders import clean_reviews_df, millis, review
from tests.compare import rows


@pytest.fixture
def layout(spark, tmp_path) -> OutputLayout:
    reviews = [
        review(
            asin=asin, user_id=user_id, rating=rating, timestamp=millis(f"{year}-06-01")
        )
        for asin, user_id, rating, year in [
            ("A", "leaving", 1.0, 2019),
            ("A", "leaving", 2.0, 2020),
            ("B", "leaving", 3.0, 2020),
            ("A", None, 4.0, 2020),
            ("A", "Leaving", 5.0, 2021),
        ]
    ]
    output_layout = OutputLayout(tmp_path)
    write_reviews(
        clean_reviews_df(spark, *reviews), output_layout.clean_reviews, by_year=True
    )
    return output_layout


def data_files(layout: OutputLayout, year: int | str = "*") -> set[Path]:
    return set(Path(layout.clean_reviews).glob(f"review_year={year}/*.parquet"))


def test_erase_authors_reports_matched_and_erased_counts(spark, layout):
    requests_df = from_rows(spark, [("leaving",), ("nobody",)], "user_id string")
    report, erased_counts_df = erase_authors(requests_df, layout)
    assert (report, rows(erased_counts_df)) == (
        ErasureReport(2, 1, 3),
        [("A", 2), ("B", 1)],
    )
