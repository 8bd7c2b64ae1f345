"""Tests for summary aggregations and the summary sample export."""

import pytest

from starsift.errors import MissingColumnsError
from starsift.operators import summaries
from starsift.queries.files import export_summary_sample
from tests.builders import product
from tests.compare import assert_same_rows, rows


@pytest.mark.parametrize(
    "summary",
    [
        summaries.overall_statistics,
        summaries.customer_type_summary,
        summaries.sentiment_summary,
    ],
)
def test_pre_aggregated_input_produces_same_summary(small_clean, summary):
    pre_aggregated_df = summaries.pre_aggregate(
        small_clean, ["rating", "verified_purchase", "review_year"]
    )
    assert_same_rows(summary(pre_aggregated_df), summary(small_clean))


def test_missing_column_is_skipped_if_optional_and_raises_if_required(small_clean):
    without_votes_df = small_clean.drop("helpful_vote")
    performance_df = summaries.product_performance(without_votes_df, "family")
    assert performance_df.columns == ["parent_asin", "review_count", "average_rating"]
    with pytest.raises(MissingColumnsError, match="helpful_vote"):
        summaries.helpfulness_by_length(without_votes_df)


def test_small_dataset_is_fully_exported_to_single_file(spark, small_data, small_clean):
    exported_df = export_summary_sample(spark, small_data)
    source_columns = exported_df.drop("sentiment").columns
    assert_same_rows(
        exported_df.select(*source_columns), small_clean.select(*source_columns)
    )
    assert len(exported_df.inputFiles()) == 1
