"""Test that physical plans use single scans, predicate pushdown and column pruning."""

import re

import pytest

from starsift.operators import summaries
from starsift.queries.directory import discover_queries
from starsift.sinks.tables import write_reviews
from tests.compare import executed_plan, rows


def final_plan(spark, query_name: str, data_dir: str) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    result_df = discover_queries()[query_name](session, data_dir)
    rows(result_df)
    return executed_plan(result_df).rpartition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "review_trends",
        "top_product_families_sql",
        "product_scorecard",
        "category_brand_summary",
        "length_helpfulness_by_category",
        "reviewer_profiles",
    ],
)
def test_scans_reviews_once_without_shuffling_text(spark, small_data, name):
    plan = final_plan(spark, name, small_data)
    assert len(re.findall(r"FileScan parquet .*raw_reviews", plan)) == 1
    assert not re.search(r"(Exchange|Aggregate).*\btext#", plan)


def test_rating_filter_is_pushed_down(spark, small_data):
    plan = final_plan(spark, "high_rated_reviews", small_data)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,4.0\)", plan)


def test_vote_filter_is_pushed_down_and_excludes_nulls(spark, medium_data):
    plan = final_plan(spark, "most_helpful_reviews", medium_data)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(helpful_vote,\d+\)", plan)
    assert "IsNull(helpful_vote)" not in plan


def test_duplicate_key_query_does_not_rescan_raw_reviews(spark, small_data):
    assert "raw_reviews" not in final_plan(spark, "repeated_review_keys", small_data)


def test_top_n_avoids_global_sort(spark, small_data):
    plan = final_plan(spark, "top_products_variant", small_data)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_single_year_summary_prunes_partitions_and_columns(small_clean, tmp_path):
    partitioned_df = write_reviews(small_clean, str(tmp_path), by_year=True)
    plan = executed_plan(
        summaries.rating_distribution(partitioned_df.filter("review_year = 2020"))
    )
    assert re.search(r"PartitionFilters: .*review_year.* = 2020", plan)
    assert "ReadSchema: struct<rating:double>" in plan
