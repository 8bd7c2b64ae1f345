"""Test that approximate results stay within their documented error bounds."""

import pytest

from starsift.operators.sketches import estimate_popular_products
from starsift.queries import sketches
from starsift.queries.common import ENRICHED_CTE
from tests.compare import read_clean_reviews_pandas, rows, run_duckdb

EXACT_AUTHOR_COUNTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT ['category_year', 'category', 'all'][1 + bit_count(grouping(category, review_year))],
       category, review_year, count(*), count(DISTINCT user_id)
FROM enriched WHERE user_id IS NOT NULL GROUP BY ROLLUP (category, review_year)
"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_reviewers_are_within_five_percent(spark, data):
    estimates = {
        row[:-1]: row[-1]
        for row in rows(sketches.approx_distinct_reviewers(spark, data))
    }
    exact_counts = {
        row[:-1]: row[-1] for row in run_duckdb(EXACT_AUTHOR_COUNTS_SQL, data)[1]
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data):
    reviews_pdf = read_clean_reviews_pandas(data)
    quantiles = rows(sketches.approx_length_vote_quantiles(spark, data))
    assert len(quantiles) == 3 * 2 * 5
    for sentiment, measure, percentile, count, estimate in quantiles:
        values = reviews_pdf[reviews_pdf.sentiment == sentiment][measure]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_popular_products_include_heavy_hitters_and_exclude_infrequent_items(
    spark, data
):
    reviews_pdf = read_clean_reviews_pandas(data)
    yearly_totals = reviews_pdf.review_year.value_counts()
    heavy_hitters = {
        row[:2]: row[2:] for row in rows(sketches.approx_popular_products(spark, data))
    }
    for (year, asin), count in reviews_pdf.value_counts(
        ["review_year", "asin"]
    ).items():
        if (year, asin) in heavy_hitters:
            assert count >= 0.004 * yearly_totals[year]
            expected_count = pytest.approx(count, abs=yearly_totals[year] / 1000)
            assert heavy_hitters[year, asin] == (yearly_totals[year], expected_count)
        else:
            assert count < 0.005 * yearly_totals[year]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    asin_expr = """CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out'
              ELSE string(id) END AS asin"""
    reviews_df = spark.range(200_000).selectExpr(asin_expr, "2020 AS review_year")
    expected_count = pytest.approx(1000, abs=200)
    assert rows(estimate_popular_products(reviews_df)) == [
        (2020, "just in", 200_000, expected_count)
    ]
