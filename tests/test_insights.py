"""Test product, category and reviewer insights on small edge cases with hand-computed results."""

from datetime import date

import pytest

from starsift.queries.directory import discover_queries
from starsift.sinks.tables import write_table
from tests.builders import catalog_df, millis, product, review, write_raw_reviews
from tests.compare import assert_rows


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner that gives each review a unique title to prevent deduplication."""

    def run_query(
        query_name: str, reviews: list[dict], products: list[dict] | None = None
    ):
        unique_reviews = [row | {"title": str(i)} for i, row in enumerate(reviews)]
        if products:
            write_table(
                catalog_df(spark, *products), str(tmp_path / "product_metadata.parquet")
            )
        return discover_queries()[query_name](
            spark, write_raw_reviews(tmp_path, unique_reviews)
        )

    return run_query


def review_on(iso_date: str, **overrides) -> dict:
    return review(timestamp=millis(iso_date), **overrides)


def reviews_with_ratings(*ratings: float, **overrides) -> list[dict]:
    return [review(rating=float(rating), **overrides) for rating in ratings]


def test_scorecard_counts_half_stars_as_negative_and_interpolates_median_length(answer):
    reviews = [
        review_on(
            "2020-01-01", text="x", rating=4.0, images=[{"url": None, "kind": None}]
        ),
        review_on("2020-01-02", text="é😀", rating=3.5, images=None, user_id=None),
        review_on("2020-01-03", text="xxxxx", rating=3.0, verified_purchase=None),
        review_on(
            "2020-12-31T23:59:59", text="x" * 9, asin="B", parent_asin="A", user_id="v"
        ),
    ]
    expected = ("A", 4, 2, 2, 2, 1, 1, 3, 1, 3.5, date(2020, 1, 1), date(2020, 12, 31))
    assert_rows(answer("product_scorecard", reviews), [expected])


def test_verified_gap_statistic_requires_two_reviews_per_group_and_nonzero_variance(
    answer,
):
    reviews = [
        *reviews_with_ratings(5, 3),
        *reviews_with_ratings(1, 3, verified_purchase=None),
        *reviews_with_ratings(4, 4, asin="flat"),
        *reviews_with_ratings(5, 5, asin="flat", verified_purchase=False),
        *reviews_with_ratings(5, 4, asin="few"),
        *reviews_with_ratings(1, asin="few", verified_purchase=False),
    ]
    expected = [("A", 2, 2, 2.0, 2**0.5), ("flat", 2, 2, -1.0, None)]
    assert_rows(answer("verified_rating_gap", reviews), expected)


def test_variant_gap_weights_siblings_by_review_count_and_excludes_single_variants(
    answer,
):
    reviews = [
        *reviews_with_ratings(5),
        *reviews_with_ratings(1, 2, 3, asin="B", parent_asin="A"),
        *reviews_with_ratings(4, asin="C", parent_asin="A"),
        *reviews_with_ratings(1, asin="C", parent_asin="other"),
    ]
    expected = [
        ("A", "A", 1, 5.0, 4, 2.5, 2.5),
        ("A", "B", 3, 2.0, 2, 4.5, -2.5),
        ("A", "C", 1, 4.0, 4, 2.75, 1.25),
    ]
    assert_rows(answer("variant_rating_gap", reviews), expected)


def test_tied_families_share_a_rank_and_leave_a_gap(answer):
    reviews = [
        *reviews_with_ratings(5),
        *reviews_with_ratings(5, asin="B"),
        *reviews_with_ratings(1, 1, asin="C"),
    ]
    expected = [("A", 1, 3.181818, 1), ("B", 1, 3.181818, 1), ("C", 2, 2.666667, 3)]
    assert_rows(answer("confident_product_ranking", reviews), expected)


def test_percentiles_of_three_products_round_up(answer):
    reviews = [review(asin=asin) for asin in "AAAAABBC"]
    expected = [(34, 1, 5, 0.625), (67, 1, 2, 0.875), (100, 1, 1, 1.0)]
    assert_rows(answer("review_concentration", reviews), expected)


def test_burst_threshold_includes_exactly_five_times_the_28_day_mean(answer):
    reviews = [
        *[review_on("2020-03-01", asin=asin) for asin in "A" * 56 + "B" * 57],
        *[review_on("2020-02-29")] * 9,
        *[
            review_on("2020-03-29", asin=asin, verified_purchase=None)
            for asin in "AB" * 10
        ],
    ]
    expected = [
        ("A", date(2020, 3, 1), 56, 9, 5.0, 0),
        ("B", date(2020, 3, 1), 57, 0, 5.0, 0),
        ("A", date(2020, 3, 29), 10, 56, 5.0, 10),
    ]
    assert_rows(answer("review_bursts", reviews), expected)


def test_trailing_year_window_starts_eleven_calendar_months_back(answer):
    reviews = [
        review_on("2020-01-31", rating=1.0),
        *[review_on("2020-12-01", rating=2.0)] * 2,
        review_on("2021-01-01"),
    ]
    expected = [
        ("A", date(2020, 1, 1), 1, 1.0, 1, 1.0, 1, 1.0),
        ("A", date(2020, 12, 1), 2, 2.0, 3, 1.67, 3, 1.67),
        ("A", date(2021, 1, 1), 1, 5.0, 3, 3.0, 4, 2.5),
    ]
    assert_rows(answer("product_rating_history", reviews), expected)


def test_price_quartiles_group_ties_and_exclude_invalid_prices(answer):
    prices = {
        "A": 1.0,
        "B": 2.0,
        "C": 2.0,
        "D": 9.0,
        "E": 0.0,
        "F": float("inf"),
        None: 5.0,
    }
    products = [product(asin, price=price) for asin, price in prices.items()]
    reviews = [
        *reviews_with_ratings(4, asin="B"),
        *reviews_with_ratings(1, asin="C"),
        *reviews_with_ratings(5, asin="E"),
    ]
    expected = [
        ("Home", 1, 1, 1.0, 1.0, 0, None),
        ("Home", 2, 2, 2.0, 2.0, 2, 2.5),
        ("Home", 4, 1, 9.0, 9.0, 0, None),
    ]
    assert_rows(answer("price_quartile_ratings", reviews, products), expected)


def test_brand_summary_normalizes_brands_and_counts_distinct_reviewers_per_level(
    answer,
):
    products = [product("A"), product("B", brand=" ACME "), product("C", brand=" ")]
    reviews = [
        *reviews_with_ratings(5),
        *reviews_with_ratings(4, asin="B"),
        *reviews_with_ratings(3, asin="C", helpful_vote=1),
    ]
    reviews += reviews_with_ratings(1, asin="unlisted", user_id=None, helpful_vote=None)
    expected = [
        ("brand", "Home", "acme", 2, 2, 1, 4.5, 0.0),
        ("brand", "Home", None, 1, 1, 1, 3.0, 1.0),
        ("brand", None, None, 1, 1, 0, 1.0, 0.0),
        ("category", "Home", None, 3, 3, 1, 4.0, 0.33),
        ("category", None, None, 1, 1, 0, 1.0, 0.0),
        ("all", None, None, 4, 4, 1, 3.25, 0.25),
    ]
    assert_rows(answer("category_brand_summary", reviews, products), expected)


def test_growth_fills_empty_months_and_never_divides_by_zero(answer):
    reviews = [
        *[review_on("2020-01-15")] * 2,
        *[review_on("2021-01-15")] * 3,
        review_on("2021-02-15"),
    ]
    expected = [
        ("Home", date(2020, 1, 1), 2, None, None),
        *[("Home", date(2020, month, 1), 0, None, None) for month in range(2, 13)],
        ("Home", date(2021, 1, 1), 3, 2, 0.5),
        ("Home", date(2021, 2, 1), 1, 0, None),
    ]
    assert_rows(answer("category_monthly_growth", reviews, [product("A")]), expected)


def test_favorite_category_ignores_nulls_and_breaks_ties_alphabetically(answer):
    products = [product("A"), product("B", category="Garden")]
    reviews = [
        review_on("2019-01-01", rating=1.0, helpful_vote=-2),
        review(asin="B", helpful_vote=7),
    ]
    reviews += [
        review(asin="C", user_id=user_id, verified_purchase=None) for user_id in "uuv"
    ]
    default_date = date(2020, 5, 4)
    expected = [
        ("u", 4, 3, 2, 5, 4.0, date(2019, 1, 1), default_date, "Garden"),
        ("v", 1, 1, 0, 0, 5.0, default_date, default_date, None),
    ]
    assert_rows(
        answer("reviewer_profiles", [*reviews, review(user_id=None)], products),
        expected,
    )


def test_cohort_is_utc_year_of_first_review(answer):
    reviews = [
        review_on("2019-12-31T23:59:59", user_id=user_id)
        for user_id in ("u", "v", None)
    ]
    reviews += [review_on("2020-01-01", user_id=user_id) for user_id in "uuw"]
    expected = [
        (2019, 2019, 2, 2, 2, 1.0),
        (2019, 2020, 1, 2, 2, 0.5),
        (2020, 2020, 1, 1, 1, 1.0),
    ]
    assert_rows(answer("reviewer_cohort_retention", reviews), expected)


def test_sentiment_terms_require_five_non_neutral_reviews(answer):
    reviews = [
        *reviews_with_ratings(1, 2, 3.5, 4, text="ÉCRAN<br />écran2 rare"),
        *reviews_with_ratings(5, text="écran"),
        *reviews_with_ratings(3, text="écran rare"),
        *reviews_with_ratings(5, 5, text="other"),
    ]
    assert_rows(
        answer("sentiment_terms", reviews), [("écran", 2, 3, (4 / 5) / (3 / 6))]
    )


def test_families_merge_on_shared_asin_or_parent_asin(answer):
    edges = [("x", "P"), ("x", "Q"), ("y", "Q"), ("z", "y"), ("alone", "alone")]
    reviews = [review(asin=asin, parent_asin=family) for asin, family in edges]
    expected = [*[(asin, "P", 3, 3, 4) for asin in "xyz"], ("alone", "alone", 1, 1, 1)]
    assert_rows(answer("merge_product_families", reviews), expected)
