"""Test exact models against closed-form solutions and learned models on held-out reviews."""

from collections import Counter, defaultdict

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from starsift.models import text_sentiment
from starsift.models.product_category import predict_categories
from starsift.models.recommendations import recommend_families
from starsift.models.volume_forecast import forecast_volume
from starsift.operators.terms import extract_review_topics
from starsift.queries import models
from starsift.sources.tables import read_valid
from tests.builders import catalog_df, clean_reviews_df, millis, product, review
from tests.compare import assert_rows, read_clean_reviews_pandas, to_pandas, rows


def test_helpfulness_regression_matches_least_squares(spark, awkward_data):
    reviews_pdf = read_clean_reviews_pandas(awkward_data)
    features = {
        "intercept": numpy.ones(len(reviews_pdf)),
        "log_length": numpy.log(reviews_pdf.review_length),
        "rating": reviews_pdf.rating,
        "verified": reviews_pdf.verified_purchase.eq(True),
        "has_image": reviews_pdf.image_count > 0,
    }
    target = numpy.log1p(reviews_pdf.helpful_vote.clip(lower=0))
    design_matrix = numpy.column_stack(list(features.values())).astype(float)
    coefficients, (rss,), _, _ = numpy.linalg.lstsq(design_matrix, target)
    r_squared = float(1 - rss / ((target - target.mean()) ** 2).sum())
    assert_rows(
        models.helpfulness_regression(spark, awkward_data),
        [
            (feature, coefficient, len(reviews_pdf), r_squared)
            for feature, coefficient in zip(
                features, coefficients.tolist(), strict=True
            )
        ],
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_adjusted_ratings_match_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reviews_pdf = read_clean_reviews_pandas(data_dir).dropna(subset="user_id")
    family_dummies = pandas.get_dummies(reviews_pdf.parent_asin)
    user_dummies = pandas.get_dummies(reviews_pdf.user_id)
    design_matrix = numpy.hstack([family_dummies, user_dummies]).astype(float)
    global_mean = reviews_pdf.rating.mean()
    system_matrix = design_matrix.T @ design_matrix + 5 * numpy.eye(
        design_matrix.shape[1]
    )
    biases = numpy.linalg.solve(
        system_matrix, design_matrix.T @ (reviews_pdf.rating - global_mean)
    )

    result_df = models.bias_adjusted_ratings(spark, data_dir)
    adjusted_ratings = dict(rows(result_df, "parent_asin", "adjusted_rating"))
    assert adjusted_ratings == pytest.approx(
        dict(zip(family_dummies, global_mean + biases, strict=False)), abs=0.0005
    )


def test_sentiment_model_meets_macro_recall_threshold_on_holdout(spark, medium_data):
    predictions_pdf = to_pandas(models.text_sentiment_model(spark, medium_data))
    recalls = (
        (predictions_pdf.sentiment == predictions_pdf.predicted_sentiment)
        .groupby(predictions_pdf.sentiment)
        .mean()
    )
    assert (
        len(predictions_pdf)
        == (read_clean_reviews_pandas(medium_data).review_year >= 2024).sum()
    )
    assert len(recalls) == 3 and recalls.mean() >= 0.6


def test_sentiment_model_handles_negation_at_end_of_long_text(spark, tmp_path):
    ratings_by_text = {"good": 5.0, "not bad": 5.0, "bad": 1.0, "isn't good": 1.0}
    train_reviews = [
        review(text=text, rating=rating, title=None)
        for text, rating in ratings_by_text.items()
    ]
    text_sentiment.train_sentiment_model(
        clean_reviews_df(spark, *train_reviews), str(tmp_path / "model")
    )

    test_reviews = [
        review(asin=text, text="? " * 20_000 + text, title=None)
        for text in ratings_by_text
    ]
    predictions_df = text_sentiment.predict_sentiment(
        clean_reviews_df(spark, *test_reviews), str(tmp_path / "model")
    )
    expected = [
        (text, "Positive" if rating == 5 else "Negative")
        for text, rating in ratings_by_text.items()
    ]
    assert_rows(predictions_df.select("asin", "predicted_sentiment"), expected)


def test_helpful_review_model_meets_auc_threshold_on_holdout(spark, medium_data):
    predictions_pdf = to_pandas(models.helpful_review_model(spark, medium_data))
    num_positive = predictions_pdf.is_helpful.sum()
    num_negative = (~predictions_pdf.is_helpful).sum()
    rank_sum = predictions_pdf.probability.rank()[predictions_pdf.is_helpful].sum()
    roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert roc_auc >= 0.64


def test_recommendations_are_unseen_personalized_and_meet_hit_rate_threshold(
    spark, medium_data
):
    reviews_pdf = read_clean_reviews_pandas(medium_data).dropna(subset="user_id")
    train_pdf = reviews_pdf[reviews_pdf.review_year < 2024]
    test_pdf = reviews_pdf[reviews_pdf.review_year >= 2024]
    train_families, test_families = (
        pdf.groupby("user_id").parent_asin.agg(set) for pdf in (train_pdf, test_pdf)
    )
    reviewer_counts = Counter(
        family for families in train_families for family in families
    )
    popular_families = sorted(
        reviewer_counts, key=lambda family: (-reviewer_counts[family], family)
    )
    baseline = {
        user_id: [
            family
            for family in popular_families[: 10 + len(seen)]
            if family not in seen
        ][:10]
        for user_id, seen in train_families.items()
    }
    recommendations = defaultdict(list)
    for user_id, _, family in rows(models.product_recommendations(spark, medium_data)):
        recommendations[user_id].append(family)

    def count_hits(recommended: dict) -> int:
        return sum(
            bool(relevant & set(recommended.get(user_id, ())))
            for user_id, relevant in test_families.items()
        )

    assert all(
        len(set(recommendations[user_id]) - seen) == 10
        for user_id, seen in train_families.items()
    )
    assert recommendations.keys() == baseline.keys() and recommendations != baseline
    assert count_hits(recommendations) >= 0.9 * count_hits(baseline)


def test_recommendations_stop_when_candidates_are_exhausted(spark):
    families_by_user = {"all": "ABC", "one": "A", None: "D"}
    history = [
        review(user_id=user_id, asin=f)
        for user_id, families in families_by_user.items()
        for f in families
    ]
    assert rows(recommend_families(clean_reviews_df(spark, *history))) == [
        ("one", 1, "B"),
        ("one", 2, "C"),
    ]


def test_recommends_unseen_families_to_high_activity_users(spark):
    families = [f"F{i:02d}" for i in range(60)]
    families_by_user = {f"knows {size}": families[:size] for size in (20, 21, 55, 60)}
    history = [
        review(user_id=user_id, asin=f)
        for user_id, seen in families_by_user.items()
        for f in seen
    ]
    expected = [
        (user_id, rank, family)
        for user_id, seen in families_by_user.items()
        for rank, family in enumerate(families[len(seen) :][:10], start=1)
    ]
    assert_rows(recommend_families(clean_reviews_df(spark, *history)), expected)


def test_shortlist_limit_does_not_affect_recommendations(spark, medium_data):
    history_df = read_valid(spark, medium_data)
    low_limit_rows, default_rows, high_limit_rows = (
        rows(recommend_families(history_df, 10, limit)) for limit in (1, 20, 1000)
    )
    assert low_limit_rows == default_rows == high_limit_rows


def test_reviewer_segments_meet_explained_variance_threshold(spark, medium_data):
    reviewers_pdf = to_pandas(models.reviewer_segments(spark, medium_data))
    features = reviewers_pdf[["average_rating", "verified_share"]].join(
        numpy.log(reviewers_pdf[["review_count", "average_review_length"]])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(reviewers_pdf.segment).transform("mean")
    assert (
        len(reviewers_pdf) == read_clean_reviews_pandas(medium_data).user_id.nunique()
    )
    assert set(reviewers_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().mean() <= 0.55


def test_category_prediction_meets_accuracy_threshold(spark, medium_data):
    products_pdf = to_pandas(models.predict_missing_category(spark, medium_data))
    labeled_pdf = products_pdf.dropna(subset="known_category")
    assert products_pdf.predicted_category.isin(labeled_pdf.known_category).all()
    assert products_pdf.review_count.sum() == len(
        read_clean_reviews_pandas(medium_data)
    )
    assert (labeled_pdf.known_category == labeled_pdf.predicted_category).mean() >= 0.85


@pytest.mark.parametrize("filed_under", ["Toys", "A category of its own", None])
def test_category_prediction_does_not_leak_own_label(spark, filed_under):
    texts = {
        "pot": "lid handle",
        "kite": "string tail",
        "misfiled": "lid one two three four",
    }
    reviews_df = clean_reviews_df(
        spark, *[review(asin=asin, text=text) for asin, text in texts.items()]
    )
    categories = {"pot": "Home", "kite": "Toys", "misfiled": filed_under}
    metadata_df = catalog_df(
        spark,
        *[product(asin, category=category) for asin, category in categories.items()],
    )
    predictions_df = predict_categories(reviews_df, metadata_df).where(
        "asin = 'misfiled'"
    )
    assert rows(predictions_df) == [("misfiled", 1, filed_under, "Home")]


@pytest.mark.parametrize("filed_under", ["Home", None])
def test_review_terms_outweigh_majority_class_and_mislabeled_best_seller(
    spark, filed_under
):
    texts_by_category = {"Home": ["lid handle"] * 20, "Toys": ["string tail"] * 10}
    examples = {
        f"{category}{i}": (category, t)
        for category, texts in texts_by_category.items()
        for i, t in enumerate(texts)
    }
    reviews = [review(asin=asin, text=text) for asin, (_, text) in examples.items()]
    reviews += [
        review(asin="hit", text="string one two", timestamp=timestamp)
        for timestamp in range(100)
    ]
    products = [
        product(asin, category=category) for asin, (category, _) in examples.items()
    ]
    metadata_df = catalog_df(spark, *products, product("hit", category=filed_under))
    predictions_df = predict_categories(
        clean_reviews_df(spark, *reviews), metadata_df
    ).where("asin = 'hit'")
    assert rows(predictions_df, "predicted_category") == [("Toys",)]


def test_category_prediction_is_null_for_the_only_labeled_product(spark):
    reviews_df = clean_reviews_df(spark, review(asin="A"), review(asin="B", text="42"))
    predictions_df = predict_categories(reviews_df, catalog_df(spark, product("A")))
    assert rows(predictions_df) == [("A", 1, "Home", None), ("B", 1, None, "Home")]


def test_forecast_error_is_within_tolerance(spark, medium_data):
    forecast_pdf = to_pandas(models.review_volume_forecast(spark, medium_data))
    assert (
        forecast_pdf.actual_count.sum()
        == (read_clean_reviews_pandas(medium_data).review_year == 2024).sum()
    )
    assert (forecast_pdf.forecast_count >= 0).all()
    absolute_errors = (forecast_pdf.forecast_count - forecast_pdf.actual_count).abs()
    assert absolute_errors.sum() <= forecast_pdf.actual_count.sum() / 2


def test_forecast_does_not_leak_target_year_data(spark):
    def run_forecast(*days: str) -> list[tuple]:
        reviews = [review(timestamp=millis(day) + i) for i, day in enumerate(days)]
        forecast_df = forecast_volume(
            clean_reviews_df(spark, *reviews), catalog_df(spark), 2024
        )
        return rows(forecast_df.select("review_month", F.round("forecast_count", 9)))

    history = ["1970-01-01", "2022-03-01", "2023-03-01", "2023-11-01"]
    assert run_forecast(*history) == run_forecast(*history, *["2024-06-01"] * 50)


def test_extracts_opinion_targets_as_topics(spark):
    examples = [
        ("pot", "The lid is great.", 5.0),
        ("pot", "I think its lid was fine, and the delivery was quick.", 4.0),
        ("pot", "Lost the lid.", 3.0),
        ("kite", "The delivery was slow.", 1.0),
        ("kite", "Fun!", 5.0),
    ]
    reviews_df = clean_reviews_df(
        spark,
        *[
            review(asin=asin, text=text, rating=rating)
            for asin, text, rating in examples
        ],
    )
    topics_df = extract_review_topics(reviews_df, catalog_df(spark, product("pot")))
    assert_rows(
        topics_df.select(
            "category",
            "position",
            "topic",
            "review_count",
            "average_rating",
            "rating_gap",
        ),
        [
            ("Home", 1, "lid", 3, 4.0, 0.0),
            ("Home", 2, "delivery", 1, 4.0, 0.0),
            (None, 1, "delivery", 1, 1.0, -2.0),
        ],
    )


def test_extracts_all_topics_across_phrasings_and_languages(spark):
    nouns = [a + b for a in "bcdfgh" for b in ("ex", "ox", "ix", "ux", "ax")]
    texts = [
        *[f"The {noun} is fine." for noun in nouns],
        "Slow delivery, but good for now.",
        "The battery life is short.",
        "Der Akku ist schwach.",
        "La pantalla es pequeña.",
    ]
    reviews_df = clean_reviews_df(
        spark,
        *[review(text=text, user_id=user_id) for text in texts for user_id in "uv"],
    )
    topics = rows(extract_review_topics(reviews_df, catalog_df(spark)), "topic")
    assert topics == sorted(
        zip([*nouns, "delivery", "battery life", "akku", "pantalla"])
    )
