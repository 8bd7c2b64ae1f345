"""Tests for text statistics, robust estimates, outlier rules and the quality classifier."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.gaussians import chi_square_limit, mean_and_scatter
from starsift.llm.jobs import store
from starsift.llm.quality_classifier import train_quality_classifier
from starsift.llm.quality_rules import drop_low_quality, evaluate_quality
from starsift.llm.robust_covariance import concentrate, robust_estimates
from starsift.llm.text_statistics import (
    COUNT_COLUMNS,
    document_statistics,
    measure_texts,
)
from starsift.sources.tables import from_rows
from tests.compare import to_pandas, sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_spam,
    generate_prose,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def brute_force_counts(text: str) -> list[int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aé#  \n\r", max_size=80) | st.text() | st.just("a a a a a a"),
        max_size=8,
    )
)
def test_counts_match_brute_force_and_features_are_finite(texts):
    texts = [*texts, *filter(None, EDGE_CASE_TEXTS), ""]
    for text, stats in zip(
        texts, measure_texts(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [stats[name] for name in COUNT_COLUMNS] == brute_force_counts(text)
        assert np.isfinite(stats["features"]).all()


@pytest.mark.parametrize(
    ("share", "dimensions", "limit"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 10, 29.588)],
)
def test_chi_square_limits_match_published_critical_values(share, dimensions, limit):
    assert chi_square_limit(share, dimensions) == pytest.approx(limit, abs=1e-3)


def test_concentration_finds_minimum_covariance_determinant_subset():
    rng = np.random.default_rng(3)
    inliers = rng.normal(size=(9, 2)) @ [[100, 100], [0, 10]]
    vectors = np.vstack([inliers, rng.normal([150, -150], 20, (3, 2))])
    subsets = (vectors[list(subset)] for subset in combinations(range(12), 9))
    best = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    mean, scatter = mean_and_scatter(concentrate(0.75, vectors))
    assert np.allclose(mean, best.mean(axis=0)) and np.allclose(
        scatter, np.cov(best.T, ddof=0)
    )


def test_partitioned_robust_estimates_tolerate_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    means = {"hot": [0, 0], None: [900, 500]}
    records = []
    for group, count in ("hot", 6000), (None, 900):
        inliers = rng.multivariate_normal(means[group], covariance, count)
        outliers = rng.normal(np.add(means[group], [90, -90]), 5, (count // 2, 2))
        records += [
            (group, vector) for vector in np.vstack([inliers, outliers]).tolist()
        ]
    vectors = from_rows(spark, records, "group string, features array<double>")
    estimates = robust_estimates(vectors, 2, support=0.6).collect()
    assert len(estimates) == 2
    for group, whitening in estimates:
        whitening = np.reshape(whitening, (2, 3))
        cov_factor = np.linalg.inv(whitening[:, 1:])
        assert np.allclose(-cov_factor @ whitening[:, 0], means[group], atol=2.5)
        assert np.allclose(cov_factor @ cov_factor.T, covariance, rtol=0.25)


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return quality results grouped by document kind, each with its own ID range."""

    def generate_table_row(seed: int) -> str:
        return generate_spam(3 * seed + 2)

    boundary_text = (
        f"a b c d e {generate_prose(1, 20)} a b c d e {generate_prose(2, 20)}"
    )
    docs_by_kind = {
        "clean": [(generate_prose(i, 12 + 3 * i), "en", "web") for i in range(250)],
        "junk": [(generate_spam(i), "en", "web") for i in range(45)],
        "copied junk": [(generate_spam(0), "en", "web")] * 400,
        "tables among tables": [
            (generate_table_row(i), "en", "tables") for i in range(110)
        ],
        "clean without origin": [
            (generate_prose(i, 200), None, None) for i in range(2)
        ],
        "junk in a small source": [
            (generate_spam(3 * i), "en", "tiny") for i in range(3)
        ],
        "very long": [(generate_prose(1, 700_000), "en", "web")],
        "at the limits": [
            (generate_prose(5, 10), "en", "web"),
            (boundary_text, "en", "web"),
        ],
        "over the limits": [
            (text, "xx", "web") for text in [*EDGE_CASE_TEXTS[:5], "a b " * 50]
        ],
    }
    kinds = [kind for kind, records in docs_by_kind.items() for _ in records]
    records = [record for records in docs_by_kind.values() for record in records]
    results = to_pandas(
        evaluate_quality(documents(spark, [(i, *row) for i, row in enumerate(records)]))
    )
    assert sorted(results.doc_id) == list(range(len(records)))
    return results.groupby([kinds[i] for i in results.doc_id])


@pytest.mark.parametrize(
    ("kind", "base_failed", "kept"),
    [
        ("clean", False, True),
        ("junk", False, False),
        ("copied junk", False, False),
        ("tables among tables", False, True),
        ("clean without origin", False, True),
        ("junk in a small source", False, False),
        ("very long", False, True),
        ("at the limits", False, True),
        ("over the limits", True, False),
    ],
)
def test_quality_is_evaluated_per_cohort(verdicts, kind, base_failed, kept):
    results = verdicts.get_group(kind)
    assert (set(results.base_failed), set(results.kept)) == ({base_failed}, {kept})


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    good = [(doc_id, generate_prose(1, 200)) for doc_id in (None, 1, 1)]
    bad = [(None, "too short"), (1, None)]
    assert rows(
        drop_low_quality(documents(spark, good + bad)), "doc_id", "text"
    ) == sort_rows(good)


@pytest.fixture(scope="module")
def statistics(spark):
    """Return statistics for a corpus where every fourth of the first 200 documents is spam."""
    texts = [
        generate_spam(i) if i % 4 == 0 else generate_prose(i, 60 + i)
        for i in range(200)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, generate_prose(1, 700_000)),
        (None, texts[1]),
        (None, texts[1]),
    ]
    return store(document_statistics(documents(spark, texts + edge_cases)))


def test_classifier_predicts_unseen_documents_correctly(spark, statistics):
    train_rows = [(i, int(i % 4 > 0)) for i in range(100)]
    labels = from_rows(
        spark,
        [*train_rows, *train_rows, (None, 0), (150, None), (151, 7)],
        LABEL_SCHEMA,
    )
    scores = rows(train_quality_classifier(statistics, labels).score(statistics))
    assert len(scores) == 205 and scores[0] == scores[1]
    scores = dict(scores)
    assert all((scores[i] >= 0.7) == (i % 4 > 0) for i in [*range(100, 200), 202])
    assert scores[200] == scores[201] == pytest.approx(76 / 102)


def test_scores_match_regularized_gaussian_posterior(spark, statistics):
    is_good = np.arange(200) % 7 > 2
    labels = from_rows(
        spark, list(enumerate(is_good.astype(int).tolist())), LABEL_SCHEMA
    )
    train_df = statistics.where("doc_id < 200")
    scores = rows(
        train_quality_classifier(train_df, labels, pooling=0.3, ridge=2).score(train_df)
    )

    vectors = np.array(
        [features for _, features in rows(train_df, "doc_id", "features")]
    )
    classes = [vectors[~is_good], vectors[is_good]]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, ddof=0) for samples in classes) / 200
    )
    weighted_densities = []
    for samples in classes:
        covariance = (
            0.7 * np.cov(samples.T, ddof=0)
            + 0.3 * pooled_cov
            + 2 * np.eye(vectors.shape[1])
        )
        centered = vectors - samples.mean(axis=0)
        exponents = (
            np.einsum("ij,jk,ik->i", centered, np.linalg.inv(covariance), centered) / 2
        )
        weighted_densities.append(
            (len(samples) + 1) * np.exp(-exponents) / np.sqrt(np.linalg.det(covariance))
        )
    assert np.allclose(
        [score for _, score in scores], weighted_densities[1] / sum(weighted_densities)
    )


@pytest.mark.parametrize(("known", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, statistics, known, prior
):
    classifier = train_quality_classifier(
        statistics, from_rows(spark, known, LABEL_SCHEMA)
    )
    assert np.allclose(to_pandas(classifier.score(statistics)).score, prior)
