"""Test graph jobs against brute-force results on graphs with hubs, long chains and hot keys."""

import itertools
import random
from collections import Counter

import numpy
import pytest

from starsift.graph.audiences import co_reviewed_families
from starsift.graph.communities import family_communities, modularity_communities
from starsift.graph.components import connected_components
from starsift.graph.influence import family_influence
from starsift.graph.overlaps import candidate_pairs
from starsift.graph.rings import account_rings
from starsift.queries.graphs import CO_REVIEWED_PRODUCTS_SQL, REVIEWER_RINGS_SQL
from starsift.sources.tables import from_rows, read_valid
from tests.builders import clean_reviews_df, review, write_raw_reviews
from tests.compare import assert_matches_sql, assert_rows, rows


def build_review_sequences(spark, families_by_user):
    """Build clean reviews in which each user reviews their product families in the given order."""
    return clean_reviews_df(
        spark,
        *[
            review(user_id=f"u{user_index}", asin=family, timestamp=timestamp)
            for user_index, families in enumerate(families_by_user)
            for timestamp, family in enumerate(families)
        ],
    )


def test_connected_components_handle_long_shuffled_chain_and_hub(spark):
    chain = random.Random(1).sample(range(200), 200)
    hub = [(1000, spoke) for spoke in range(900, 1000)]
    edges_df = from_rows(
        spark, [*itertools.pairwise(chain), *hub, *hub, (500, 500)], "a int, b int"
    )
    expected = [(node, 0) for node in chain] + [
        (node, 900) for node in range(900, 1001)
    ]
    assert_rows(connected_components(edges_df), expected)


def test_influence_matches_exact_pagerank(spark):
    rng = random.Random(2)
    common_families = [f"F{i}" for i in range(25)]
    sequences = [
        [*rng.sample(common_families, rng.randint(1, 3)), "hub"][: rng.randint(1, 4)]
        for _ in range(90)
    ]
    sequences += [["F1", "trap a", "trap b"], ["trap b", "trap a"], ["unlinked"]]

    families = sorted({family for sequence in sequences for family in sequence})
    weights = numpy.zeros((len(families), len(families)))
    for sequence in sequences:
        for source, target in itertools.pairwise(map(families.index, sequence)):
            weights[target, source] += 1
    transitions = numpy.where(weights.any(axis=0), weights, 1.0)
    system_matrix = numpy.eye(len(families)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    expected = numpy.linalg.solve(
        system_matrix, numpy.full(len(families), 0.15 / len(families))
    )

    family_ids, in_weights, scores = zip(
        *rows(family_influence(build_review_sequences(spark, sequences))), strict=True
    )
    assert (list(family_ids), list(in_weights)) == (
        families,
        weights.sum(axis=1).tolist(),
    )
    assert scores == pytest.approx(expected, rel=0.001)


def test_detects_planted_communities_despite_shared_best_seller(spark):
    rng = random.Random(3)
    planted_communities = {name: [f"{name}{i}" for i in range(8)] for name in "abcd"}
    sequences = [
        rng.sample(families, 4) + ["best seller"] * (user_index % 2)
        for families in planted_communities.values()
        for user_index in range(40)
    ]
    communities_df = family_communities(
        build_review_sequences(spark, [*sequences, ["unlinked"]])
    )
    labels = dict(rows(communities_df, "parent_asin", "community_id"))

    label_sets = [
        {labels[family] for family in families}
        for families in planted_communities.values()
    ]
    assert [len(label_set) for label_set in label_sets] == [1] * 4
    assert len(set.union(*label_sets)) == 4
    assert labels["unlinked"] == "unlinked"


def test_modularity_on_noisy_graph_is_close_to_planted_partition(spark):
    rng = random.Random(6)
    edges = [
        (
            node,
            (
                rng.randrange(600)
                if rng.random() < 0.2
                else node // 50 * 50 + rng.randrange(50)
            ),
        )
        for node in [*range(600)] * 5
    ]

    def compute_modularity(labels: dict) -> float:
        volumes = Counter(labels[node] for edge in edges for node in edge)
        internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
        return internal_fraction - sum(
            (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
        )

    edges_df = from_rows(
        spark, [(*edge, 1) for edge in edges], "source int, target int, weight int"
    )
    detected_labels = dict(rows(modularity_communities(edges_df)))
    assert compute_modularity(detected_labels) >= 0.95 * compute_modularity(
        {node: node // 50 for node in range(600)}
    )


@pytest.mark.parametrize("ordinary_families", [1, 4])
def test_co_review_counts_are_exact_with_high_degree_users(
    spark, tmp_path, ordinary_families
):
    rng = random.Random(4)
    families = [f"F{i:02d}" for i in range(40)]
    degrees = [40, 35, 30, 8, 6] + [rng.randint(1, 4) for _ in range(80)]
    reviews = [
        review(user_id=f"u{user_index}", asin=family)
        for user_index, degree in enumerate(degrees)
        for family in rng.sample(families[: max(degree, 15)], degree)
    ]
    data_dir = write_raw_reviews(tmp_path, reviews)
    related_df = co_reviewed_families(
        read_valid(spark, data_dir), ordinary_families=ordinary_families
    )
    assert_matches_sql(related_df, CO_REVIEWED_PRODUCTS_SQL, data_dir)


@pytest.mark.parametrize("crowd", [3, 256])
def test_account_rings_are_exact_regardless_of_hot_key_splitting(
    spark, tmp_path, crowd
):
    rng = random.Random(5)
    families = [f"F{i}" for i in range(30)]
    families_by_user = {f"u{i}": ["hot", *rng.sample(families, 3)] for i in range(60)}
    families_by_user |= {f"farm{i}": ["x", "y", "z"] for i in range(20)}
    families_by_user |= {
        "busy": families[:18],
        "bridge": ["x", "y", "z", *families[:3]],
    }
    reviews = [
        review(user_id=user_id, asin=family)
        for user_id, reviewed_families in families_by_user.items()
        for family in reviewed_families
    ]
    # These two users co-occur three times, but share only one distinct product family.
    reviews += [
        review(user_id=user_id, rating=rating)
        for user_id in "vw"
        for rating in (1.0, 2.0, 3.0)
    ]
    data_dir = write_raw_reviews(tmp_path, reviews)
    rings_df = account_rings(read_valid(spark, data_dir), crowd=crowd)
    assert_matches_sql(rings_df, REVIEWER_RINGS_SQL, data_dir)


def test_elements_shared_by_all_owners_generate_no_candidate_pairs(spark):
    memberships = [
        (owner, element)
        for owner in range(300)
        for element in ("everyone", "all others", f"pair {owner // 2}")
    ]
    pairs_df = candidate_pairs(
        from_rows(spark, memberships, "owner int, element string"), shared=3
    )
    assert_rows(pairs_df, [(owner, owner + 1) for owner in range(0, 300, 2)])
