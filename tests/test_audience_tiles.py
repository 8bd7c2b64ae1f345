"""Tests for co-reviewed family correctness and shuffle cost when authors generate many pairs."""

import itertools
import math
import random

import pytest

from starsift.graph import tiles
from starsift.graph.audiences import co_reviewed_families
from starsift.queries.graphs import CO_REVIEWED_PRODUCTS_SQL
from starsift.sources.tables import from_rows, read_valid
from tests.builders import review, write_raw_reviews
from tests.compare import assert_matches_sql, rows
from tests.shuffles import count_shuffled_rows

USER_PRODUCT_SCHEMA = "user_id string, parent_asin string"


def test_family_pairs_are_not_shuffled(spark):
    user_products = [
        (author, f"F{row}-{column}")
        for row, column in itertools.product(range(60), repeat=2)
        for author in (f"row {row}", f"column {column}")
    ]
    user_products += [("second", "F0-0"), ("second", "F0-1")]
    related = co_reviewed_families(from_rows(spark, user_products, USER_PRODUCT_SCHEMA))
    pair_count = 120 * math.comb(60, 2)
    assert count_shuffled_rows(related) < pair_count / 4
    assert rows(related) == [("F0-0", 1, "F0-1", 2, 0.5), ("F0-1", 1, "F0-0", 2, 0.5)]


@pytest.mark.parametrize("members_per_block", [150, 10_000])
def test_large_baskets_match_sql_regardless_of_tile_size(
    spark, tmp_path, monkeypatch, members_per_block
):
    monkeypatch.setattr(tiles, "_PAIRS_AT_ONCE", 200)
    rng = random.Random(8)
    families = [f"{rng.choice('aZé😀')}{i}" for i in range(500)]
    baskets = [families, families[:400], families[200:]]
    baskets += [rng.sample(families, rng.randint(2, 6)) for _ in range(200)]
    reviews = [
        review(user_id=f"u{author}", asin=family)
        for author, basket in enumerate(baskets)
        for family in basket
    ]
    data = write_raw_reviews(tmp_path, reviews)
    related = co_reviewed_families(
        read_valid(spark, data),
        ordinary_families=6,
        members_per_block=members_per_block,
    )
    assert_matches_sql(related, CO_REVIEWED_PRODUCTS_SQL, data)
