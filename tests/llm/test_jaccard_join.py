"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import jaccard_join
from starsift.llm.block_product import compute_overlaps
from starsift.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from tests.compare import assert_rows, sort_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    sets = [shingles(text, width) for text in texts]
    components, degrees = list(range(len(sets))), [0] * len(sets)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, degrees, strict=True))


def test_matches_brute_force_on_duplicates_chains_and_shared_passages(
    spark, finely_divided
):
    base = generate_prose(1, 200)
    passage = generate_prose(2, 100)
    chain = [generate_prose(3, 200)]
    for step in range(8):
        chain.append(replace_words(chain[-1], step, 4))
    texts = [
        *[base] * 30,
        base.upper().replace(" ", "\t "),
        *[replace_words(base, seed, seed % 9) for seed in range(150)],
        *[f"{passage} {generate_prose(100 + seed, seed)}" for seed in range(60)],
        *[f"{passage} {generate_prose(200 + seed, 25)}" for seed in range(5)],
        *[generate_prose(300 + seed, 80) for seed in range(20)],
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    assert_rows(
        jaccard_groups(documents(spark, texts)), brute_force(texts, 5, Fraction(3, 4))
    )


@pytest.mark.parametrize("similarity", [Fraction(2, 5), Fraction(3, 4), Fraction(1)])
def test_small_blocks_do_not_drop_or_duplicate_pairs(
    spark, finely_divided, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 500)
    monkeypatch.setattr(jaccard_join, "_LISTED_BLOCKS", 16)
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(200)]
    result = jaccard_groups(documents(spark, texts), 2, float(similarity))
    assert_rows(result, brute_force(texts, 2, similarity))


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = ["a b c", "a b c d", "p q r s t u v x y", "p q r s t u v z w", "a b c e f"]
    result = jaccard_groups(documents(spark, texts), shingle_words=1)
    assert rows(result, "component_id", "n_links") == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_prose(1, 300_000)
    suffix = generate_prose(2, 300_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_prose(3, 300_000)}",
        f"one more {prefix} {suffix}",
    ]
    result = jaccard_groups(documents(spark, texts))
    assert rows(result, "doc_id", "component_id") == [(0, 0), (1, 1), (2, 0)]


def test_keeps_one_row_per_group_and_preserves_rows_with_null_ids(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    expected = [(None, text), (4, text), (7, other_text), (8, None), (9, None)]
    duplicates = [(4, text), (5, replace_words(text, 1, 1)), (7, other_text)]
    deduplicated = drop_near_duplicates(documents(spark, expected + duplicates))
    assert rows(deduplicated, "doc_id", "text") == sort_rows(expected)


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((150, 3000)) < np.linspace(0.002, 0.4, 3000)
    weights = rng.integers(1, 9, 3000)
    columns = [np.flatnonzero(row) for row in matrix]
    tile = pa.record_batch(
        {"columns": columns, "weights": [weights[idx] for idx in columns]}
    )
    left_mask = np.arange(150) % 3 == 0
    expected = (matrix[left_mask] * weights) @ matrix[~left_mask].T
    assert np.array_equal(compute_overlaps(tile, left_mask, ~left_mask), expected)
