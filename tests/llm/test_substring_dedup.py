"""Tests for substring deduplication against a brute-force, word-level reference."""

import random

import pytest

from starsift.llm.substring_dedup import (
    cut_repeated_passages,
    remove_repeated_passages,
    repeated_spans,
)
from tests.compare import assert_rows, sort_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, split_words


def brute_force(texts: dict[int, str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results.append((doc_id, len(words), len(removed), remaining_words))
        seen.update(ngrams)
    return results


def assert_matches_brute_force(
    spark, texts: dict[int, str | None], window: int
) -> None:
    actual = rows(cut_repeated_passages(documents(spark, list(texts.items())), window))
    assert [(*row[:3], split_words(row[3])) for row in actual] == brute_force(
        texts, window
    )


@pytest.mark.parametrize("window", [1, 7])
def test_dedup_matches_brute_force_on_small_vocabulary(spark, finely_divided, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aAb", k=rng.randint(0, 60))) for _ in range(80)]
    ids = rng.sample(range(-(2**61), 2**61), len(texts) + len(EDGE_CASE_TEXTS))
    assert_matches_brute_force(
        spark, dict(zip(ids, texts + EDGE_CASE_TEXTS, strict=True)), window
    )


def test_common_passage_is_kept_only_in_first_document(spark, finely_divided):
    passage = generate_prose(0, 60)
    texts = {
        i: f"{generate_prose(i, i % 30)} {passage}\n{generate_prose(-i, 70)}"
        for i in range(1, 120)
    }
    texts[500] = " ".join(split_words(passage)[:49])
    texts[501] = " ".join(split_words(passage)[:50])
    assert_matches_brute_force(spark, texts, 50)


def test_repeated_word_runs_are_kept_only_in_first_document(spark, finely_divided):
    texts = {
        i: f"{'spam ' * (45 + i)} {generate_prose(i, 9)} {'spam ' * 60}"
        for i in range(40)
    }
    assert_matches_brute_force(spark, texts, 50)


def test_detects_duplicate_at_end_of_very_long_text(spark):
    long_text = generate_prose(1, 800_000)
    deduped_df = cut_repeated_passages(
        documents(spark, [" ".join(split_words(long_text)[-80:]), long_text])
    )
    assert rows(deduped_df, "doc_id", "n_words", "n_removed") == [
        (0, 80, 0),
        (1, 800_000, 80),
    ]


def test_merges_adjacent_windows_and_ignores_repeats_within_document(spark):
    docs = documents(spark, ["a b c x d e f x a b c", "a b c d e f y z d e f"])
    (row,) = repeated_spans(docs, window=3).collect()
    assert (row.doc_id, list(map(tuple, row.spans))) == (1, [(0, 6), (8, 11)])


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    docs = documents(
        spark, [" a b c ", "é\tfirst\na  b c  last one\n", "a b c", "", None]
    )
    deduped_df = remove_repeated_passages(docs, window=3).select(
        "doc_id", "text", "n_chars"
    )
    expected = [
        (0, " a b c ", 7),
        (1, "é\tfirst\nlast one", 16),
        (3, "", 0),
        (4, None, None),
    ]
    assert_rows(deduped_df, expected)


def test_null_ids_pass_through_and_duplicate_ids_count_as_one_document(spark):
    input_rows = [
        (None, "a b c"),
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "a b c e"),
        (2, "a b c e"),
    ]
    deduped_df = cut_repeated_passages(documents(spark, input_rows), window=3)
    assert rows(deduped_df, "doc_id", "text") == sort_rows(
        [*input_rows[:3], (2, "e"), (2, "e")]
    )
