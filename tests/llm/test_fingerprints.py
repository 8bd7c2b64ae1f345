"""Test bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from starsift.llm import fingerprints
from starsift.llm.fingerprints import (
    fingerprint_documents,
    merge_sketches_by_key,
    sketch,
)
from starsift.llm.jobs import store
from starsift.sources.tables import from_rows
from tests.compare import executed_plan, rows
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = [word.lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def estimate_similarity(spark, pairs: list[tuple], sketch_size: int) -> list[tuple]:
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    df = from_rows(spark, indexed_pairs, "i int, a string, b string")
    a, b = col("a"), col("b")
    estimates = df.withColumns(
        {"a": sketch(a, sketch_size), "b": sketch(b, sketch_size)}
    ).select(
        "i",
        fingerprints.estimate_jaccard(a, b, sketch_size),
        fingerprints.estimate_containment(a, b, sketch_size),
        fingerprints.estimate_distinct_shingles(
            fingerprints.merge(a, b, sketch_size), sketch_size
        ),
    )
    return [row[1:] for row in rows(estimates)]


def exact_similarity(text_a: str | None, text_b: str | None) -> tuple:
    a, b = shingles(text_a), shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a | b),
    )


def test_estimates_are_exact_below_sketch_size(spark):
    text = generate_prose(1, 30)
    pairs = [
        (text, replace_words(text, 1, 2)),
        (text, text.upper().replace(" ", " \t")),
        (text[:60], text),
        ("a b", "ab"),
        ("a b", "A  b"),
        ("a a a a a a a a", "a a a a a"),
        (None, " "),
        ("", text),
        (text, None),
    ]
    assert estimate_similarity(spark, pairs, 64) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_for_large_sets_are_within_sampling_error(spark):
    text = generate_prose(1, 5000)
    long_text = generate_prose(2, 300_000)
    pairs = [
        (text, replace_words(text, 1, num_edits)) for num_edits in (0, 50, 300, 1000)
    ]
    pairs += [
        (text, f"{generate_prose(3, 10_000)} {text}"),
        (long_text, long_text[len(long_text) // 2 :]),
    ]
    for pair, (*scores, count) in zip(
        pairs, estimate_similarity(spark, pairs, 1024), strict=True
    ):
        *exact_scores, exact_count = exact_similarity(*pair)
        assert scores == pytest.approx(exact_scores, abs=0.06)
        assert count == pytest.approx(exact_count, rel=0.12)


def test_merged_chunk_sketches_equal_full_document_sketch(spark):
    words = split_words(generate_prose(1, 2000))
    chunks = [(i, " ".join(words[i : i + 54]), "en", None) for i in range(0, 2000, 50)]
    other_docs = [(1, " ".join(words), "en", "whole"), (None, None, "en", "blank")]
    docs = documents(spark, chunks + chunks + other_docs)
    merged = dict(
        merge_sketches_by_key(
            docs.withColumn("sketch", sketch(col("text"))), ["source"]
        ).collect()
    )
    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == 64
        and merged["blank"] == []
    )


def test_sketches_round_trip_through_hex_and_need_no_udf_or_shuffle(spark):
    records = [(1, generate_prose(1, 500)), (1, "one"), (None, None)]
    docs = with_clashing_columns(from_rows(spark, records, "doc_id int, text string"))
    assert fingerprint_documents(docs.limit(0)).isEmpty()
    sketches = fingerprint_documents(store(docs))
    decoded = fingerprints.from_hex(fingerprints.to_hex(col("sketch")))
    assert rows(sketches.select(decoded == col("sketch"))) == [(True,)] * 3
    assert not any(
        node in executed_plan(sketches) for node in ("Python", "Arrow", "Exchange")
    )
