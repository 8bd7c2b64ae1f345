"""Tests for the built-in corpus queries and pipeline on realistic, edge-case and empty tables."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from starsift.llm import queries
from starsift.llm.jobs import store
from starsift.sources.tables import from_rows, read_table
from tests.compare import assert_matches_sql, to_pandas, rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_spam,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def write_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    texts = [*EDGE_CASE_TEXTS * 2, *[generate_prose(1, 70)] * 2, "a b " * 40]
    docs = documents(
        spark, [(i, text, None, [None, "web"][i % 2]) for i, text in enumerate(texts)]
    )
    labels = from_rows(
        spark, [(0, 0), (1, None), (20, 1), (22, 0)], "doc_id long, quality int"
    )
    tables = {
        "documents": with_clashing_columns(docs),
        "labels": with_clashing_columns(labels),
    }
    return write_folder(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def empty_corpus(spark, odd_corpus, tmp_path_factory) -> str:
    names = ("documents", "labels")
    tables = {name: read_table(spark, odd_corpus, name).limit(0) for name in names}
    return write_folder(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("data", ["small_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.quality_verdicts, queries.BASE_QUALITY_COUNTS_SQL, id="quality"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
        pytest.param(
            queries.deduplicated_passages, queries.DEDUPLICATED_PASSAGES_SQL, id="cuts"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, data, query, statement):
    folder = request.getfixturevalue(data)
    assert_matches_sql(query(spark, folder).drop("kept", "distance"), statement, folder)


@pytest.mark.parametrize("data", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.quality_scores,
        queries.stored_tokens,
        queries.piece_encodings,
        queries.token_counts,
    ],
)
def test_query_returns_one_row_per_document(spark, request, data, query):
    folder = request.getfixturevalue(data)
    expected = to_pandas(read_table(spark, folder, "documents")).doc_id
    assert sorted(to_pandas(query(spark, folder)).doc_id) == sorted(expected)


def test_quality_predictions_have_high_recall_on_held_out_documents(spark, medium_data):
    labels = read_table(spark, medium_data, "labels")
    held_out = queries.quality_scores(spark, medium_data).where("held_out")
    results = to_pandas(held_out.join(labels, "doc_id"))
    recalls = (results.predicted == results.quality).groupby(results.quality).mean()
    assert len(recalls) == 2 and recalls.min() >= 0.9


def test_articles_contain_no_markup_or_footer(spark, small_data):
    articles = to_pandas(queries.page_articles(spark, small_data))
    assert (articles.n_chars > 0).all() and not articles.text.str.contains(
        "<p>|©|track"
    ).any()


def run_stages(spark, docs: DataFrame) -> dict[str, DataFrame]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, "unused"))
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    passage = " ".join(split_words(generate_prose(500, 60)))
    texts = [generate_prose(seed, 200) for seed in range(30)]
    texts += [
        f"{generate_prose(30, 100)} {passage}",
        f"{generate_prose(31, 100)} {passage}",
    ]
    texts_to_drop = [
        texts[0],
        replace_words(texts[1], 1, 2),
        generate_spam(0),
        None,
        "short",
    ]
    edge_cases = [(0, texts[0]), (None, generate_prose(40, 200), None, None)]
    docs = with_clashing_columns(documents(spark, texts + texts_to_drop + edge_cases))
    results = run_stages(spark, docs)
    *stage_dfs, tokens = results.values()
    for result in stage_dfs:
        assert result.dtypes == docs.dtypes
        assert set(rows(result, *CLASHING_NAMES)) == {tuple(CLASHING_NAMES)}

    filtered, deduped, trimmed, mixed = (
        rows(result, "doc_id", "text") for result in stage_dfs
    )
    assert [doc_id for doc_id, _ in filtered] == [None, 0, *range(34)]
    assert [doc_id for doc_id, _ in deduped] == [None, *range(32)]
    assert trimmed == [*deduped[:-1], (31, generate_prose(31, 100))]
    before, after = (
        sum(len(split_words(text)) for _, text in stage) for stage in (trimmed, mixed)
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) == 2
    assert rows(tokens, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id, _ in mixed
    ]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
