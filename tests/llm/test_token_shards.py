"""Tests for the wavelet matrix against a plain array, and token shards against the tokenizer."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.errors import MissingInputError
from starsift.llm.queries import SHARD_TOKENIZER
from starsift.llm.segments import tokenizer_path
from starsift.llm.token_shards import TokenShards, write_token_shards
from starsift.llm.wavelet import WaveletMatrix
from tests.compare import assert_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 200_000])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 256, 49_408, 2**20])
def test_wavelet_matrix_matches_plain_array(length, alphabet):
    ids = np.random.default_rng(length).integers(0, alphabet, length)
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(0, length, 7)), ids[::7])
    for token in {-1, 0, alphabet - 1, alphabet, 2**40, *ids[-3:].tolist()}:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == (ids == token).sum()


def expected_shard_rows(records: list[tuple]) -> list[tuple]:
    """Return the expected shard rows. The records must already be sorted by ID."""
    tokenizer = Tokenizer.from_file(tokenizer_path(SHARD_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return expected


def test_multiple_shards_are_read_and_searched_in_id_order(
    spark, finely_divided, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(90))]
    records = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    docs = documents(spark, records[::-1])
    shards = write_token_shards(
        docs, str(tmp_path), tokenizer_path(SHARD_TOKENIZER), 2, 400
    )
    expected = expected_shard_rows(records)
    assert_rows(shards.documents(), expected)
    assert len(list(Path(tmp_path, "shards").glob("*.parquet"))) > 15

    tokens = [
        (start + offset, doc_id, offset, token)
        for doc_id, start, _, ids in expected
        for offset, token in enumerate(ids)
    ]
    assert rows(shards.tokens(350, 1900)) == tokens[350:1900]
    assert rows(shards.occurrences(518)) == [
        token[:3] for token in tokens if token[3] == 518
    ]
    counts = [
        (token_id, sum(token[3] == token_id for token in tokens))
        for token_id in (2, 518, 10**6)
    ]
    assert rows(shards.counts([518, 2, 10**6])) == counts and counts[1][1] > 0


def test_document_exceeding_shard_size_is_not_split(spark, tmp_path):
    records = [(1, generate_prose(1, 700_000)), (2, "after")]
    tokenizer = tokenizer_path(SHARD_TOKENIZER)
    shards = write_token_shards(
        documents(spark, records), str(tmp_path), tokenizer, 2, 1000
    )
    expected = [
        (*row[:3], np.array(row[3], "<u4").tobytes())
        for row in expected_shard_rows(records)
    ]
    assert rows(shards.documents(as_bytes=True)) == expected


def test_reading_shards_without_index_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        TokenShards(spark, str(tmp_path)).documents()
