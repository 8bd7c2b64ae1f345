"""Tests for SentencePiece IDs and token counts against the reference libraries."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.errors import MissingInputError, StarsiftError
from starsift.llm import segments
from starsift.llm.queries import COUNT_TOKENIZER, SENTENCEPIECE_MODEL, SHARD_TOKENIZER
from starsift.llm.segments import tokenizer_path
from starsift.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from starsift.llm.text_encoder import TextEncoder
from starsift.llm.token_counts import TokenCounter, count_tokens
from starsift.sources.tables import from_rows
from tests.compare import assert_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

_PARTS = [
    *"aaeinst  \n\t.,'\")-=1é中\xa0\x1c",
    "the",
    "ing",
    "    ",
    "'s",
    "<|endoftext|>",
    "▁",
]
_TRICKY_TEXT = st.lists(st.sampled_from(_PARTS), max_size=60).map("".join)
TEXTS = st.lists(st.text() | _TRICKY_TEXT, min_size=1)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)

# Null, duplicate and very long rows, including one that is a single long word.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
    (51, generate_prose(1, 700_000)),
    (52, "banana" * 3000),
]


def content(name: str) -> bytes:
    return Path(tokenizer_path(name)).read_bytes()


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def pieces() -> tuple[PieceCodec, SentencePieceProcessor]:
    model = content(SENTENCEPIECE_MODEL)
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def counters() -> tuple[TokenCounter, Tokenizer]:
    return TokenCounter(content(COUNT_TOKENIZER)), Tokenizer.from_buffer(
        content(COUNT_TOKENIZER)
    )


@pytest.fixture(
    scope="module", params=[SHARD_TOKENIZER, COUNT_TOKENIZER, "with a prefix space"]
)
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    if request.param.endswith(".json"):
        tokenizer_json = content(request.param)
    else:
        config = json.loads(content(COUNT_TOKENIZER))
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(config).encode()
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_viterbi_encoding_matches_reference_bpe(pieces, texts):
    codec, reference = pieces
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_concatenated_piece_encoding_matches_reference(pieces):
    codec, reference = pieces
    vocab = reference.id_to_piece(list(range(reference.get_piece_size())))
    random.Random(0).shuffle(vocab)
    concatenated = [
        "".join(vocab[i : i + 3]).replace("▁", "") for i in range(len(vocab))
    ]
    assert codec.encode(pa.array(concatenated)).to_pylist() == reference.encode(
        concatenated
    )


def test_very_long_word_encoding_matches_reference(pieces):
    codec, reference = pieces
    random_word = "".join(random.Random(0).choices("aeinrst", k=200_000))
    words = [
        random_word,
        random_word[:5160],
        "a" * 1_000_001,
        " " * 9999,
        "information" * 400,
    ]
    assert codec.encode(pa.array(words)).to_pylist() == reference.encode(words)


def unigram_model(scores: dict[str, float]) -> bytes:
    """Build a serialized unigram model with <unk>, the given pieces and default settings."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        utf8 = text.encode()
        fields = bytes(
            [0x0A, len(utf8), *utf8, 0x15, *struct.pack("<f", score), 0x18, piece_type]
        )
        return bytes([0x0A, len(fields), *fields])

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("ab ?", max_size=20), min_size=1),
)
def test_unigram_encoding_matches_reference_including_ties(scores, texts):
    model = unigram_model(scores)
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert PieceCodec(model).encode(pa.array(texts)).to_pylist() == expected


def test_encode_decode_round_trips_every_row(spark, pieces):
    model = tokenizer_path(SENTENCEPIECE_MODEL)
    encoded = encode_pieces(documents(spark, [*EDGE_CASE_ROWS, (60, "a▁b")]), model)
    expected = [
        (doc_id, pieces[1].encode(text or ""))
        for doc_id, text in [*EDGE_CASE_ROWS, (60, "a b")]
    ]
    assert_rows(
        encoded, [(doc_id, ids, len(ids), doc_id != 60) for doc_id, ids in expected]
    )
    decoded = decode_pieces(
        from_rows(spark, expected[:-1], "doc_id long, token_ids array<int>"), model
    )
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [1, 272, 2], [-1, None, 10**6], [258]]
    encoded = from_rows(
        spark, list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    texts = ["", "the", "⁇  ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]
    assert rows(decode_pieces(encoded, tokenizer_path(SENTENCEPIECE_MODEL))) == list(
        enumerate(texts)
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_token_counts_match_reference(counters, texts):
    counter, reference = counters
    assert counter(pa.array(texts)).to_pylist() == list(
        map(len, reference_token_ids(reference, texts))
    )


def test_counts_tokens_for_every_row(spark, counters):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(
            EDGE_CASE_ROWS, texts, reference_token_ids(counters[1], texts)
        )
    ]
    assert_rows(
        count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer_path(COUNT_TOKENIZER)),
        expected,
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_reference(encoders, texts):
    encoder, reference = encoders
    assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(reference, texts)


def test_full_cache_does_not_affect_token_counts(counters, monkeypatch):
    monkeypatch.setattr(segments, "CACHE_BYTES", 3000)
    counter, reference = counters
    for text in (generate_prose(seed, 100) for seed in range(8)):
        assert counter(pa.array([text]))[0].as_py() == len(
            reference_token_ids(reference, [text])[0]
        )


def test_unsupported_or_missing_tokenizer_raises(spark, tmp_path):
    with pytest.raises(StarsiftError, match="byte-level"):
        TokenCounter(content(SHARD_TOKENIZER))
    with pytest.raises(MissingInputError, match="no tokenizer"):
        count_tokens(documents(spark, []), str(tmp_path / "absent.json"))
