"""Encode text to SentencePiece token IDs and decode token IDs back to text.

The ``sentencepiece`` library loads the vocabulary and normalizes the text. Segmentation uses the
batched Viterbi search in :mod:`starsift.llm.viterbi`, and decoding is a single Arrow gather.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from starsift.errors import StarsiftError
from starsift.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from starsift.llm.jobs import ship_library, iter_batch_slices, sanitize_text
from starsift.llm.segments import SegmentEncoder, read_tokenizer
from starsift.llm.viterbi import Segmenter

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
_SPACE_MARK = "▁"

# Protobuf field numbers and enum values for the model type and piece type in a model file.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6


def _read_varint(data: Iterator[int]) -> int:
    value = 0
    for index, byte in enumerate(data):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return value


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, to read two fields the library doesn't expose."""
    data = iter(message)
    while tag := _read_varint(data):
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            yield field_number, _read_varint(data)
        else:
            size = {1: 8, 5: 4}.get(wire_type) or _read_varint(data)
            yield field_number, bytes(next(data) for _ in range(size))


def _parse_model_types(content: bytes) -> tuple[int, list[int]]:
    algorithm, types = _UNIGRAM, []
    for field_number, value in _fields(content):
        if field_number == _PIECE_FIELD:
            types.append(dict(_fields(value)).get(_TYPE_FIELD, _NORMAL))
        elif field_number == _TRAINER_FIELD:
            algorithm = dict(_fields(value)).get(_TYPE_FIELD, _UNIGRAM)
    if algorithm not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
        raise StarsiftError(
            "Only unigram and BPE models without user-defined pieces are supported"
        )
    return algorithm, types


def _piece_boundary_table(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    boundaries = np.ones((256, 256), bool)
    boundaries[:, 0x80:0xC0] = False
    # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    boundaries[data[:-1], data[1:]] = False
    return boundaries


class PieceCodec:
    """Encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, content: bytes):
        model = self._model = SentencePieceProcessor(model_proto=content)
        algorithm, types = _parse_model_types(content)
        ids = list(range(len(types)))
        piece_texts = [
            piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)
        ]
        piece_to_id = {piece_texts[i]: i for i in ids if types[i] == _NORMAL}
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._has_bytes = _BYTE in types
        self._cuts = _piece_boundary_table(list(piece_to_id))
        self._segmenter = Segmenter(
            piece_to_id,
            np.array(model.get_score(ids)),
            model.unk_id(),
            np.array(byte_ids) if self._has_bytes else None,
            by_merges=algorithm == _BPE,
        )
        surfaces = [
            (piece_texts[i] if types[i] == _NORMAL else model.decode([i])) for i in ids
        ]
        raw = {i: bytes([byte]) for byte, i in enumerate(byte_ids) if self._has_bytes}
        self._surfaces = pa.array(
            [raw.get(i) or surfaces[i].encode() for i in ids], pa.binary()
        )
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""

    @cached_property
    def _by_segment(self) -> SegmentEncoder:
        return SegmentEncoder(self._cuts, self._segmenter)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token IDs. The texts must not be null."""
        normalized = map(self._model.normalize, texts.to_pylist())
        unescaped = [text.replace(_SPACE_MARK, " ") for text in normalized]
        encoded = self._by_segment(pa.array(unescaped, pa.large_string()))
        return encoded if self._has_bytes else self._fuse_unknowns(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        texts = [text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _fuse_unknowns(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown tokens within each text into a single token."""
        ids, offsets = from_list_array(encoded)
        is_unknown = ids == self._model.unk_id()
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        keep_mask = ~(is_unknown & follows_unknown[:-1])
        return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])


_get_cached_codec = lru_cache(maxsize=2)(PieceCodec)


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast:
    ship_library(spark)
    return spark.sparkContext.broadcast(
        _get_cached_codec(read_tokenizer(spark, model_path))
    )


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document with the SentencePiece model at ``model_path``.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for each row. The IDs match
    the ``sentencepiece`` library without BOS or EOS tokens; ties between paths are broken in favor
    of the longer last piece. The IDs are decoded in the same pass, and ``round_trip`` indicates
    whether the result equals the input. It is false if normalization changes the text, a character
    is out of vocabulary, or the text contains U+2581, the SentencePiece whitespace marker.

    Null and empty texts produce no IDs, and long texts are not truncated. ``doc_id`` is passed
    through, even if null or duplicated. Empty input returns an empty DataFrame, and other columns
    are ignored.
    """
    codec = _broadcast_codec(docs.sparkSession, model_path)

    # Token IDs use more memory than the text, so yield each slice before encoding the next.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            ids = codec.value.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": ids.cast(pa.list_(pa.int32())),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "round_trip": pc.equal(codec.value.decode(ids), chunk["text"]),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(encode, _ENCODED_SCHEMA)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and ``text`` for each row.

    Null and empty lists decode to an empty string, and control tokens are skipped. Null and
    out-of-vocabulary IDs decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return encoded.select(
        "doc_id", arrow_udf(decode, "string")("token_ids").alias("text")
    )
