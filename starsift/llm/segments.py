"""Tokenize a corpus with a per-segment cache.

Texts are split at boundaries that no token can span. Each distinct segment is tokenized once and
cached, so tokenization cost scales with vocabulary size rather than corpus size.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starsift.errors import MissingInputError
from starsift.llm.arrays import to_list_array
from starsift.llm.words import WHITE_SPACE, hash_strings, text_bytes
from starsift.storage import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker clears its segment cache once it exceeds this size.
CACHE_BYTES = 64 * 2**20

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    tokenizer_dir = os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return filesystem.join(tokenizer_dir, name)


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or URI. The file need not exist on executors."""
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    if not filesystem.exists(spark, uri):
        raise MissingInputError(f"There is no tokenizer at {path}")
    return filesystem.read_bytes(spark, uri)


def word_boundary_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that a character-class pre-tokenizer always splits.

    Boundaries occur at the start of a whitespace run and at punctuation after an ASCII letter.
    """
    boundary_table = np.zeros((256, 256), bool)
    boundary_table[:, list(WHITE_SPACE)] = True
    boundary_table[
        [*WHITE_SPACE, *(chr(space).encode()[-1] for space in _UNICODE_SPACES)]
    ] = False
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    boundary_table[np.ix_(letters, list(b'.,:;!?")'))] = True
    for token in special_tokens:
        token_bytes = list(token.encode())
        boundary_table[token_bytes[:-1], token_bytes[1:]] = False
    return boundary_table


def split_segments(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the byte pairs in ``boundary_table``; return segments and per-text offsets."""
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), boundaries.searchsorted(offsets)


class SegmentEncoder:
    """Encodes whole texts using ``encode``, which returns a list of 32-bit integers per segment.

    The cache is keyed by a 64-bit hash, so about one in 1e13 new segments may hit a collision.
    """

    def __init__(
        self, boundary_table: np.ndarray, encode: Callable[[list[str]], pa.ListArray]
    ):
        self._cuts = boundary_table
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's segment encodings, concatenated in order."""
        segments, offsets = split_segments(texts, self._cuts)
        dict_array = segments.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[offsets])

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self._lists = pa.array([], pa.list_(pa.int32()))

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        if self._hashes.nbytes + self._places.nbytes + self._lists.nbytes > CACHE_BYTES:
            self._forget()
        hashes = hash_strings(segments)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]
        cache_indices = np.empty(len(order), np.int32)
        cache_indices[order[is_cached]] = self._places[positions[is_cached]]
        if len(misses := order[~is_cached]):
            cache_indices[misses] = len(self._lists) + np.arange(len(misses))
            encoded = self._encode(
                segments.take(misses).to_numpy(zero_copy_only=False).tolist()
            )
            self._lists = pa.concat_arrays([self._lists, encoded])
            self._hashes = np.insert(
                self._hashes, positions[~is_cached], hashes[~is_cached]
            )
            self._places = np.insert(
                self._places, positions[~is_cached], cache_indices[misses]
            )
        return self._lists.take(cache_indices)
