"""Batch word tokenization. Words are delimited by ASCII whitespace (space and U+0009 to U+000D)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]"

# Odd bases for two polynomial hashes: one fingerprints a window, the other assigns its bucket.
NAME_BASE = 0xD1342543DE82EF95
BUCKET_BASE = 0xF1357AEA2E62A9C5


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text."""
    data, offsets = text_bytes(texts)
    in_word = _is_word_byte(data)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(in_word & after_boundary[:-1]), offsets))
    )


def extract_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    """Return the original text of each ``[start, end)`` word span, with trailing whitespace."""
    data = text.encode()
    boundaries = np.flatnonzero(
        np.diff(_is_word_byte(np.frombuffer(data, np.uint8)), prepend=False)
    )
    word_starts = np.append(boundaries[::2], len(data))
    byte_spans = word_starts.take(np.array(spans, np.int64).reshape(-1, 2), mode="clip")
    return [data[start:end].decode() for start, end in byte_spans.tolist()]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = NAME_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash modulo 2**64 of each ``values[start:end]``, in O(1) per range."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        pow(base, -1, 2**64), len(values)
    )[starts]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, in order. ``codes`` indexes into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        num_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(encoded.dictionary, codes[is_word], offsets - num_empty_before)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, ngram_size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return lengths_to_row_indices(ngram_counts), concat_ranges(
            self.offsets[:-1], ngram_counts
        )
