"""Wavelet matrix: a sequence of ids stored as bit planes that can be queried without decoding.

Plane 0 holds the most significant bit of every id. Before each subsequent plane, the ids are stably
partitioned by the previous bit ("The wavelet matrix", 2015). Rank maps a position to the next plane
and select maps it back, so every operation takes one step per bit of an id.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

# Planes are reordered in chunks of this many ids so that each chunk fits in the CPU cache.
_RUN = 2**16


class BitPlane:
    """A rank/select bit vector of ``length`` bits, packed into little-endian 64-bit words."""

    def __init__(self, content, length: int):
        self.length = length
        self.words = np.frombuffer(content, "<u8")
        self.zeros = length - int(np.bitwise_count(self.words).sum(dtype=np.int64))

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Pack a boolean array, padded to allow a rank query at position ``len(bits)``."""
        packed = np.packbits(bits, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(bits) // 64 + 1), b"\0"), len(bits))

    @cached_property
    def _before_word(self) -> np.ndarray:
        """Lazily built rank directory: the number of zeros and ones before each word."""
        counts = np.bitwise_count(self.words)
        ones = np.cumsum(counts, dtype=np.int64) - counts
        return np.stack([64 * np.arange(len(ones)) - ones, ones]).astype(np.uint32)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        rank_in_word = np.bitwise_count(self.words[positions >> 6] & mask)
        return self._before_word[1, positions >> 6].astype(np.int64) + rank_in_word

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        word_ranks = self._before_word[bit]
        word_idx = (
            np.searchsorted(word_ranks, ranks.astype(np.uint32), side="right") - 1
        )
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        cum_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_idx + np.argmax(
            cum_counts > (ranks - word_ranks[word_idx])[:, None], axis=1
        )

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the next-plane index of the first matching bit at or after each position."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the permutation to the next plane as (chunk, positions in chunk, target slice)."""
        bits = np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        )
        offsets = [0, self.zeros]
        for start in range(0, self.length, _RUN):
            chunk = slice(start, start + _RUN)
            for bit in (0, 1):
                positions = np.flatnonzero(bits[chunk] == bit)
                yield chunk, positions, slice(
                    offsets[bit], offsets[bit] + len(positions)
                )
                offsets[bit] += len(positions)


class WaveletMatrix:
    """A sequence of ids in the range ``[0, 2 ** len(planes))``."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes
        self.length = planes[0].length
        self._id_type = np.min_scalar_type(2 ** len(planes) - 1)

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from non-negative ids, with one plane per bit of the largest id."""
        bit_width = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.min_scalar_type(2**bit_width - 1))
        planes, buffer = [], np.empty_like(ids)
        for shift in reversed(range(bit_width)):
            planes.append(BitPlane.of(ids & (1 << shift) != 0))
            for chunk, positions, target in planes[-1].moves():
                ids[chunk].take(positions, out=buffer[target], mode="wrap")
            ids, buffer = buffer, ids
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Decode the full sequence in one pass per plane."""
        ids = np.zeros(self.length, self._id_type)
        buffer = np.empty(self.length, self._id_type)
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            for chunk, positions, source in plane.moves():
                buffer[chunk][positions] = ids[source]
            ids, buffer = buffer, ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of ``token_id``."""
        start, end = self._bottom_range(token_id)
        return int(end - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._bottom_range(token_id))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _bottom_range(self, token_id: int) -> np.ndarray:
        """Return the range of ``token_id`` after the last plane, where equal ids are contiguous."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 2 ** len(self.planes) else 0]
        )
        for plane, shift in zip(
            self.planes, reversed(range(len(self.planes))), strict=True
        ):
            bounds = plane.descend(token_id >> shift & 1, bounds)
        return bounds
