"""Vectorized Viterbi segmentation of words into vocabulary pieces, implemented in numpy.

Words of equal length are processed as a batch, one character position at a time. The hashes of all
substrings ending at that position are looked up in the sorted piece keys, and a vectorized argmax
selects the best final piece, which also serves as the backpointer.

For a unigram vocabulary, the best path has the highest total score. BPE scores are merge
priorities, so maximizing their sum would produce token ids that no model was trained on. Instead,
we use the fact that a sequence is the BPE encoding if and only if every adjacent pair re-encodes
to the same two pieces. Transitions that fail this check score -inf, leaving a single valid path.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.arrays import (
    group_indices_by_key,
    lengths_to_offsets,
    splitmix64,
    to_list_array,
)
from starsift.llm.words import NAME_BASE

# Unknown characters score this much below the lowest-scoring piece, matching SentencePiece.
_UNKNOWN_PENALTY = 10

_BATCH_CHARS = 2**17
_PAIR_CACHE_SIZE = 2**21 - 9
_NO_END = -1

# The stride is a multiple of most short periods, so windows over a repeating pattern stay aligned.
_STRIDE, _OVERLAP = 1680, 120


def _character_hashes(text: str) -> np.ndarray:
    return splitmix64(np.frombuffer(text.encode("utf-32-le"), np.uint32))


class PieceIndex:
    """Hash index of vocabulary pieces. The sentinel id ``absent`` (last id + 1) marks a miss."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self.absent = len(scores)
        self.longest = max(map(len, pieces))
        ids = np.array(list(pieces.values()))
        self.scores = np.full(self.absent + 1, -np.inf)
        self.scores[ids] = scores[ids]
        self.lengths = np.ones(self.absent + 1, np.int64)
        self.lengths[ids] = list(map(len, pieces))

        char_hashes = _character_hashes("".join(pieces))
        offsets = lengths_to_offsets(self.lengths[ids])
        self._shifts = np.uint64(NAME_BASE) ** self.lengths.astype(np.uint64)
        self._hashes = np.zeros(self.absent + 1, np.uint64)
        for pos in range(self.longest):
            active = self.lengths[ids] > pos
            self._hashes[ids[active]] *= np.uint64(NAME_BASE)
            self._hashes[ids[active]] += char_hashes[offsets[:-1][active] + pos]
        self._sorted_ids = ids[np.argsort(self._hashes[ids])]
        self._keys = self._hashes[self._sorted_ids]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``absent`` if there is no match."""
        slots = np.searchsorted(self._keys[:-1], hashes)
        return np.where(
            self._keys[slots] == hashes, self._sorted_ids[slots], self.absent
        )

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id for the concatenation of each (left, right) pair."""
        return self.find(self._hashes[left] * self._shifts[right] + self._hashes[right])


class MergeOrder:
    """The BPE merge sequence of each piece, used to check which pieces can be adjacent."""

    def __init__(self, pieces: Mapping[str, int], index: PieceIndex):
        self._index = index
        shape = (index.absent + 1, index.longest)
        # Per piece and merge step: the first and last symbols, and the priority of the next merge.
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._priority = np.full(shape, -np.inf, np.float32)
        self.is_buildable = np.zeros(index.absent + 1, bool)
        priorities = {
            piece: float(index.scores[piece_id]) for piece, piece_id in pieces.items()
        }
        for piece, piece_id in pieces.items():
            if all(character in pieces for character in piece):
                self._replay(piece_id, list(piece), pieces, priorities)

    def _replay(
        self, piece_id: int, symbols: list[str], ids: Mapping, priorities: Mapping
    ) -> None:
        for step in range(len(symbols)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            merges = [a + b for a, b in pairwise(symbols)]
            best_merge = max(
                filter(ids.__contains__, merges), key=priorities.get, default=None
            )
            if best_merge is None:
                break
            pos = merges.index(best_merge)
            symbols[pos : pos + 2] = [best_merge]
            self._priority[piece_id, step] = priorities[best_merge]
        self.is_buildable[piece_id] = len(symbols) == 1

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache of recently checked pairs, with each result in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair back into the same two pieces."""
        pair_keys = left.astype(np.int64) * len(self.is_buildable) + right
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if (misses := entries >> 1 != pair_keys).any():
            entries[misses] = pair_keys[misses] << 1 | self._race(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _race(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order and check that none crosses the boundary."""
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_idx = left * self._index.longest
        right_idx = right * self._index.longest
        while len(active):
            cross_ids = self._index.joined(
                self._last.take(left_idx), self._first.take(right_idx)
            )
            cross_priority = self._index.scores[cross_ids]
            left_priority = self._priority.take(left_idx)
            right_priority = self._priority.take(right_idx)
            crossed = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            is_valid[active[crossed]] = False
            pending = ~crossed & (np.maximum(left_priority, right_priority) > -np.inf)
            merge_left = (left_priority >= right_priority)[pending]
            active = active[pending]
            left_idx = left_idx[pending] + merge_left
            right_idx = right_idx[pending] + ~merge_left
        return is_valid


class Segmenter:
    """Segments words into token ids using ``pieces``, a mapping from piece to id.

    Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes, or to
    ``unknown`` if ``byte_ids`` is None.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown: int,
        byte_ids: np.ndarray | None,
        by_merges: bool,
    ):
        self._index = PieceIndex(pieces, scores)
        self._merges = MergeOrder(pieces, self._index) if by_merges else None
        self._unknown, self._byte_ids = unknown, byte_ids
        self._gains = self._index.scores.copy()
        if self._merges:
            self._gains[~self._merges.is_buildable] = -np.inf
        self._gains[unknown] = scores[list(pieces.values())].min() - _UNKNOWN_PENALTY

    def __call__(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        order, starts, counts = group_indices_by_key(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        results = []
        for start, end in zip(starts, starts + counts, strict=True):
            batch_size = max(1, _BATCH_CHARS // len(words[order[start]]))
            for offset in range(start, end, batch_size):
                batch = [
                    words[i]
                    for i in order[offset : min(offset + batch_size, end)].tolist()
                ]
                results.append(self._equally_long(batch))
        return pa.concat_arrays(results).take(np.argsort(order))

    def _equally_long(self, words: list[str]) -> pa.ListArray:
        text = "".join(words)
        char_hashes = _character_hashes(text).reshape(len(words), -1)
        if self._merges and len(words[0]) > 2 * _STRIDE:
            paths = np.array(list(map(self._search_in_windows, char_hashes)))
        else:
            paths = self._search(char_hashes)
        is_end = paths != _NO_END
        ids = paths[is_end]
        offsets = lengths_to_offsets(is_end.sum(axis=1))
        is_unknown = ids == self._unknown
        if self._byte_ids is None or not is_unknown.any():
            return to_list_array(ids, offsets)
        unknown_bytes = [
            text[pos].encode() for pos in np.flatnonzero(is_end)[is_unknown].tolist()
        ]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[is_unknown] = list(map(len, unknown_bytes))
        ids = np.repeat(ids, token_counts)
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(b"".join(unknown_bytes), np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def _search(self, char_hashes: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each position in a batch of equal-length words."""
        return self._backward(self._forward(char_hashes))

    def _search_in_windows(self, word: np.ndarray) -> np.ndarray:
        """Segment one very long word as batches of overlapping windows.

        Each window is spliced onto the current path at a piece they share. All adjacent pairs
        remain valid, so the result is the exact BPE encoding. If a window shares no piece, the
        windows restart at a piece boundary. If that also fails, the whole word is searched at once.
        """
        path = np.full(len(word), _NO_END, np.int32)
        path_end = window_size = _STRIDE + _OVERLAP
        path[:window_size] = self._search(word[None, :window_size])[0]
        while (prev_end := path_end) < len(word):
            start = path_end - _OVERLAP
            while path[start - 1] == _NO_END:
                start -= 1
            windows = sliding_window_view(
                word[start:], min(window_size, len(word) - start)
            )
            for window_path in self._search(windows[:_BATCH_CHARS:_STRIDE]):
                overlap = path[start:path_end]
                matches = np.flatnonzero(
                    (overlap == window_path[: len(overlap)]) & (overlap != _NO_END)
                )
                if not len(matches):
                    break
                path_end = start + len(window_path)
                path[start + matches[0] : path_end] = window_path[matches[0] :]
                start += _STRIDE
            if path_end == prev_end:
                return self._search(word[None])[0]
        return path

    def _forward(self, char_hashes: np.ndarray) -> np.ndarray:
        """Compute backpointers: the last piece on the best path to each position of each word."""
        num_words, length = char_hashes.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        backpointers = np.full((num_words, length + 1), self._unknown, np.int32)
        substring_hashes = np.zeros((num_words, length), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(0, end - self._index.longest), end)
            hashes = substring_hashes[:, starts]
            hashes *= np.uint64(NAME_BASE)
            hashes += char_hashes[:, end - 1, None]
            pieces = self._index.find(hashes)
            char_pieces = pieces[:, -1]
            char_pieces[char_pieces == self._index.absent] = self._unknown
            scores = best_scores[:, starts] + self._gains[pieces]
            if self._merges:
                self._forbid_merging_steps(scores, backpointers[:, starts], pieces)
            best_idx = scores.argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                scores[rows, best_idx],
                pieces[rows, best_idx],
            )
        return backpointers

    def _forbid_merging_steps(
        self, scores: np.ndarray, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> None:
        transitions = np.nonzero(
            self._merges.is_buildable[pieces] & (prev_pieces != self._unknown)
        )
        allowed = self._merges.stay_apart(prev_pieces[transitions], pieces[transitions])
        scores[transitions[0][~allowed], transitions[1][~allowed]] = -np.inf

    def _backward(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each word, keeping only the pieces on the best path."""
        paths = np.full_like(backpointers, _NO_END)
        rows = np.arange(len(backpointers))
        positions = np.full(len(backpointers), backpointers.shape[1] - 1)
        while len(rows):
            pieces = paths[rows, positions] = backpointers[rows, positions]
            positions = positions - self._index.lengths[pieces]
            rows = rows[positions > 0]
            positions = positions[positions > 0]
        return paths[:, 1:]
