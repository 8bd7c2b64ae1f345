"""Assign source blocks to the slots of a mix. Any task can compute any part independently."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import lengths_to_row_indices, concat_ranges, splitmix64

SLOTS_SCHEMA = "shard long, slot long, stream int, epoch long, block long, length long"

# Each round of shards is sampled by a single task and has the exact source proportions.
_SHARDS_PER_ROUND = 64
_FEISTEL_ROUNDS = 6


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def draw_counts(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``available``, resampling draws that exceed it."""
    counts = np.zeros_like(available)
    while unfilled := num_slots - counts.sum():
        remaining = available - counts
        active_sources = np.flatnonzero(remaining)
        sampled = rng.multinomial(unfilled, remaining[active_sources] / remaining.sum())
        counts[active_sources] += np.minimum(sampled, remaining[active_sources])
    return counts


class Schedule:
    """Slot schedule that samples ``quotas[i]`` words from each stream of ``sizes[i]`` words.

    Each epoch reads a stream's full blocks in permuted order, then its trailing partial block. The
    final slot of a stream is truncated to match the quota exactly.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = np.array(sizes, np.int64)
        self.quotas = np.array(quotas, np.int64)
        self.block_words, self.seed = block_words, seed
        self.epoch_blocks = -(-self.sizes // block_words)
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        self.draws = epochs * self.epoch_blocks - (-remainder // block_words)
        self.shards = -(-int(self.draws.sum()) // shard_blocks)
        self.rounds = -(-self.shards // _SHARDS_PER_ROUND)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch of slots per shard for each round id in ``batches``."""
        for batch in batches:
            for round_id in batch["id"].to_pylist():
                yield from self._round(round_id)

    def _drawn_before(self, shard: int) -> np.ndarray:
        """Return the number of blocks drawn from each stream before ``shard``.

        Each stream has its own rounding offset so that small streams are not all scheduled last.
        """
        quotient, remainder = np.divmod(self.draws, self.shards)
        offsets = splitmix64(np.arange(len(remainder))) % np.uint64(self.shards)
        return (
            quotient * shard
            + (remainder * shard + offsets.astype(np.int64)) // self.shards
        )

    def _round(self, round_id: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([self.seed, round_id])
        start = round_id * _SHARDS_PER_ROUND
        end = min((round_id + 1) * _SHARDS_PER_ROUND, self.shards)
        drawn = self._drawn_before(start)
        limit = self._drawn_before(end)
        for shard in range(start, end):
            available = limit - drawn
            counts = draw_counts(rng, int(available.sum()) // (end - shard), available)
            streams = lengths_to_row_indices(counts)
            slot_columns = {
                "shard": np.full(len(streams), shard),
                "slot": rng.permutation(len(streams)),
                "stream": streams.astype(np.int32),
            }
            yield pa.record_batch(
                slot_columns | self._blocks(streams, concat_ranges(drawn, counts))
            )
            drawn = drawn + counts

    def _blocks(
        self, streams: np.ndarray, draw_indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        sizes = self.sizes[streams]
        epochs, steps = np.divmod(draw_indices, self.epoch_blocks[streams])
        full_blocks = sizes // self.block_words
        keys = splitmix64(splitmix64(streams << 32 | epochs) + np.uint64(self.seed))
        blocks = steps.copy()
        is_full = steps < full_blocks
        blocks[is_full] = permute(steps[is_full], full_blocks[is_full], keys[is_full])
        remaining = (
            np.minimum(self.quotas[streams] - epochs * sizes, sizes)
            - steps * self.block_words
        )
        return {
            "epoch": epochs,
            "block": blocks,
            "length": np.minimum(remaining, self.block_words),
        }
