"""Count shared authors between two blocks of product families within a single task.

Each author has an adjacency list per block, holding the indices of the families they reviewed.
A regular author adds one to every pair in the cross product of their two lists. A prolific author
would generate too many pairs, so families with the same prolific authors form an equivalence class.
Within a class, those sharing no regular author with a given family rank by audience size alone.
Prolific authors are therefore paired only with the smallest few families of each class, and the
remaining families reuse that count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PARTNERS_SCHEMA = "a string, b string, shared bigint, jaccard double"
MIN_SHARED_AUTHORS = 2

# Approximate number of pairs per batch. One family can add as many as the adjacency lists hold.
_PAIRS_AT_ONCE = 500_000


@dataclass(frozen=True)
class _Block:
    """Family names and audience sizes, plus the author and family index of each review."""

    names: pa.Array
    sizes: np.ndarray
    authors: np.ndarray
    families: np.ndarray


def _block(adjacency: pa.Table, families: pa.Table, side: str) -> _Block:
    members = families.filter(families[side]).sort_by("number")
    lengths = pc.list_value_length(adjacency[side]).to_numpy()
    authors = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    family_indices = pc.list_flatten(adjacency[side]).to_numpy()
    return _Block(
        members["family"].combine_chunks(),
        members["size"].to_numpy(),
        authors,
        family_indices,
    )


def _places(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal ``keys``."""
    rows = np.arange(len(keys[0]))
    is_run_start = np.any([key != np.roll(key, 1) for key in keys], axis=0)
    return rows - np.maximum.accumulate(rows * is_run_start)


def _rank_within_classes(
    block: _Block, is_prolific: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each family's rank in its class by size and name, and that class's first family."""
    authors, author_indices = np.unique(block.authors[is_prolific], return_inverse=True)
    author_hashes = np.random.default_rng(0).integers(
        2**64, size=(len(authors), 2), dtype=np.uint64
    )
    fingerprints = np.zeros((len(block.sizes), 2), np.uint64)
    np.bitwise_xor.at(
        fingerprints, block.families[is_prolific], author_hashes[author_indices]
    )
    order = np.lexsort((block.sizes, *fingerprints.T))
    inverse_order = np.argsort(order)
    ranks = _places(*fingerprints[order].T)[inverse_order]
    return ranks, order[inverse_order - ranks]


def _iter_packed_pairs(
    left: _Block, authors: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield sorted batches of ``family << 32 | target``, with one entry per shared author.

    A family is never split across batches.
    """
    lengths = np.bincount(authors, minlength=left.authors[-1] + 1)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(left.families)
    pair_counts = np.bincount(left.families, lengths[left.authors])
    batch_ids = (np.cumsum(pair_counts) - pair_counts) // _PAIRS_AT_ONCE
    for rows in np.split(
        order, np.flatnonzero(np.diff(batch_ids[left.families[order]])) + 1
    ):
        batch_authors = left.authors[rows]
        counts = lengths[batch_authors]
        indices = np.repeat(starts[batch_authors] - np.cumsum(counts) + counts, counts)
        indices += np.arange(len(indices))
        yield np.sort(
            np.repeat(left.families[rows].astype(np.int64) << 32, counts)
            | targets[indices]
        )


def _iter_top_partners(
    left: _Block, right: _Block, count: int, prolific_threshold: int
) -> Iterator[pa.Table]:
    """Yield the top ``count`` partners in ``right`` for each family in ``left``."""
    is_prolific = np.bincount(right.authors)[right.authors] > prolific_threshold
    ranks, representatives = _rank_within_classes(right, is_prolific)
    # Keep count + 1 families per class, because self-pairs are excluded.
    is_top_ranked = ranks <= count
    should_pair = ~is_prolific | is_top_ranked[right.families]
    targets = right.families.astype(np.int64) << 1 | is_prolific
    for packed in _iter_packed_pairs(
        left, right.authors[should_pair], targets[should_pair]
    ):
        starts = np.flatnonzero(np.diff(packed >> 1, prepend=-1))
        shared = np.diff(starts, append=len(packed))
        pairs = packed[starts]
        a, b = pairs >> 32, (pairs & 0xFFFFFFFF) >> 1
        reuses_count = ~is_top_ranked[b]
        lookup_keys = a[reuses_count] << 32 | representatives[b[reuses_count]] << 1 | 1
        shared[reuses_count] += packed.searchsorted(
            lookup_keys + 1
        ) - packed.searchsorted(lookup_keys)

        is_related = (shared >= MIN_SHARED_AUTHORS) & ((a != b) | (left is not right))
        a = a[is_related]
        b = b[is_related]
        shared = shared[is_related]
        jaccard = shared / (left.sizes[a] + right.sizes[b] - shared)
        top_k = np.lexsort((-jaccard, a))[_places(a) < count]
        names = {"a": left.names.take(a[top_k]), "b": right.names.take(b[top_k])}
        yield pa.table({**names, "shared": shared[top_k], "jaccard": jaccard[top_k]})


def find_top_partners(
    adjacency: pa.Table, families: pa.Table, count: int, prolific_threshold: int
) -> pa.Table:
    """Return each family's top ``count`` partners in the other block, by Jaccard similarity.

    ``adjacency`` holds each author's family lists for the ``low`` and ``high`` blocks. In
    ``families``, the same two columns flag block membership, and ``number`` follows name order.
    The two blocks may be the same.
    """
    if not adjacency.num_rows:
        return pa.table({})
    low = _block(adjacency, families, "low")
    if families["low"].equals(families["high"]):
        directions = [(low, low)]
    else:
        high = _block(adjacency, families, "high")
        directions = [(low, high), (high, low)]
    return pa.concat_tables(
        table
        for left, right in directions
        for table in _iter_top_partners(left, right, count, prolific_threshold)
    )
