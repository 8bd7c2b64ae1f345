"""Compute overlaps between two row blocks as one tile of a blocked sparse matrix product."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import (
    from_list_array,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)

LINKS_SCHEMA = "node long, root long, n_links long"

# Dense multiplication is cheaper for columns that contribute to more than this fraction of a tile.
_DENSITY_THRESHOLD = 1 / 512
_PANEL_COLUMNS = 1024
_TILES_PER_BATCH = 256


class _Block(NamedTuple):
    """A block of sparse matrix rows in coordinate (COO) format, sorted by column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    def only(self, column_mask: np.ndarray) -> "_Block":
        """Select the columns in ``column_mask`` and reindex them from 0."""
        mask = column_mask[self.columns]
        return _Block(
            self.height, self.rows[mask], np.cumsum(column_mask)[self.columns[mask]] - 1
        )

    def panel(self, start: int, width: int) -> np.ndarray:
        """Return ``width`` consecutive columns from ``start`` as a dense matrix."""
        cells = slice(*np.searchsorted(self.columns, [start, start + width]))
        panel = np.zeros((self.height, width))
        panel[self.rows[cells], self.columns[cells] - start] = 1
        return panel


def _sparse_product(left: _Block, right: _Block, weights: np.ndarray) -> np.ndarray:
    starts, ends = np.searchsorted(right.columns, [left.columns, left.columns + 1])
    counts = ends - starts
    cells = (
        np.repeat(left.rows * right.height, counts)
        + right.rows[concat_ranges(starts, counts)]
    )
    sums = np.bincount(
        cells, np.repeat(weights[left.columns], counts), left.height * right.height
    )
    return sums.reshape(left.height, right.height)


def _dense_product(left: _Block, right: _Block, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros((left.height, right.height))
    for start in range(0, len(weights), _PANEL_COLUMNS):
        scale = weights[start : start + _PANEL_COLUMNS]
        sums += (left.panel(start, len(scale)) * scale) @ right.panel(
            start, len(scale)
        ).T
    return sums


def compute_overlaps(
    rows: pa.RecordBatch, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Sum the weights of the shared columns for every pair of left and right rows."""
    column_ids, offsets = from_list_array(rows["columns"])
    order = np.argsort(column_ids)
    starts, counts = find_runs(column_ids[order])
    weights = from_list_array(rows["weights"])[0][order[starts]]
    col_indices = lengths_to_row_indices(counts)
    row_indices = lengths_to_row_indices(np.diff(offsets))[order]

    def build_block(row_mask: np.ndarray) -> _Block:
        mask = row_mask[row_indices]
        return _Block(
            int(row_mask.sum()),
            np.cumsum(row_mask)[row_indices[mask]] - 1,
            col_indices[mask],
        )

    left = build_block(left_mask)
    right = build_block(right_mask)
    pair_counts = np.bincount(left.columns, minlength=len(weights))
    pair_counts *= np.bincount(right.columns, minlength=len(weights))
    is_dense = pair_counts > _DENSITY_THRESHOLD * left.height * right.height
    sums = np.zeros((left.height, right.height))
    for multiply, column_mask in (_dense_product, is_dense), (
        _sparse_product,
        ~is_dense & (pair_counts > 0),
    ):
        if column_mask.any():
            sums += multiply(
                left.only(column_mask), right.only(column_mask), weights[column_mask]
            )
    return sums.astype(np.int64)


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _build_tile_spanning_forest(
    rows: pa.RecordBatch, low: int, high: int, threshold: Fraction
) -> np.ndarray:
    """Return a spanning forest of a tile's linked rows, keeping output linear in the row count."""
    blocks, nodes, sizes, copies = (
        rows[name].to_numpy() for name in ("block", "node", "n_shingles", "copies")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    # Jaccard similarity is at least p/q exactly when overlap * (p + q) >= p * (size_a + size_b).
    p, q = threshold.as_integer_ratio()
    bound = p * (sizes[left, None] + sizes[right])
    is_linked = compute_overlaps(rows, blocks == low, blocks == high) * (p + q) >= bound
    src, dst = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = left[src], right[dst]
    n_links = np.bincount(src, copies[dst], len(rows)) + np.bincount(
        dst, copies[src], len(rows)
    )
    roots = nodes[_label_components(len(rows), src, dst)]
    return np.stack([nodes, roots, n_links.astype(np.int64)])[:, n_links > 0]


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        lows = batch["low"].to_numpy()
        highs = batch["high"].to_numpy()
        for start, length in zip(*find_runs(lows, highs), strict=True):
            yield (lows[start], highs[start]), batch.slice(start, length)


def link_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the tiles' spanning forests in batches. Input must be sorted by tile and node."""
    forests = (
        _build_tile_spanning_forest(
            pa.concat_batches([part for _, part in parts]), *tile, threshold
        )
        for tile, parts in groupby(_split_batches_by_tile(batches), itemgetter(0))
    )
    for forest_batch in batched(forests, _TILES_PER_BATCH):
        columns = np.ascontiguousarray(np.hstack(forest_batch))
        yield pa.record_batch(list(columns), ["node", "root", "n_links"])
