"""The document-shingle incidence matrix of a corpus, with identical columns merged.

Shingles that occur in exactly the same documents are merged into one *column*, weighted by the
shingle count. Shingles unique to one document are only counted. Overlaps remain exact, while two
near-duplicates that share a thousand shingles usually reduce to one entry each.

Within a batch, each shingle's posting list (the documents that contain it) is identified by a
``holder`` ID, and only that ID is shuffled to the shingle's bucket. Even a shingle found in a third
of all documents therefore costs one record per batch. The bucket derives each column ID from its
posting list IDs and sends the resulting entries back to the source batches.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsift.llm.arrays import (
    group_indices_by_key,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    splitmix64,
    to_list_array,
)
from starsift.llm.exchange import Exchange, RecordType, combine_packets
from starsift.llm.jobs import row_key, store, to_struct, sanitize_text
from starsift.llm.words import BUCKET_BASE, Words, rolling_hashes

_SHINGLE_RECORD = RecordType(
    "shingle", name=np.uint64, batch=np.int64, holder=np.int32, members=np.int32
)
_MEMBER_RECORD = RecordType("member", batch=np.int64, holder=np.int32, row=np.int32)
_DOCUMENT_RECORD = RecordType(
    "document",
    batch=np.int64,
    id=np.int64,
    hash=np.int64,
    unnamed=np.bool_,
    size=np.int64,
)
_ENTRY_RECORD = RecordType(
    "entry",
    batch=np.int64,
    holder=np.int32,
    column=np.int64,
    frequency=np.int64,
    weight=np.int32,
)

_MATRIX_SCHEMA = """
    doc_id long, key struct<id: long, hash: long>, n_shingles long, n_shared long,
    columns array<long>, weights array<int>, prefix array<struct<column: long, frequency: long>>
"""


def _build_shingle_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Build an inverted index of the distinct shingles in a batch.

    Returns the shingle hashes, bucket hashes, document counts and flattened posting lists.
    """
    words = Words.of(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    rows, starts = words.windows(widths)
    word_hashes = words.hashes()
    ends = starts + widths[rows]
    shingle_hashes = rolling_hashes(word_hashes, starts, ends)
    order, group_starts, counts = group_indices_by_key(shingle_hashes)
    postings = np.sort(lengths_to_row_indices(counts) << 32 | rows[order])
    postings = postings[find_runs(postings)[0]]
    unique_idx = order[group_starts]
    bucket_hashes = rolling_hashes(word_hashes, starts, ends, BUCKET_BASE)
    return (
        shingle_hashes[unique_idx],
        bucket_hashes[unique_idx],
        find_runs(postings >> 32)[1],
        postings & 0xFFFFFFFF,
    )


def _emit_shingles(
    exchange: Exchange, width: int, docs: pa.RecordBatch, batch: int
) -> Iterator[pa.RecordBatch]:
    """Emit the shingle, member and document records of a batch.

    A posting list ID below the row count is the index of a single row. Higher IDs identify
    multi-row lists, whose rows are emitted as member records.
    """
    shingle_hashes, bucket_hashes, doc_counts, rows = _build_shingle_postings(
        docs["text"], width
    )
    starts = lengths_to_offsets(doc_counts)[:-1]
    list_ids = rows[starts]
    shared_idx = np.flatnonzero(doc_counts > 1)
    row_hashes = splitmix64(
        rows[concat_ranges(starts[shared_idx], doc_counts[shared_idx])]
    )
    signatures = np.add.reduceat(
        row_hashes, lengths_to_offsets(doc_counts[shared_idx])[:-1]
    )
    _, unique_idx, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    list_ids[shared_idx] = len(docs) + group_ids
    yield exchange.pack(
        _SHINGLE_RECORD,
        bucket_hashes,
        name=shingle_hashes,
        batch=batch,
        holder=list_ids,
        members=doc_counts,
    )

    batch_hash = splitmix64(np.array([batch]))
    unique_idx = shared_idx[unique_idx]
    member_rows = rows[concat_ranges(starts[unique_idx], doc_counts[unique_idx])]
    member_list_ids = len(docs) + lengths_to_row_indices(doc_counts[unique_idx])
    yield exchange.pack(
        _MEMBER_RECORD,
        batch_hash.repeat(len(member_rows)),
        batch=batch,
        holder=member_list_ids,
        row=member_rows,
    )
    yield exchange.pack(
        _DOCUMENT_RECORD,
        batch_hash.repeat(len(docs)),
        batch=batch,
        id=docs["key"].field("id").to_numpy(),
        hash=docs["key"].field("hash").to_numpy(),
        unnamed=docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        size=np.bincount(rows, minlength=len(docs)),
    )


def _assign_column_ids(exchange: Exchange, parcels: pa.Table) -> pa.Table:
    shingles = _SHINGLE_RECORD.unpack(parcels)
    order, starts, counts = group_indices_by_key(shingles["name"])
    frequencies = np.add.reduceat(shingles["members"][order], starts, dtype=np.int64)
    is_shared = frequencies > 1
    shingles = shingles[order[np.repeat(is_shared, counts)]]
    counts = counts[is_shared]
    frequencies = frequencies[is_shared]

    list_hashes = splitmix64(
        splitmix64(shingles["batch"]) + shingles["holder"].astype(np.uint64)
    )
    column_ids = np.repeat(
        splitmix64(np.add.reduceat(list_hashes, lengths_to_offsets(counts)[:-1])),
        counts,
    )
    order, starts, weights = group_indices_by_key(column_ids + list_hashes)
    unique_idx = order[starts]
    entries = exchange.pack(
        _ENTRY_RECORD,
        splitmix64(shingles["batch"][unique_idx]),
        batch=shingles["batch"][unique_idx],
        holder=shingles["holder"][unique_idx],
        column=column_ids[unique_idx].view(np.int64),
        frequency=np.repeat(frequencies, counts)[unique_idx],
        weight=weights,
    )
    return combine_packets(
        entries, _MEMBER_RECORD.among(parcels), _DOCUMENT_RECORD.among(parcels)
    )


def _entries_by_row(
    entries: np.ndarray, members: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum entry weights across buckets and expand posting lists to rows, rarest column first."""
    entries = entries[np.lexsort((entries["column"], entries["holder"]))]
    starts, _ = find_runs(entries["holder"], entries["column"])
    weights = np.add.reduceat(entries["weight"], starts)
    entries = entries[starts]
    entries["weight"] = weights

    list_ids = np.append(np.arange(row_count), members["holder"])
    entry_starts, entry_ends = np.searchsorted(
        entries["holder"], [list_ids, list_ids + 1]
    )
    rows = np.repeat(
        np.append(np.arange(row_count), members["row"]), entry_ends - entry_starts
    )
    entries = entries[concat_ranges(entry_starts, entry_ends - entry_starts)]
    order = np.lexsort(
        (entries["column"], -entries["weight"], entries["frequency"], rows)
    )
    return rows[order], entries[order]


def _build_batch_rows(
    threshold: Fraction, docs: np.ndarray, members: np.ndarray, entries: np.ndarray
) -> pa.Table:
    rows, entries = _entries_by_row(entries, members, len(docs))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(docs)))
    n_shared = row_sums(entries["weight"], offsets)
    min_overlap = -(-docs["size"] * threshold.numerator // threshold.denominator)
    cumulative_weight = lengths_to_offsets(entries["weight"])
    suffix_weight = cumulative_weight[offsets[1:]][rows] - cumulative_weight[:-1]

    def filter_entries(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return entries[mask], lengths_to_offsets(mask)[offsets]

    candidate_entries, candidate_offsets = filter_entries(
        (n_shared >= min_overlap)[rows]
    )
    prefix, prefix_offsets = filter_entries(suffix_weight >= min_overlap[rows])
    prefix = to_struct(
        column=prefix["column"].copy(), frequency=prefix["frequency"].copy()
    )
    return pa.table(
        {
            "doc_id": pa.array(docs["id"].copy(), mask=docs["unnamed"].copy()),
            "key": to_struct(id=docs["id"].copy(), hash=docs["hash"].copy()),
            "n_shingles": docs["size"].copy(),
            "n_shared": n_shared,
            "columns": to_list_array(
                candidate_entries["column"].copy(), candidate_offsets
            ),
            "weights": to_list_array(
                candidate_entries["weight"].copy(), candidate_offsets
            ),
            "prefix": to_list_array(prefix, prefix_offsets),
        }
    )


def _assemble_rows(threshold: Fraction, parcels: pa.Table) -> pa.Table:
    unpacked = [
        record_type.unpack(parcels)
        for record_type in (_DOCUMENT_RECORD, _MEMBER_RECORD, _ENTRY_RECORD)
    ]
    return pa.concat_tables(
        _build_batch_rows(
            threshold, *(records[records["batch"] == batch] for records in unpacked)
        )
        for batch in np.unique(unpacked[0]["batch"])
    )


def incidence_matrix(
    docs: DataFrame, exchange: Exchange, width: int, threshold: Fraction
) -> DataFrame:
    """Build and materialize one matrix row per row of ``docs``, without shuffling the text.

    ``n_shared`` counts how many of a row's ``n_shingles`` also occur in other rows. These form its
    ``columns`` and ``weights``, sorted by ascending frequency in a globally consistent order. Any
    two rows with similarity of at least ``threshold`` share a ``prefix`` column. All three arrays
    are empty for a row with too few shared shingles to reach ``threshold`` with any other row.
    """
    texts = docs.select(
        "doc_id", row_key("text").alias("key"), sanitize_text().alias("text")
    )
    shingles = exchange.send(texts, partial(_emit_shingles, exchange, width))
    entries = exchange.receive(shingles, partial(_assign_column_ids, exchange))
    return store(
        exchange.receive(entries, partial(_assemble_rows, threshold), _MATRIX_SCHEMA)
    )
