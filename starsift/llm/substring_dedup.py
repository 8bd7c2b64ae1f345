"""Deduplicate passages across documents using Rabin-Karp rolling hashes.

Every window of consecutive words is hashed. Each batch is deduplicated locally and emits only the
first occurrence of each window, so even a passage shared by a third of the corpus costs one record
per batch. Each bucket then finds the windows that occur in multiple documents, and a second shuffle
merges them into maximal intervals per document. The earliest document keeps the passage.

Windows are compared by a 64-bit hash within a bucket assigned by a second hash. Bucket size does
not grow with the corpus, so the false positive probability stays near 1e-13 per window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, struct

from starsift.llm.arrays import (
    group_indices_by_key,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_runs,
    splitmix64,
    to_list_array,
)
from starsift.llm.exchange import Exchange, RecordType, combine_packets
from starsift.llm.jobs import (
    apply_text_udf,
    store,
    to_struct,
    sanitize_text,
    unpack_with_text,
)
from starsift.llm.words import (
    BUCKET_BASE,
    Words,
    count_words,
    extract_spans,
    rolling_hashes,
)

WINDOW_WORDS = 50

_WINDOW_RECORD = RecordType("window", name=np.uint64, doc_id=np.int64, start=np.int32)
# Every window of the document that starts in ``[start, end)`` also occurs in an earlier document.
_REPEAT_RECORD = RecordType("repeat", doc_id=np.int64, start=np.int32, end=np.int32)
# A duplicate of the window at ``origin`` in the same document, removed only if that window is.
_SELF_REPEAT_RECORD = RecordType(
    "echo", doc_id=np.int64, start=np.int32, origin=np.int32
)


def _min_per_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each window, the minimum value among all windows with the same hash."""
    order, _, counts = group_indices_by_key(hashes)
    repeated = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    minima = values.copy()
    minima[repeated] = np.minimum.reduceat(
        values[repeated], lengths_to_offsets(counts)[:-1]
    ).repeat(counts)
    return minima


def _merge_intervals(
    doc_id: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping or adjacent intervals per document, sorted by document and start."""
    order = np.argsort(doc_id)
    # Shift each document into a disjoint range so that a single sweep handles all documents.
    shift = lengths_to_row_indices(find_runs(doc_id[order])[1]) << 32
    starts = np.sort(shift + start[order])
    ends = np.sort(shift + end[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > ends[:-1]
    return {
        "doc_id": doc_id[order][is_first],
        "start": (starts - shift)[is_first].astype(np.int32),
        "end": (ends - shift)[np.roll(is_first, -1)].astype(np.int32),
    }


def _pack_repeats(
    exchange: Exchange, doc_ids: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    repeats = _merge_intervals(doc_ids, starts, starts + 1)
    return exchange.pack(_REPEAT_RECORD, splitmix64(repeats["doc_id"]), **repeats)


def _hash_windows(
    exchange: Exchange, width: int, docs: pa.RecordBatch, _number: int
) -> Iterator[pa.RecordBatch]:
    """Hash a batch's windows and yield its repeat, self-repeat and first-occurrence records.

    The batch is sorted by ``doc_id``, so a window's first occurrence is in its earliest document.
    """
    words = Words.of(docs["text"])
    rows, flat_starts = words.windows(width)
    word_hashes = words.hashes()
    indices = np.arange(len(flat_starts))
    window_hashes = rolling_hashes(word_hashes, flat_starts, flat_starts + width)
    doc_ids = docs["doc_id"].to_numpy()[rows]
    starts = flat_starts - words.offsets[rows]
    origins = _min_per_hash(window_hashes, indices)
    is_first = origins == indices
    is_cross_doc_repeat = doc_ids[origins] < doc_ids
    yield _pack_repeats(
        exchange, doc_ids[is_cross_doc_repeat], starts[is_cross_doc_repeat]
    )

    is_self_repeat = ~is_first & ~is_cross_doc_repeat
    self_repeats = {"doc_id": doc_ids[is_self_repeat], "start": starts[is_self_repeat]}
    bucket_keys = splitmix64(self_repeats["doc_id"])
    yield exchange.pack(
        _SELF_REPEAT_RECORD,
        bucket_keys,
        origin=starts[origins[is_self_repeat]],
        **self_repeats
    )

    bucket_keys = rolling_hashes(
        word_hashes, flat_starts, flat_starts + width, BUCKET_BASE
    )[is_first]
    locations = {"doc_id": doc_ids[is_first], "start": starts[is_first]}
    yield exchange.pack(
        _WINDOW_RECORD, bucket_keys, name=window_hashes[is_first], **locations
    )


def _find_repeats(exchange: Exchange, parcels: pa.Table) -> pa.Table:
    windows = _WINDOW_RECORD.unpack(parcels)
    repeats = windows[
        windows["doc_id"] > _min_per_hash(windows["name"], windows["doc_id"])
    ]
    packed = _pack_repeats(exchange, repeats["doc_id"], repeats["start"])
    return combine_packets(
        packed, _REPEAT_RECORD.among(parcels), _SELF_REPEAT_RECORD.among(parcels)
    )


def _is_covered(
    intervals: dict[str, np.ndarray], doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Check whether each position falls within a merged interval of its document."""
    unique_ids = np.union1d(intervals["doc_id"], doc_ids)
    shift = unique_ids.searchsorted(intervals["doc_id"]) << 32
    bounds = np.column_stack(
        [shift + intervals["start"], shift + intervals["end"]]
    ).ravel()
    return (
        bounds.searchsorted(
            (unique_ids.searchsorted(doc_ids) << 32) + positions, side="right"
        )
        % 2
        == 1
    )


def _spans_by_document(width: int, parcels: pa.Table) -> pa.Table:
    records = _REPEAT_RECORD.unpack(parcels)
    self_repeats = _SELF_REPEAT_RECORD.unpack(parcels)
    repeats = _merge_intervals(records["doc_id"], records["start"], records["end"])
    self_repeats = self_repeats[
        _is_covered(repeats, self_repeats["doc_id"], self_repeats["origin"])
    ]
    spans = _merge_intervals(
        np.append(repeats["doc_id"], self_repeats["doc_id"]),
        np.append(repeats["start"], self_repeats["start"]),
        np.append(repeats["end"] - 1, self_repeats["start"]) + width,
    )
    doc_ids = spans.pop("doc_id")
    run_starts, counts = find_runs(doc_ids)
    span_lists = to_list_array(to_struct(**spans), lengths_to_offsets(counts))
    return pa.table({"doc_id": doc_ids[run_starts], "spans": span_lists})


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that repeat a window from a lower ``doc_id``.

    Spans are maximal, sorted, half-open ranges ``[start, end)`` of zero-based word positions.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    exchange = Exchange.sized_for(docs)
    windows = exchange.send(
        texts.dropna(subset="doc_id"), partial(_hash_windows, exchange, window)
    )
    repeats = exchange.receive(windows, partial(_find_repeats, exchange))
    schema = "doc_id long, spans array<struct<start: int, end: int>>"
    return store(exchange.receive(repeats, partial(_spans_by_document, window), schema))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Return word counts for all texts, plus the remaining text for those with spans to remove."""
    n_words = count_words(texts)
    remaining = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        bounds = [position for span in spans[row].as_py() for position in span.values()]
        kept_spans = list(
            zip([0, *bounds[1::2]], [*bounds[::2], n_words[row].as_py()], strict=True)
        )
        remaining[row] = "".join(extract_spans(texts[row].as_py(), kept_spans))
    remaining = pc.ascii_rtrim_whitespace(pa.array(remaining, pa.string()))
    n_remaining = pc.if_else(
        remaining.is_valid(), count_words(remaining.fill_null("")), n_words
    )
    return to_struct(
        n_words=n_words, n_removed=pc.subtract(n_words, n_remaining), rest=remaining
    )


def _with_deduplicated_text(docs: DataFrame, window: int) -> DataFrame:
    df = docs.select("doc_id", struct("*").alias("doc"))
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    df = df.join(repeated_spans(docs, window).hint("shuffle_hash"), "doc_id", "left")
    result_type = "n_words long, n_removed long, rest string"
    deduped = apply_text_udf(
        docs.sparkSession, _remove_spans, result_type, "doc.text", col("spans")
    )
    # The inline generator prevents downstream filters from evaluating the UDF a second time.
    df = df.select("doc_id", "doc", inline(array(deduped)))
    return df.withColumn("text", coalesce("rest", "doc.text"))


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word is removed if it is in a window that also occurs in a document with a lower ``doc_id``.
    Windows are matched on the original input, and repeats confined to one document are kept.
    Whitespace between retained words is preserved, and a text with nothing to remove is returned
    unchanged, even if null.

    Null, empty and short texts have no windows; long texts are not truncated. Rows with a null
    ``doc_id`` are excluded from matching and left unchanged. Rows with the same ``doc_id`` are
    treated as one document and have the same positions removed. Empty input returns an empty
    DataFrame, and other columns are ignored.
    """
    return _with_deduplicated_text(docs, window).select(
        "doc_id", "n_words", "n_removed", "text"
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate passages as in :func:`cut_repeated_passages`, preserving all input columns.

    Documents with every word removed are dropped; those that had no words to begin with are kept.
    """
    df = _with_deduplicated_text(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return unpack_with_text(df, col("text"))
