"""Shuffle one small record per corpus word without the overhead of a Spark row per record.

The records that a batch sends to a bucket are packed into one binary packet, a row of ``parcels``.
The payload is byte-transposed so that Spark's shuffle compression removes the constant high bytes
of ids and counts. The bucket count scales with the corpus, which keeps bucket size constant.

With millions of buckets, each packet would hold a single record. Beyond a few thousand buckets,
a batch therefore sends one packet per range of buckets (a *span*) to a relay bucket, and a second
shuffle distributes the records within that range.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starsift.llm.arrays import find_runs
from starsift.llm.jobs import corpus_bytes, ship_library, iter_batch_slices, task_count

# ``relayed_width`` is 0 for a packet addressed directly to its destination bucket.
PACKET_SCHEMA = "bucket int, kind string, relayed_width int, records binary"

# Target amount of input text per bucket.
BUCKET_BYTES = 8 * 2**20

MOST_DIRECT_BUCKETS = 16_384

_ADDRESS_DTYPE = np.dtype(np.int32)


def _build_packets(
    kind: str, buckets: np.ndarray, raw: np.ndarray, relayed: bool
) -> pa.RecordBatch:
    """Build one packet per bucket from a byte matrix with one record per row."""
    sorted_keys = np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
    buckets, raw = sorted_keys >> 32, raw.take(sorted_keys & 0xFFFFFFFF, axis=0)
    starts, lengths = find_runs(buckets)
    payloads = [
        raw[start:end].T.tobytes()
        for start, end in zip(starts, starts + lengths, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[starts], pa.int32()),
            "kind": pa.repeat(kind, len(payloads)),
            "relayed_width": np.full(len(payloads), raw.shape[1] * relayed, np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_packets(parcels: pa.Table, kind: str, width: int) -> np.ndarray:
    """Unpack all records of the given kind into a byte matrix with one record per row."""
    payloads = parcels["records"]
    chunks = [
        np.frombuffer(payloads[row].as_buffer(), np.uint8).reshape(width, -1)
        for row in np.flatnonzero(pc.equal(parcels["kind"], kind).to_numpy())
    ]
    raw = np.empty((sum(chunk.shape[1] for chunk in chunks), width), np.uint8)
    return np.concatenate([chunk.T for chunk in chunks], out=raw) if chunks else raw


def combine_packets(batch: pa.RecordBatch, *forwarded: pa.Table) -> pa.Table:
    """Concatenate a batch of new packets with pass-through packets."""
    return pa.concat_tables(
        [pa.table(batch), *(table.cast(batch.schema) for table in forwarded)]
    )


def _relay_packets(parcels: pa.Table) -> pa.Table:
    """Repack relayed records by the destination bucket prefixed to each record."""
    is_relayed = pc.field("relayed_width") > 0
    relayed = parcels.filter(is_relayed)
    result = parcels.filter(~is_relayed)
    kinds = zip(
        relayed["kind"].to_pylist(), relayed["relayed_width"].to_pylist(), strict=True
    )
    for kind, width in set(kinds):
        addresses, raw = np.hsplit(
            _unpack_packets(relayed, kind, width), [_ADDRESS_DTYPE.itemsize]
        )
        buckets = addresses.flatten().view(_ADDRESS_DTYPE)
        result = combine_packets(
            _build_packets(kind, buckets, raw, relayed=False), result
        )
    return result


class RecordType:
    """The schema of one kind of fixed-width record, with a NumPy dtype for each field."""

    def __init__(self, kind: str, **fields: type):
        self.kind = kind
        self.dtype = np.dtype(list(fields.items()))

    def among(self, parcels: pa.Table) -> pa.Table:
        """Select the packets of this kind without unpacking them."""
        return parcels.filter(pc.equal(parcels["kind"], self.kind))

    def unpack(self, parcels: pa.Table) -> np.ndarray:
        """Unpack records of this kind into a structured array, preserving per-sender order."""
        return (
            _unpack_packets(parcels, self.kind, self.dtype.itemsize)
            .reshape(-1)
            .view(self.dtype)
        )


@dataclass(frozen=True)
class Exchange:
    """A bucketed shuffle, defined by its bucket count, task count and buckets per relay."""

    buckets: int
    tasks: int
    span: int

    @classmethod
    def sized_for(cls, docs: DataFrame) -> "Exchange":
        """Create an exchange sized for the corpus, with an equal number of buckets per task."""
        total_bytes = corpus_bytes(docs)
        tasks = task_count(docs.sparkSession, total_bytes)
        buckets = tasks * max(1, math.ceil(total_bytes / tasks / BUCKET_BYTES))
        return cls(
            buckets, tasks, 1 if buckets <= MOST_DIRECT_BUCKETS else math.isqrt(buckets)
        )

    def pack(
        self, kind: RecordType, routing_hashes: np.ndarray, **fields: np.ndarray | int
    ) -> pa.RecordBatch:
        """Pack records into packets, assigning each to a bucket by its 64-bit routing hash."""
        buckets = (routing_hashes >> np.uint64(32)) * np.uint64(
            self.buckets
        ) >> np.uint64(32)
        records = np.empty(len(routing_hashes), kind.dtype)
        for name in kind.dtype.names:
            records[name] = fields[name]
        raw = records.view(np.uint8).reshape(-1, kind.dtype.itemsize)
        if self.span == 1:
            return _build_packets(kind.kind, buckets, raw, relayed=False)
        # A span has as many relays as buckets, and each sender picks one of them by hash.
        relays = buckets - buckets % self.span + routing_hashes[:1] % self.span
        addresses = (
            buckets.astype(_ADDRESS_DTYPE)
            .view(np.uint8)
            .reshape(-1, _ADDRESS_DTYPE.itemsize)
        )
        return _build_packets(
            kind.kind, relays, np.hstack([addresses, raw]), relayed=True
        )

    def send(
        self,
        docs: DataFrame,
        function: Callable[[pa.RecordBatch, int], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Generate packets by calling ``function`` with each document batch and its unique id.

        Partitions are sorted first so that a retried task produces the same batches.
        """
        ship_library(docs.sparkSession)

        def generate_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in iter_batch_slices(batch["text"])
            )
            for batch_id, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield from function(chunk, batch_id)

        return docs.sortWithinPartitions("doc_id", "text").mapInArrow(
            generate_packets, PACKET_SCHEMA
        )

    def receive(
        self,
        parcels: DataFrame,
        function: Callable[[pa.Table], pa.Table],
        schema: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Shuffle the packets and apply ``function`` to one bucket at a time."""
        if self.span > 1:
            parcels = self._by_bucket(parcels, _relay_packets, PACKET_SCHEMA)
        return self._by_bucket(parcels, function, schema)

    def _by_bucket(
        self, parcels: DataFrame, function: Callable, schema: str
    ) -> DataFrame:
        buckets = parcels.repartitionById(self.tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(lambda bucket: function(bucket), schema)
