"""Test that packed records shuffle losslessly, deterministically and evenly, with or without relays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import incidence, substring_dedup
from starsift.llm.arrays import splitmix64
from starsift.llm.exchange import Exchange, RecordType
from tests.compare import rows
from tests.llm.corpora import generate_prose


def build_exchange_records(docs, exchange: Exchange, record_type: RecordType):
    """Emit one record per document, partitioned by the last two digits of its ID."""

    def pack_batch(batch: pa.RecordBatch, batch_id: int) -> Iterator[pa.RecordBatch]:
        ids = batch["doc_id"].to_numpy()
        yield exchange.pack(
            record_type, splitmix64(ids % 100), doc_id=ids, batch=batch_id
        )

    return exchange.send(docs.selectExpr("id AS doc_id", "'' AS text"), pack_batch)


@pytest.fixture
def kind() -> RecordType:
    return RecordType("numbered", doc_id=np.int64, batch=np.int64)


@pytest.mark.parametrize("span", [1, 5])
def test_routes_records_with_same_key_to_same_bucket(spark, finely_divided, kind, span):
    def count_by_key(bucket: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            kind.unpack(bucket)["doc_id"] % 100, return_counts=True
        )
        return pa.table({"route": keys, "count": counts})

    exchange = Exchange(buckets=27, tasks=3, span=span)
    packed = build_exchange_records(
        spark.range(0, 700, numPartitions=4), exchange, kind
    )
    received = exchange.receive(packed, count_by_key, "route long, count long")
    assert rows(received) == [(key, 7) for key in range(100)]


def test_send_is_independent_of_row_order_within_partition(spark, finely_divided, kind):
    exchange = Exchange(buckets=9, tasks=3, span=3)
    docs = spark.range(0, 200, numPartitions=2)
    reordered = docs.sortWithinPartitions(-docs.id).mapInArrow(
        lambda batches: batches, "id long"
    )
    expected, actual = (
        rows(build_exchange_records(df, exchange, kind)) for df in (docs, reordered)
    )
    assert expected == actual


@pytest.mark.parametrize(
    ("send", "hashed"),
    [
        (incidence._emit_shingles, incidence._SHINGLE_RECORD),
        (substring_dedup._hash_windows, substring_dedup._WINDOW_RECORD),
    ],
)
def test_deduplicates_hashes_within_batch(send, hashed):
    texts = [
        f"{generate_prose(0, 30)} {generate_prose(seed, 3)} {'spam ' * 40}"
        for seed in range(50)
    ]
    keys = [{"id": doc_id, "hash": 0} for doc_id in range(50)]
    batch = pa.record_batch({"doc_id": list(range(50)), "key": keys, "text": texts})
    packed = pa.Table.from_batches(
        send(Exchange(buckets=4, tasks=4, span=1), 5, batch, 0)
    )
    hashes = hashed.unpack(packed)["name"]
    assert 0 < len(hashes) == len(set(hashes))
