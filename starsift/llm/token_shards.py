"""Store a tokenized corpus as searchable shard files.

``<folder>/shards`` contains one zstd-compressed Parquet file per shard. Each file has a single row
with the bit planes of the shard's wavelet matrix and its document IDs and end offsets. Shards are
in ascending ``doc_id`` order, and ``<folder>/index`` records the corpus position at which each
partition's shards start. The index is written last, so an interrupted write cannot be read.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starsift.errors import MissingInputError
from starsift.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from starsift.llm.jobs import (
    corpus_bytes,
    ship_library,
    iter_batch_slices,
    task_count,
    sanitize_text,
)
from starsift.llm.segments import read_tokenizer
from starsift.llm.text_encoder import TextEncoder
from starsift.llm.wavelet import BitPlane, WaveletMatrix
from starsift.sources.tables import read_parquet
from starsift.storage import filesystem

SHARD_TOKENS = 2**22

_SHARD_SCHEMA = """
    part int, tokens_before long, n_tokens long, doc_ids array<long>, doc_ends array<long>,
    planes array<binary>
"""
_INDEX_SCHEMA = "part int, part_start long, part_end long"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#planes.list.element": "false",
}


def _iter_encoded_documents(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            ids, offsets = from_list_array(encoder(batch["text"][rows]))
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            documents = np.split(
                ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]
            )
            yield from zip(batch["doc_id"][rows].to_pylist(), documents, strict=True)


def _build_shards(
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = _iter_encoded_documents(encoder.value, end_id, batches)
    tokens_written = 0
    while True:
        doc_ids, doc_tokens, n_tokens = [], [], 0
        while n_tokens < shard_tokens and (document := next(documents, None)):
            doc_ids.append(document[0])
            doc_tokens.append(document[1])
            n_tokens += len(document[1])
        if not n_tokens:
            return
        planes = WaveletMatrix.of(np.concatenate(doc_tokens)).planes
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "tokens_before": [tokens_written],
                "n_tokens": [n_tokens],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_ends": [lengths_to_offsets(list(map(len, doc_tokens)))[1:]],
                "planes": [[plane.words.tobytes() for plane in planes]],
            }
        )
        tokens_written += n_tokens


@dataclass(frozen=True)
class _Shard:
    """A loaded shard file. ``start`` is the corpus position of its first token."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        length = row["n_tokens"].as_py()
        planes = [BitPlane(plane.as_buffer(), length) for plane in row["planes"].values]
        offsets = np.append(0, row["doc_ends"].values.to_numpy())
        return cls(
            row["start"].as_py(), row["doc_ids"].values, offsets, WaveletMatrix(planes)
        )

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to corpus positions, document IDs and in-document offsets."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.doc_offsets[doc_indices],
        }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a corpus written to ``folder`` by :func:`write_token_shards`."""

    spark: SparkSession
    folder: str

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, corpus ``start``, ``n_tokens`` and ``token_ids``.

        With ``as_bytes``, the IDs are packed into a binary value of little-endian 32-bit integers.
        """

        def decode(shard: _Shard) -> dict:
            ids = shard.tokens.decode().astype("<i4")
            offsets = shard.doc_offsets
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": (
                    [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ]
                    if as_bytes
                    else to_list_array(ids, offsets)
                ),
            }

        id_type = "binary" if as_bytes else "array<int>"
        return self._each(
            decode, f"doc_id long, start long, n_tokens long, token_ids {id_type}"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` and document for each ``position`` in ``[start, end)``."""

        def read_range(shard: _Shard) -> dict:
            bounds = np.clip(
                [start - shard.start, end - shard.start], 0, shard.tokens.length
            )
            positions = np.arange(*bounds)
            return shard.locate(positions) | {
                "token_id": shard.tokens.access(positions)
            }

        parts = self._index().filter(
            (col("part_start") < end) & (col("part_end") > start)
        )
        # This predicate is pushed down to the scan, which skips other files by footer statistics.
        part_filter = col("part").between(
            *parts.agg(F.min("part"), F.max("part")).first()
        )
        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        schema = "position long, doc_id long, offset long, token_id long"
        return self._each(read_range, schema, part_filter & overlaps)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token_id`` in the corpus, using only rank queries."""
        unique_ids = sorted(set(map(int, token_ids)))

        def count(shard: _Shard) -> dict:
            counts = np.array(list(map(shard.tokens.count, unique_ids)), np.int64)
            return {"token_id": np.array(unique_ids, np.int64), "count": counts}

        shard_counts = self._each(count, "token_id long, count long")
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position``, ``doc_id`` and ``offset`` of a token, using wavelet select."""

        def find(shard: _Shard) -> dict:
            return shard.locate(shard.tokens.occurrences(token_id))

        return self._each(find, "position long, doc_id long, offset long")

    def _index(self) -> DataFrame:
        """Read the index, which has one row per write task and at most ``MAX_TASKS`` rows."""
        folder = filesystem.join(self.folder, "index")
        if not filesystem.is_complete(self.spark, folder):
            raise MissingInputError(
                f"There are no complete token shards at {self.folder}"
            )
        return read_parquet(self.spark, folder, _INDEX_SCHEMA)

    def _each(
        self,
        func: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        ship_library(self.spark)
        index = broadcast(self._index())
        shards = read_parquet(
            self.spark, filesystem.join(self.folder, "shards"), _SHARD_SCHEMA
        )
        start = col("part_start") + col("tokens_before")
        shards = shards.join(index, "part").withColumn("start", start).filter(predicate)

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(func(_Shard.of(row)))

        return shards.mapInArrow(map_shards, schema)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Encode texts with the JSON tokenizer at ``tokenizer_path`` and write to a new ``folder``.

    ``end_id`` is appended to each document, so null and empty texts contain only that ID. A shard
    is closed once it has at least ``shard_tokens`` tokens; documents are never split. Every row is
    written. Null ``doc_id`` values sort first, and ties are broken by a hash of the text.
    Empty input produces a corpus with no shards, and other columns are ignored.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "The end id cannot be negative, and a shard needs room for a token"
        )
    spark = docs.sparkSession
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(read_tokenizer(spark, tokenizer_path))
    )
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.repartitionByRange(task_count(spark, corpus_bytes(docs)), *sort_keys)
    build = partial(_build_shards, encoder, end_id, shard_tokens)
    shard_folder = filesystem.join(folder, "shards")
    shards = texts.sortWithinPartitions(*sort_keys).mapInArrow(build, _SHARD_SCHEMA)
    shards.write.options(**_WRITE_OPTIONS).parquet(shard_folder)

    parts = read_parquet(spark, shard_folder, _SHARD_SCHEMA).groupBy("part")
    parts = parts.agg(F.sum("n_tokens").alias("size"))
    end = F.sum("size").over(Window.orderBy("part"))
    index = parts.select(
        "part", (end - col("size")).alias("part_start"), end.alias("part_end")
    )
    index.write.options(**filesystem.MARK_SUCCESS).parquet(
        filesystem.join(folder, "index")
    )
    return TokenShards(spark, folder)
