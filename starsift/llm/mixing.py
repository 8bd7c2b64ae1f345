"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated in a seeded order and split into blocks. Every output
shard samples how many of its slots each source fills. A source's n-th slot is mapped to a block by
a pseudorandom permutation that changes per source and epoch, so no block repeats until all have
been used. Slots are then joined to blocks on the block index.

Planning uses only word counts. Texts are shuffled only when the output requires them.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift.errors import StarsiftError
from starsift.llm.jobs import (
    with_row_key,
    deduplicate_by_key,
    apply_text_udf,
    row_key,
    store,
    unpack_with_text,
)
from starsift.llm.mix_schedule import SLOTS_SCHEMA, Schedule
from starsift.llm.words import count_words, extract_spans
from starsift.operators.joins import lookup_join
from starsift.sources.tables import from_rows

Weights = Mapping[str | None, float] | Sequence[float]

# Sources are collected to the driver, so a corpus with more than this is rejected.
MAX_SOURCES = 1_000_000

# Approximate upper bound on the documents per window partition when computing running totals.
_ROWS_PER_RANGE = 100_000
_MIN_RANGE_BITS = 10


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``budget * sum(sizes)`` by weight, capping each source at ``max_epochs * size``.

    Any excess is redistributed by weight, or left unallocated if every source is at its cap.
    """
    remaining_budget = Fraction(budget) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = [
        (i, Fraction(weight)) for i, weight in enumerate(weights) if weight > 0
    ]
    for i, weight in sorted(
        weighted_sources, key=lambda item: sizes[item[0]] / item[1]
    ):
        targets[i] = min(
            remaining_budget * weight / remaining_weight,
            Fraction(max_epochs) * sizes[i],
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - weight
    return targets


def _assign_word_offsets(doc_sizes: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add each document's starting word ``offset`` within its source, and a unique ``row`` id."""
    bits = max(_MIN_RANGE_BITS, (row_count // _ROWS_PER_RANGE).bit_length())
    ranked = doc_sizes.withColumn("rank", xxhash64("key", lit(seed)))
    ranked = ranked.withColumn("range", shiftright("rank", 64 - bits))
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - col("size")

    totals = ranked.groupBy("stream", "range").agg(F.sum("size").alias("size"))
    range_start = sum_preceding_words(
        running_window.partitionBy("stream").orderBy("range")
    ).alias("range_start")
    offset_in_range = sum_preceding_words(
        running_window.partitionBy("stream", "range").orderBy("rank", "key")
    )
    return ranked.join(
        totals.select("stream", "range", range_start), ["stream", "range"]
    ).select(
        *doc_sizes.columns,
        (col("range_start") + offset_in_range).alias("offset"),
        monotonically_increasing_id().alias("row"),
    )


def _iter_excerpts(texts: pa.Array, pieces: pa.Array) -> Iterator[list[str]]:
    for text, spans in zip(texts.to_pylist(), pieces, strict=True):
        yield (
            extract_spans(text, list(map(itemgetter("start", "end"), spans.as_py())))
            if text
            else []
        )


def _extract_excerpts(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    excerpts = pa.array(_iter_excerpts(texts, pieces), pa.list_(pa.string()))
    return pa.ListArray.from_arrays(
        excerpts.offsets, pc.ascii_rtrim_whitespace(excerpts.values)
    )


def _concat_excerpts(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    return pc.ascii_rtrim_whitespace(
        pa.array(map("".join, _iter_excerpts(texts, pieces)), pa.string())
    )


@dataclass(frozen=True)
class Mix:
    """A mix plan that can be read as usage statistics, documents or training blocks."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return each document's word span ``[start, end)`` per ``shard`` and ``slot``."""
        block_ids = expr(
            f"sequence(offset div {self.block_words}, (offset + size - 1) div {self.block_words})"
        )
        doc_blocks = self.placed.filter("size > 0").withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self.block_words - col("offset")
        pieces = doc_blocks.join(self.slots, ["stream", "block"]).select(
            *[
                "shard",
                "slot",
                "source",
                "epoch",
                "row",
                "key",
                "doc_id",
                "size",
                "offset",
            ],
            greatest(block_start, lit(0)).alias("start"),
            least(block_start + col("length"), "size").alias("end"),
        )
        return pieces.filter("start < end")

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``target`` is per source. ``taken`` counts the row's words in the mix, including repeats.
        """
        word_count = F.sum(col("end") - col("start"))
        sampled_counts = self.pieces().groupBy("row").agg(word_count.alias("taken"))
        doc_usage = self.placed.join(sampled_counts, "row", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each document with all its columns, once per epoch that samples from it.

        If an epoch samples only part of a document, the text contains only the sampled words.
        """
        doc_epochs = self.pieces().groupBy("row", "key", "size", "epoch")
        doc_epochs = doc_epochs.agg(
            sort_array(collect_list(struct("start", "end"))).alias("pieces"),
            (F.sum(col("end") - col("start")) < col("size")).alias("is_cut"),
        )
        text_to_slice = when(col("is_cut"), col("doc.text"))
        excerpt = apply_text_udf(
            self.docs.sparkSession,
            _concat_excerpts,
            "string",
            text_to_slice,
            col("pieces"),
        )
        text = when(col("is_cut"), excerpt).otherwise(col("doc.text"))
        return unpack_with_text(
            self._with_documents(doc_epochs).withColumn("text", text), col("text")
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``texts``.

        ``shard`` and ``slot`` define the training order. Only the last block of an epoch or of a
        source can be partial.
        """
        piece = struct("shard", "slot", "offset", "start", "end")
        doc_pieces = (
            self.pieces().groupBy("row", "key").agg(collect_list(piece).alias("pieces"))
        )
        spark = self.docs.sparkSession
        texts = apply_text_udf(
            spark, _extract_excerpts, "array<string>", "doc.text", col("pieces")
        )
        excerpts = self._with_documents(doc_pieces).withColumn("texts", texts)
        parts = excerpts.select(
            "doc.doc_id", "doc.source", inline(arrays_zip("pieces", "texts"))
        )
        sorted_parts = sort_array(
            collect_list(struct("pieces.offset", "doc_id", "texts"))
        )
        blocks = parts.groupBy("pieces.shard", "pieces.slot", "source").agg(
            sorted_parts.alias("parts")
        )
        doc_ids = col("parts.doc_id").alias("doc_ids")
        return blocks.select("shard", "slot", "source", doc_ids, "parts.texts")

    def _with_documents(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(with_row_key(self.docs, "source", "text")).join(
            df, "key"
        )


def _resolve_weights(
    source_names: Sequence[str | None], weights: Weights
) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(name, 0) for name in source_names]
    return [weight for _, weight in zip(source_names, cycle(weights))]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, allocated by :func:`capped_targets`.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the
    sources in code point order, nulls last. Each source contributes its target, rounded down to a
    whole word. The same rows and ``seed`` produce the same mix regardless of partitioning.

    Null is treated as its own source. Null and wordless texts have size 0 and are never sampled;
    long texts span multiple blocks. Rows with a null or duplicate ``doc_id`` are included. Empty
    input produces an empty mix, and other columns do not affect the plan.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if (
        not weight_values
        or min(*weight_values, budget, max_epochs, seed) < 0
        or min(block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "A mix needs weights, no negative numbers, and room in blocks and shards"
        )
    spark = docs.sparkSession
    size = apply_text_udf(spark, count_words, "long").alias("size")
    key = row_key("source", "text").alias("key")
    doc_sizes = store(docs.select("doc_id", key, col("source").cast("string"), size))

    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size"), count("*")).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise StarsiftError(
            f"A mix takes at most {MAX_SOURCES:,} sources; group them first."
        )
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    names, sizes, counts = ([row[i] for row in totals] for i in range(3))
    targets = capped_targets(
        sizes, _resolve_weights(names, weights), budget, max_epochs
    )
    sources = from_rows(
        spark,
        list(zip(names, range(len(names)), sizes, map(float, targets), strict=True)),
        "source string, stream int, source_size long, target double",
    )
    doc_offsets = _assign_word_offsets(
        lookup_join(doc_sizes, broadcast(sources), ["source"]), sum(counts), seed
    )

    schedule = Schedule(
        sizes, list(map(math.floor, targets)), block_words, shard_blocks, seed
    )
    rounds = spark.range(schedule.rounds, numPartitions=max(1, schedule.rounds))
    # Without the hint, Spark would estimate slots to be as small as rounds and broadcast it.
    slots = rounds.mapInArrow(schedule.slots, SLOTS_SCHEMA).hint("shuffle_hash")
    return Mix(docs, store(doc_offsets), slots, block_words)
