"""Count byte-level BPE tokens without materializing token IDs.

Each word starts as a linked list with one symbol per byte. A heap yields the adjacent pair with the
lowest merge rank until none remain. The token count is the initial symbol count minus the merges.
"""

import heapq
import json
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from starsift.errors import StarsiftError
from starsift.llm.arrays import from_list_array, row_sums, to_list_array
from starsift.llm.jobs import apply_text_udf
from starsift.llm.segments import SegmentEncoder, read_tokenizer, word_boundary_table


def count_bpe_tokens(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens in a word after all BPE merges. On ties, the leftmost pair merges first."""
    symbols = [*word, ""]
    length = len(word)
    next_index = list(range(1, length + 2))
    prev_index = list(range(-1, length))
    get_rank = ranks.get
    pair_ranks = map(get_rank, pairwise(word))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        # A heap entry is stale once either of its symbols has been used in another merge.
        if not symbols[left] or get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heapq.heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return length - n_merges


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    )


class TokenCounter:
    """Token counter built from the merge ranks and special tokens of a ``tokenizers`` JSON file."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        if not _is_plain_byte_bpe(config):
            raise StarsiftError(
                "Token counting needs a plain byte-level BPE without a normalizer"
            )
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = [token["content"] for token in config["added_tokens"]]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._cuts = word_boundary_table(special_tokens)
        self._splitter = ByteLevel(add_prefix_space=False)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        return pa.array(row_sums(*from_list_array(self._by_segment(texts))))

    @cached_property
    def _by_segment(self) -> SegmentEncoder:
        return SegmentEncoder(self._cuts, self._count_segments)

    def _count_segments(self, segments: list[str]) -> pa.ListArray:
        counts = np.fromiter(map(self._count, segments), np.int32, len(segments))
        return to_list_array(counts, np.arange(len(counts) + 1))

    def _count(self, segment: str) -> int:
        parts = self._specials.split(segment)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._splitter.pre_tokenize_str(part):
                count += count_bpe_tokens(word, self._ranks)
        return count


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each document using the tokenizer at ``tokenizer_path``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Counts match the
    ``tokenizers`` library without added BOS or EOS tokens; a special token that appears literally
    in the text counts as one. Null and empty texts count as 0, and long texts are not truncated.
    ``doc_id`` is passed through, even if null or duplicated. Empty input returns an empty
    DataFrame, and other columns are ignored.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(read_tokenizer(spark, tokenizer_path))
    )
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        apply_text_udf(spark, lambda texts: counter.value(texts), "long").alias(
            "n_tokens"
        ),
    )
