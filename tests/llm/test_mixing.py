"""Tests for mixing targets, permutations, schedules and usage/block/document consistency."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.mix_schedule import Schedule, permute
from starsift.llm.mixing import capped_targets, plan_mix
from tests.compare import assert_same_rows, executed_plan, to_pandas, rows
from tests.llm.corpora import documents, generate_prose, split_words

SETTINGS = {"weights": (5, 2, 1), "budget": 1.5, "block_words": 16, "shard_blocks": 10}


def allocate_capped_shares(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate the budget by weight, cap at twice each source's size and redistribute the excess."""
    targets, excess = [Fraction(0)] * len(sizes), Fraction(3, 2) * sum(sizes)
    while excess and (
        uncapped := [i for i, size in enumerate(sizes) if targets[i] < 2 * size]
    ):
        for i in uncapped:
            targets[i] += excess * weights[i] / sum(weights[j] for j in uncapped)
        excess = sum(max(targets[i] - 2 * sizes[i], 0) for i in uncapped)
        targets = [
            min(target, 2 * size) for target, size in zip(targets, sizes, strict=True)
        ]
    return targets


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), max_size=8))
def test_capped_targets_match_iterative_allocation(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert capped_targets(sizes, weights, 1.5, 2) == allocate_capped_shares(
        sizes, weights
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_different_keys_produce_different_permutations(size):
    a, b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    )
    assert sorted(a) == sorted(b) == list(range(size))
    assert size < 16 or (a != b).mean() > 0.5


def test_multi_round_schedule_meets_quotas_with_well_mixed_shards():
    sizes = [100_003, 50_000, 7, 0, 999]
    quotas = [150_000, 100_000, 14, 0, 0]
    schedule = Schedule(sizes, quotas, block_words=10, shard_blocks=100, seed=0)
    round_ids = pa.record_batch({"id": list(range(schedule.rounds))})
    slots = pa.Table.from_batches(schedule.slots([round_ids])).to_pandas()
    assert schedule.rounds > 1
    assert slots.groupby("stream").length.sum().tolist() == quotas[:3]
    assert not slots.duplicated(["stream", "epoch", "block"]).any()
    assert not slots.duplicated(["shard", "slot"]).any()
    shares = (slots.stream == 0).groupby(slots.shard).mean()
    assert shares.mean() == pytest.approx(0.6, abs=0.01)
    assert shares.std() == pytest.approx((0.6 * 0.4 / 100) ** 0.5, rel=0.3)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return records with each word prefixed by its doc ID, so mixed output can be traced."""
    sources = ["a", "b", "b", "b", "b", "Z", "é", None]
    return [
        (
            i,
            " \n".join(f"{i}:{j}" for j in range(i * 7 % 53)) or None,
            "en",
            sources[i % 8],
        )
        for i in range(160)
    ]


@pytest.fixture(scope="module")
def mix(spark, records):
    return plan_mix(documents(spark, records), **SETTINGS)


def test_sources_meet_targets_using_each_document_at_most_twice(mix, records):
    usage = to_pandas(mix.usage()).sort_values("doc_id")
    assert usage["size"].tolist() == [len(split_words(record[1])) for record in records]
    assert usage.taken.between(0, 2 * usage["size"]).all()
    by_source = usage.groupby("source", dropna=False)
    targets = allocate_capped_shares(by_source["size"].sum().tolist(), [5, 2, 1, 5, 2])
    assert by_source.source_size.max().tolist() == by_source["size"].sum().tolist()
    assert by_source.target.max().tolist() == list(map(float, targets))
    assert by_source.taken.sum().tolist() == list(map(int, targets))


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = [split_words(" ".join(block.texts)) for block in mix.blocks().collect()]
    word_counts = Counter(word for block in blocks for word in block)
    mixed_docs = mix.documents().collect()
    assert word_counts == Counter(
        word for doc in mixed_docs for word in split_words(doc.text)
    )
    assert (
        all(doc.n_chars == len(doc.text) for doc in mixed_docs)
        and max(word_counts.values()) == 2
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == +Counter(dict(rows(mix.usage(), "doc_id", "taken")))
    assert (
        max(map(len, blocks)) == 16
        and sum(len(block) < 16 for block in blocks) <= 2 * 5
    )


def test_corpus_sized_slot_table_is_not_broadcast(mix):
    assert "Broadcast" not in executed_plan(mix.pieces())


def test_mix_depends_on_seed_not_partitioning(spark, mix, records):
    reversed_df = documents(spark, records[::-1], partitions=5)
    assert_same_rows(plan_mix(reversed_df, **SETTINGS).blocks(), mix.blocks())
    assert rows(plan_mix(reversed_df, **SETTINGS, seed=1).usage()) != rows(mix.usage())


def test_mix_includes_duplicate_null_id_and_very_long_rows(spark):
    long_text = generate_prose(1, 700_000)
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, long_text),
        (3, "d e", "en", "unwanted"),
    ]
    mix = plan_mix(documents(spark, input_rows), {"web": 1}, budget=5)
    expected_usage = [(None, 2), (1, 4), (1, 4), (2, 1_400_000), (3, 0)]
    assert rows(mix.usage(), "doc_id", "taken") == expected_usage
    assert Counter(rows(mix.documents(), "doc_id", "text")) == Counter(
        input_rows[:4] * 2
    )
