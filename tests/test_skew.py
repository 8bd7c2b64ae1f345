"""Test that joins and windows produce exact results and balanced partitions on skewed data."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from starsift.operators import joins, windows
from starsift.operators.deliveries import build_version_history
from starsift.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from starsift.queries.feed import REVIEW_VERSION_HISTORY_SQL
from starsift.sources.tables import from_rows, read_feed
from tests.compare import assert_matches_sql, assert_rows, executed_plan, rows


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def skewed_rows(num_rows: int = 600) -> list[tuple]:
    """Generate (id, key, time, amount) rows. About half share a key, and about half a time."""
    rng = random.Random(5)
    keys = ["hot"] * 5 + [None, "a", "b", "y", "z"]
    return [
        (
            row_id,
            rng.choice(keys),
            rng.choice([7, rng.randint(0, 20)]),
            rng.randint(1, 5),
        )
        for row_id in range(num_rows)
    ]


SKEWED_SCHEMA = "id int, key string, time int, amount int"


def largest_partition_fraction(df) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.withColumn("partition", spark_partition_id()).toArrow()[
        "partition"
    ]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def test_lookup_join_matches_null_keys(spark):
    left_df = from_rows(spark, [(None,), ("a",), ("b",)], "key string")
    right_df = from_rows(spark, [(None, 1), ("a", 2)], "key string, value int")
    assert_rows(
        joins.lookup_join(left_df, right_df, ["key"]),
        [(None, 1), ("a", 2), ("b", None)],
    )


@pytest.mark.parametrize("key", ["if(id % 2 = 0, 0, id)", "if(id % 2 = 0, NULL, id)"])
def test_aqe_splits_hot_key_when_joining_to_aggregate(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    # Otherwise AQE would coalesce the other keys' small partitions into the largest partition.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(0, 20_000, numPartitions=10)
    skewed_df = ids_df.selectExpr(f"{key} AS key", "md5(string(id)) AS payload")
    assert (
        largest_partition_fraction(joins.with_group_size(skewed_df, ["key"], "size"))
        < 0.2
    )


def test_hash_table_size_estimate_includes_string_bytes(spark):
    short_df, long_df = (
        from_rows(spark, [(text,), (None,)], "text string") for text in ("", "é" * 500)
    )
    assert (
        joins.estimate_hash_table_bytes(long_df)
        - joins.estimate_hash_table_bytes(short_df)
        == 1000
    )


def test_salted_join_broadcasts_lookup_within_size_limit(shuffling):
    lookup_df = shuffling.range(10).withColumn("value", lit("x"))
    joined_df = joins.salted_lookup_join(shuffling.range(99), lookup_df, ["id"])
    assert "SortMergeJoin" not in executed_plan(joined_df)


def test_salted_join_salts_hot_key_when_lookup_exceeds_size_limit(shuffling):
    key_col = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    left_df = shuffling.range(0, 4000, numPartitions=20).select("id", key_col)
    lookup_df = shuffling.range(3000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.salted_lookup_join(
        left_df, lookup_df, ["key"], broadcast_bytes=0, rows_per_task=100
    )

    left_rows = [(row_id, row_id if row_id % 2 else 0) for row_id in range(4000)]
    assert_rows(
        joined_df,
        [(row_id, key, -key if key < 3000 else None) for row_id, key in left_rows],
    )
    assert "SortMergeJoin" in executed_plan(joined_df)
    assert largest_partition_fraction(joined_df) < 0.2


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    skewed_df = from_rows(spark, skewed_rows(), SKEWED_SCHEMA).repartition(3)
    top_df = windows.top_per_group(skewed_df, ["key"], [desc("id")], 2)
    assert len(rows(top_df)) == 12
    assert "Partial" in executed_plan(top_df).partition("WindowGroupLimit")[2]


@pytest.mark.parametrize("rows_per_task", [10, 100, 100_000])
def test_totals_before_matches_sum_of_earlier_rows(spark, rows_per_task):
    data = skewed_rows()
    skewed_df = from_rows(spark, data, SKEWED_SCHEMA).repartition(7)
    window = SlicedWindow(["key"], ["time"], rows_per_task)
    totals_df = window.totals_before(window.slice(skewed_df), {"total": col("amount")})
    expected = [
        (row_id, sum(amount for _, k, t, amount in data if k == key and t < time))
        for row_id, key, time, _ in data
    ]
    assert_rows(totals_df.select("id", "total"), expected)


def test_totals_before_balances_partitions_when_all_rows_share_key_and_time(shuffling):
    skewed_df = shuffling.range(0, 4000, numPartitions=20).selectExpr(
        "id", "1 AS key", "7 AS time"
    )
    window = SlicedWindow(["key"], ["time"], rows_per_task=100)
    assert (
        largest_partition_fraction(
            window.totals_before(window.slice(skewed_df), {"total": lit(1)})
        )
        < 0.3
    )


def test_slices_all_hot_keys_when_broadcast_limit_is_exceeded(shuffling, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_KEYS", 2)
    df = shuffling.range(2000).selectExpr("id AS time", "id % 4 AS key")
    sliced_df = SlicedWindow(["key"], ["time"], rows_per_task=100).slice(df)
    assert max(rows(sliced_df.groupBy("key", SLICE_COLUMN).count(), "count")) <= (100,)


@pytest.mark.parametrize("rows_per_task", [10, 100, 100_000])
def test_lag_and_lead_cross_slices_but_not_keys(spark, rows_per_task):
    data = skewed_rows()
    window = SlicedWindow(["key"], ["time", "id"], rows_per_task)
    # The filter leaves some slices empty.
    sliced_df = window.slice(from_rows(spark, data, SKEWED_SCHEMA)).filter("time <> 7")
    result_df = window.lead(window.lag(sliced_df, "id", "before"), "id", "after")
    expected = []
    for key in {key for _, key, _, _ in data}:
        ids = [
            row_id
            for _, row_id in sorted(
                (t, row_id) for row_id, k, t, _ in data if k == key and t != 7
            )
        ]
        expected += zip(ids, [None, *ids], [*ids[1:], None], strict=False)
    assert_rows(result_df.select("id", "before", "after"), expected)


def test_chained_windows_use_one_shuffle_without_hot_keys(spark, awkward_data):
    plan = executed_plan(build_version_history(read_feed(spark, awkward_data)))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_version_history_is_exact_when_hot_key_is_sliced(spark, awkward_data):
    history_df = build_version_history(read_feed(spark, awkward_data), rows_per_task=8)
    assert_matches_sql(history_df, REVIEW_VERSION_HISTORY_SQL, awkward_data)


def test_cumulative_counts_carry_across_blocks(spark):
    counts = {value: 1 + value % 4 for value in range(-5000, 5000, 370)}
    histogram_df = from_rows(spark, list(counts.items()), "value int, count bigint")
    result_df = windows.with_cumulative_counts(histogram_df, [], col("value"), "count")
    counts_below = itertools.accumulate(counts.values(), initial=0)
    total = sum(counts.values())
    assert_rows(
        result_df.select("value", "count_below", "count_total"),
        [
            (value, count, total)
            for value, count in zip(counts, counts_below, strict=False)
        ],
    )


def test_tiled_join_balances_output_when_both_sides_are_skewed(spark):
    left_df = spark.range(4000).selectExpr(
        "if(id < 3990, 0, id) AS group", "id AS owner"
    )
    right_df = spark.range(201).selectExpr("id div 200 AS group", "id AS other")
    pairs_df = joins.tiled_join(left_df, right_df, "group", tile_rows=32)
    assert pairs_df.count() == pairs_df.distinct().count() == 3990 * 200
    assert largest_partition_fraction(pairs_df) < 1.4 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
