"""Test scratch tables and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import length

from starsift.errors import StarsiftError
from starsift.plans.maintenance import ProductPerformance, ReviewTable
from starsift.sources.tables import from_rows
from starsift.storage.keyed_table import KeyedTable, TotalsTable
from starsift.storage.scratch import Scratch, get_shared_folder
from tests.builders import FEED_START, delivery, feed_df, raw_reviews_df, review
from tests.compare import rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def local_paths(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_after_use(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.supersede(first_df.filter("id > 0"))
        assert not any(path.exists() for path in local_paths(first_df))
        assert rows(second_df) == [(1,), (2,)]
    for path in local_paths(second_df):
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and not path.exists()
        )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StarsiftError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_keyed_table_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    assert rows(table.read()) == []
    table.initialize(
        from_rows(spark, [("a", 0), ("b", 0), (None, 0)], KEY_VALUE_SCHEMA)
    )
    for upserts in ([("a", 1), ("c", 1)], [(None, 2)], [("c", 3)]):
        table.commit(from_rows(spark, upserts, KEY_VALUE_SCHEMA))
    table.initialize(from_rows(spark, [("too late", 0)], KEY_VALUE_SCHEMA))

    assert rows(table.read()) == [(None, 2), ("a", 1), ("b", 0), ("c", 3)]
    assert len({path.parent for path in local_paths(table.read())}) == 2
    lookup_keys_df = from_rows(spark, [("c",), (None,), ("absent",)], "key string")
    assert rows(table.read_matching(lookup_keys_df)) == [(None, 2), ("c", 3)]


def test_adding_to_totals_writes_only_changed_keys(spark, tmp_path):
    totals = TotalsTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for increments in (
        [("a", 1), ("a", 2), ("b", 5)],
        [("a", 4)],
        [("a", -1), (None, 1)],
    ):
        totals.add(from_rows(spark, increments, KEY_VALUE_SCHEMA))
    assert rows(totals.read()) == [(None, 1), ("a", 6), ("b", 5)]
    assert rows(totals.changes(3)) == [(None, 1), ("a", 6)]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    initial_review = review(timestamp=FEED_START, user_id=None, helpful_vote=9)
    table.start_from(
        raw_reviews_df(spark, initial_review, review(asin="B", text="Kept."))
    )
    first_batch_df = feed_df(
        spark, delivery(8, batch_no=1, user_id=None, text="First edit.")
    )
    second_batch_df = feed_df(
        spark,
        delivery(2, batch_no=2, user_id=None, text="Second edit."),
        delivery(3, batch_no=2, user_id=None, rating=0.0),
    )
    for batch_df in (second_batch_df, first_batch_df, second_batch_df):
        table.merge(batch_df)
    assert rows(table.read(), "text", "delivery_id") == [
        ("Kept.", None),
        ("Second edit.", 2),
    ]


def test_product_totals_recover_from_failure_between_table_commits(spark, tmp_path):
    performance = ProductPerformance(spark, str(tmp_path))
    performance.start_from(
        raw_reviews_df(spark, review(timestamp=FEED_START), review(asin="B"))
    )
    batch_df = feed_df(
        spark,
        delivery(1, rating=1.0, helpful_vote=3),
        delivery(2, user_id="v", rating=2.0),
    )
    performance.reviews.merge(batch_df)

    ProductPerformance(spark, str(tmp_path)).merge(batch_df)
    assert rows(performance.read()) == [("A", 2, 1.5, 1.5), ("B", 1, 5.0, 0.0)]
    assert rows(performance.totals.changes(1), "asin") == [("A",)]


def test_single_row_merge_does_not_read_or_write_other_partitions(spark, tmp_path):
    table = ReviewTable(spark, str(tmp_path))
    table.compact_after = 1
    table.start_from(
        raw_reviews_df(spark, review(timestamp=FEED_START), review(asin="old"))
    )
    # Corrupt a file in an unrelated partition so that any scan of it fails.
    unrelated_file = min(tmp_path.glob("snapshots/*/*/*.parquet"))
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"no table")
    for i in range(1, 4):
        table.merge(feed_df(spark, delivery(i, helpful_vote=i)))

    assert unrelated_file.read_bytes() == b"no table"
    unrelated_file.write_bytes(original_bytes)
    assert rows(table.read(), "asin", "helpful_vote") == [("A", 3), ("old", 0)]
    assert len(list(tmp_path.glob("snapshots/copy=*/part=*"))) == 3


def test_adding_to_totals_reads_only_affected_partitions(spark, tmp_path):
    totals = TotalsTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], part=length("key")
    )
    totals.initialize(from_rows(spark, [("a", 1), ("bb", 2)], KEY_VALUE_SCHEMA))
    for unrelated_file in tmp_path.glob("snapshots/*/part=2/*.parquet"):
        # Corrupt the unrelated partition so that any scan of it fails.
        unrelated_file.write_bytes(b"no table")
    totals.add(from_rows(spark, [("a", 4)], KEY_VALUE_SCHEMA))
    assert rows(totals.read(parts=[1])) == [("a", 5)]
