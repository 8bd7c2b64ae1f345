"""Tests for streaming jobs across restarts, replayed micro-batches and late-arriving updates."""

from pathlib import Path

import pytest

from starsift.streaming.category_trend import CategoryTrend
from starsift.streaming.feed import FeedJob, split_into_runs
from starsift.streaming.helpful import MostHelpfulList
from starsift.streaming.ingest import LandingIngest
from starsift.streaming.routing import DeliveryRouting
from starsift.streaming.sentiment import DailySentiment
from starsift.streaming.sittings import AuthorSittings
from tests.builders import (
    DAY,
    FEED_START,
    MINUTE,
    catalog_df,
    delivery,
    feed_df,
    json_line,
    product,
    write_lines,
)
from tests.compare import rows


def process_deliveries(job: FeedJob, *deliveries: dict) -> None:
    feed_df(job.spark, *deliveries).coalesce(1).write.parquet(
        job.path("inbox"), mode="append"
    )
    job.catch_up(job.path("inbox"))


def category_trend(spark, folder: str) -> CategoryTrend:
    return CategoryTrend(spark, folder, catalog_df(spark, product("A")))


@pytest.mark.parametrize(
    "make_job",
    [DailySentiment, DeliveryRouting, MostHelpfulList, AuthorSittings, category_trend],
)
def test_micro_batch_replay_after_crash_is_idempotent(spark, tmp_path, make_job):
    job = make_job(spark, str(tmp_path))
    process_deliveries(job, delivery(1), delivery(2, asin="B", rating=1.0))
    expected_rows = rows(job.read())

    # Simulate a crash after the rows are written but before Spark commits the micro-batch.
    for commit_file in Path(job.path("checkpoint", "commits")).iterdir():
        commit_file.unlink()
    restarted_job = make_job(spark, str(tmp_path))
    process_deliveries(restarted_job, delivery(1))
    assert expected_rows and rows(restarted_job.read()) == expected_rows


@pytest.mark.parametrize("make_job", [DeliveryRouting, category_trend])
def test_duplicate_and_out_of_order_batches_are_counted_once(spark, tmp_path, make_job):
    early = delivery(1, batch_no=1)
    late = delivery(2, batch_no=50, rating=1.0)
    ordered_job, unordered_job = (
        make_job(spark, str(tmp_path / name)) for name in ("in order", "mixed")
    )
    process_deliveries(ordered_job, early, late)
    for deliveries in ([late], [late, late], [early, early], [early]):
        process_deliveries(unordered_job, *deliveries)
    assert rows(unordered_job.read()) == rows(ordered_job.read())


def test_top_helpful_skips_full_recompute_when_cutoff_does_not_drop(
    spark, tmp_path, monkeypatch
):
    job = MostHelpfulList(spark, str(tmp_path), count=2)
    monkeypatch.setattr(job.reviews, "read", None)
    process_deliveries(
        job,
        delivery(1, asin="A", helpful_vote=5),
        delivery(2, asin="B", helpful_vote=9),
    )
    process_deliveries(
        job,
        delivery(3, 2, asin="B", helpful_vote=6),
        delivery(4, 2, asin="C", helpful_vote=7),
    )
    assert rows(job.read(), "position", "asin") == [(1, "C"), (2, "B")]


def test_top_helpful_promotes_runner_up_when_top_review_loses_votes(spark, tmp_path):
    job = MostHelpfulList(spark, str(tmp_path), count=1)
    process_deliveries(
        job,
        delivery(1, asin="A", helpful_vote=5),
        delivery(2, asin="B", helpful_vote=9),
    )
    assert rows(job.read(), "asin") == [("B",)]
    process_deliveries(job, delivery(3, batch_no=2, asin="B", helpful_vote=1))
    assert rows(job.read(), "asin") == [("A",)]


def test_late_arriving_review_merges_two_sessions(spark, tmp_path):
    job = AuthorSittings(spark, str(tmp_path))
    process_deliveries(
        job, delivery(1), delivery(2, timestamp=FEED_START + 60 * MINUTE)
    )
    assert rows(job.read(), "review_count") == [(1,), (1,)]
    process_deliveries(job, delivery(3, batch_no=2, timestamp=FEED_START + 30 * MINUTE))
    assert rows(job.read()) == [("u", FEED_START, FEED_START + 60 * MINUTE, 3)]
    process_deliveries(job, delivery(4, batch_no=3, timestamp=FEED_START + 90 * MINUTE))
    assert rows(job.read()) == [("u", FEED_START, FEED_START + 90 * MINUTE, 4)]


def test_router_does_not_drop_deliveries_with_old_event_times(spark, tmp_path):
    job = DeliveryRouting(spark, str(tmp_path))
    process_deliveries(job, delivery(1, delay=7 * DAY), delivery(2, delay=7 * DAY + 1))
    process_deliveries(
        job, delivery(3, batch_no=2, timestamp=0), delivery(4, batch_no=2, text=" ")
    )
    expected_routes = [(1, "on_time"), (2, "late"), (3, "on_time"), (4, "invalid")]
    assert rows(job.read(), "delivery_id", "route") == expected_routes


def test_landing_ingest_deduplicates_across_files_and_restarts(spark, tmp_path):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_lines(landing_dir / "a.jsonl", json_line(), "{made up and cut off")
    LandingIngest(spark, output_dir).catch_up(str(landing_dir))
    write_lines(landing_dir / "b.JSONL", json_line(), json_line(asin="B", timestamp=0))
    write_lines(landing_dir / "c.jsonl.tmp", json_line(asin="unfinished"))

    job = LandingIngest(spark, output_dir)
    job.catch_up(str(landing_dir))
    assert rows(job.read(), "asin") == [("A",), ("B",)]
    assert rows(job.read_quarantine(), "file_name", "reason") == [
        ("a.jsonl", "malformed")
    ]


def test_split_into_runs_preserves_batch_boundaries_and_order(spark):
    batch_numbers = [1, 1, 2, 3, 3, 3, 3, 7, 9]
    deliveries_df = feed_df(
        spark, *[delivery(i, batch_no) for i, batch_no in enumerate(batch_numbers)]
    )
    runs = [
        [batch_no for (batch_no,) in rows(run_df, "batch_no")]
        for run_df in split_into_runs(deliveries_df, 3)
    ]
    assert runs == [[1, 1, 2], [3, 3, 3, 3], [7, 9]]
