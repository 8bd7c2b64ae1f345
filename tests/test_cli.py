"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from starsift.cli import main
from starsift.queries.directory import discover_queries
from starsift.storage import scratch
from tests.builders import (
    delivery,
    feed_df,
    json_line,
    raw_reviews_df,
    review,
    write_lines,
)
from tests.compare import rows


@pytest.fixture
def starsift(spark, monkeypatch):
    """Return a CLI runner that cleans up its own scratch tables, but not those of other tests."""
    monkeypatch.setattr(scratch, "_own_folders", set())
    return lambda *args: main([str(arg) for arg in args])


def test_list_describes_every_query(starsift, capsys):
    assert starsift("list") == 0
    assert "The mean rating." in capsys.readouterr().out


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"| `{name}` |" not in guide] == []


def test_query_writes_output_and_cleans_up_scratch(
    starsift, spark, small_data, tmp_path
):
    scratch_dir = Path(scratch.get_shared_folder(spark))
    paths_before = set(scratch_dir.glob("starsift/*"))
    command = ["query", "rejected_reviews", small_data, "--output", tmp_path / "out"]
    assert starsift(*command, "--format", "csv") == 0
    assert list(tmp_path.glob("out/*.csv"))
    assert set(scratch_dir.glob("starsift/*")) == paths_before


def test_existing_output_is_not_overwritten(starsift, small_data, tmp_path, capsys):
    assert starsift("query", "total_reviews", small_data, "--output", tmp_path) == 1
    assert "exists already" in capsys.readouterr().err


def test_clean_backfill_and_query_with_sql(starsift, spark, tmp_path, capsys):
    input_dir = tmp_path / "collected"
    late_dir = tmp_path / "late"
    output_dir = tmp_path / "out"
    raw_reviews_df(spark, review()).write.parquet(str(input_dir))
    raw_reviews_df(spark, review(helpful_vote=41)).write.parquet(str(late_dir))
    assert starsift("run", input_dir, output_dir, "--stages", 1, "--by-year") == 0
    assert starsift("backfill", output_dir, 2020, input_dir, late_dir) == 0
    assert (
        starsift(
            "sql", output_dir, "SELECT count(*) + sum(helpful_vote) AS n FROM reviews"
        )
        == 0
    )
    assert "| 43|" in capsys.readouterr().out


def test_erase_and_compact(starsift, spark, tmp_path, capsys):
    write_lines(
        tmp_path / "in/a.jsonl", json_line(), json_line(user_id="v", shop="north")
    )
    raw_reviews_df(spark, review()).write.parquet(str(tmp_path / "requests"))
    options = ["--stages", 1, "--by-year", "--keep-undeclared"]
    assert starsift("run", tmp_path / "in", tmp_path / "out", *options) == 0
    assert starsift("erase", tmp_path / "out", tmp_path / "requests") == 0
    assert starsift("compact", tmp_path / "out") == 0
    assert (
        "Erased 1 reviews for 1 requests.\nRewrote 0 years." in capsys.readouterr().out
    )
    assert rows(spark.read.parquet(str(tmp_path / "out/clean_reviews")), "shop") == [
        ("north",)
    ]


def test_streamed_reviews_are_queryable_with_sql(starsift, spark, tmp_path):
    write_lines(tmp_path / "in/a.jsonl", json_line(), json_line())
    assert starsift("ingest", tmp_path / "in", tmp_path / "out") == 0
    command = ["sql", tmp_path / "out", "SELECT asin FROM reviews"]
    assert starsift(*command, "--output", tmp_path / "a") == 0
    assert rows(spark.read.parquet(str(tmp_path / "a"))) == [("A",)]


@pytest.mark.parametrize(
    "command", [("merge", "product-performance"), ("follow", "daily-sentiment")]
)
def test_feed_records_update_target_table(starsift, spark, tmp_path, capsys, command):
    feed_df(spark, delivery(1, rating=4.25)).write.parquet(str(tmp_path / "in"))
    assert starsift(*command, tmp_path / "in", tmp_path / "out") == 0
    assert "4.25" in capsys.readouterr().out
