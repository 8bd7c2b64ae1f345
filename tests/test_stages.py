"""Test how the four-stage pipeline handles changed and missing input."""

from pathlib import Path

import pytest

from starsift.errors import MissingInputError
from starsift.plans import stages
from starsift.plans.layout import OutputLayout
from starsift.plans.stages import run_stages
from starsift.sinks.tables import write_table
from tests.builders import json_line, read_json, write_lines
from tests.compare import rows


@pytest.fixture
def layout(tmp_path) -> OutputLayout:
    return OutputLayout(tmp_path / "out")


@pytest.fixture
def landing(tmp_path) -> str:
    write_lines(
        tmp_path / "in/reviews.jsonl", json_line(), json_line(asin="B", rating=2)
    )
    return str(tmp_path / "in")


def test_cleaning_reruns_when_input_file_is_added(spark, landing, layout):
    run_stages(spark, landing, layout.root, [1])
    write_lines(Path(landing, "more.jsonl"), json_line(asin="C"))
    assert run_stages(spark, landing, layout.root, [1]) == [1]
    assert read_json(layout.report("cleaning"))["rows_written"] == 3


def test_cleaning_reruns_after_same_size_input_edit(spark, landing, layout):
    run_stages(spark, landing, layout.root, [1])
    path = Path(landing, "reviews.jsonl")
    path.write_text(path.read_text().replace("5.0", "1.0"))
    assert run_stages(spark, landing, layout.root, [1]) == [1]
    assert rows(spark.read.parquet(layout.clean_reviews), "rating") == [(1.0,), (2.0,)]


@pytest.mark.parametrize("stage", stages.STAGES)
def test_stage_raises_on_missing_input(spark, layout, stage):
    with pytest.raises(MissingInputError):
        run_stages(spark, f"{layout.root}/absent", layout.root, [stage])
