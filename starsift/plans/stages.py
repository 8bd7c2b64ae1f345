"""Run the four pipeline stages in order, resuming after an interruption.

Each stage has a checkpoint record. It is cleared before the stage modifies its output and written
on success, so partial output is never treated as complete. The checkpoint also stores the stage's
input state, so new input files or a rerun invalidate the downstream stages.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsift.errors import MissingInputError, StarsiftError
from starsift.plans.analysis import run_analysis
from starsift.plans.cleaning import clean_and_store, ingest_json_lines
from starsift.plans.findings import run_findings
from starsift.plans.layout import OutputLayout
from starsift.plans.statistics import run_statistics
from starsift.sinks.exports import ExportReport
from starsift.sinks.reports import read_report, write_report
from starsift.sources.json_lines import has_json_lines
from starsift.sources.tables import read_parquet
from starsift.storage import filesystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunContext:
    spark: SparkSession
    reviews_path: str
    metadata_path: str | None
    layout: OutputLayout
    by_year: bool
    keep_undeclared: bool

    def input_state(self, path: str | None) -> list:
        """Return the path and a fingerprint that detects added, removed or modified files."""
        return [path, filesystem.fingerprint_files(self.spark, path)]

    def clean_state(self) -> list:
        """Return the cleaning stage's run ID and the clean table's file state.

        The file state detects changes made by a backfill or erasure.
        """
        return [self.record(1).get("id"), self.input_state(self.layout.clean_reviews)]

    def record_path(self, stage: int) -> str:
        return self.layout.report(f"stage_{stage}")

    def record(self, stage: int) -> dict:
        """Return the stage's checkpoint record, or an empty dict if it has not completed."""
        return read_report(self.spark, self.record_path(stage))


def _success_marker_path(*folder: str) -> str:
    return filesystem.join(*folder, filesystem.SUCCESS_MARKER)


def _export_marker_paths(folder: str, report: ExportReport) -> list[str]:
    if report.failed:
        raise StarsiftError(f"Some exports to {folder} failed: {report.failed}")
    return [_success_marker_path(folder, name) for name in report.exported]


def _run_cleaning_stage(run: _RunContext) -> list[str]:
    if has_json_lines(run.spark, run.reviews_path):
        ingest_json_lines(
            run.spark, run.reviews_path, run.layout, run.by_year, run.keep_undeclared
        )
    else:
        clean_and_store(
            read_parquet(run.spark, run.reviews_path), run.layout, run.by_year
        )
    return [_success_marker_path(run.layout.clean_reviews)]


def _run_statistics_stage(run: _RunContext) -> list[str]:
    return _export_marker_paths(
        run.layout.statistics, run_statistics(run.spark, run.layout)
    )


def _run_analysis_stage(run: _RunContext) -> list[str]:
    report = run_analysis(run.spark, run.layout, run.metadata_path)
    return [
        *_export_marker_paths(run.layout.product_analysis, report.products),
        *_export_marker_paths(run.layout.review_analysis, report.reviews),
        *(
            [_success_marker_path(run.layout.enriched_reviews)]
            if report.enriched
            else []
        ),
    ]


def _run_findings_stage(run: _RunContext) -> list[str]:
    if not run.record(3):
        raise MissingInputError(
            f"{run.layout.root} holds no finished analysis; run stage 3 first"
        )
    return [run_findings(run.spark, run.layout).path]


@dataclass(frozen=True)
class _Stage:
    """Pipeline stage: ``job`` returns its success marker paths, ``sources`` its input state."""

    job: Callable[[_RunContext], list[str]]
    sources: Callable[[_RunContext], list]


STAGES = {
    1: _Stage(
        _run_cleaning_stage,
        lambda run: [
            run.input_state(run.reviews_path),
            run.by_year,
            run.keep_undeclared,
        ],
    ),
    2: _Stage(_run_statistics_stage, lambda run: [run.clean_state()]),
    3: _Stage(
        _run_analysis_stage,
        lambda run: [run.clean_state(), run.input_state(run.metadata_path)],
    ),
    4: _Stage(_run_findings_stage, lambda run: [run.record(3).get("id")]),
}


def _is_up_to_date(run: _RunContext, stage: int, input_state: list) -> bool:
    checkpoint = run.record(stage)
    return checkpoint.get("sources") == input_state and all(
        filesystem.exists(run.spark, path) for path in checkpoint["proofs"]
    )


def run_stages(
    spark: SparkSession,
    reviews_path: str,
    output_path: str,
    stages: Iterable[int] = tuple(STAGES),
    metadata_path: str | None = None,
    rerun: bool = False,
    by_year: bool = False,
    keep_undeclared: bool = False,
) -> list[int]:
    """Run cleaning (1), statistics (2), analysis (3) and findings (4); return the stages executed.

    ``reviews_path`` is a Parquet table, a JSON Lines file or a directory of such files. Unless
    ``rerun`` is set, a completed stage is skipped if its input file names, sizes and modification
    times are unchanged. ``by_year`` partitions the clean table by year, and ``keep_undeclared``
    preserves JSON fields that are not in the schema.
    """
    requested_stages = sorted(set(stages))
    if not set(requested_stages) <= set(STAGES):
        raise ValueError(f"The stages are {list(STAGES)}, not {requested_stages}")
    run = _RunContext(
        spark,
        reviews_path,
        metadata_path,
        OutputLayout(output_path),
        by_year,
        keep_undeclared,
    )
    executed_stages = []
    for stage in requested_stages:
        # Capture the input state first, so files that arrive mid-job are not marked as processed.
        input_state = STAGES[stage].sources(run)
        if not rerun and _is_up_to_date(run, stage, input_state):
            log.info("Stage %d is finished and is kept", stage)
            continue
        write_report(spark, run.record_path(stage), {})
        checkpoint = {
            "id": uuid.uuid4().hex,
            "sources": input_state,
            "proofs": STAGES[stage].job(run),
        }
        write_report(spark, run.record_path(stage), checkpoint)
        executed_stages.append(stage)
    return executed_stages
