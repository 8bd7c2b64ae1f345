"""Stage 1: clean the raw reviews and write the clean table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starsift.functions.dates import year_start_millis
from starsift.functions.names import quoted
from starsift.operators import audits, cleaning
from starsift.operators.columns import require_columns, union_by_name
from starsift.plans.layout import OutputLayout
from starsift.schema import REVIEW_COLUMNS
from starsift.sinks.reports import write_report
from starsift.sinks.tables import write_reviews, write_table
from starsift.sources import json_lines
from starsift.storage import filesystem
from starsift.storage.scratch import Scratch
from starsift.storage.year_table import YearTable


@dataclass(frozen=True)
class CleaningReport:
    """Input profile, per-rule row counts and output statistics of a cleaning run."""

    input_rows: int
    input_schema: dict[str, str]
    input_nulls: dict[str, int]
    rules: dict[str, dict[str, int]]
    filled_votes: int
    rows_written: int
    files_written: int


def _null_count_aggregates(raw: DataFrame) -> list[Column]:
    return [
        F.sum(when(quoted(name).isNull(), col(cleaning.COPY_COUNT_COLUMN))).alias(
            f"nulls_{i}"
        )
        for i, name in enumerate(raw.columns)
    ]


def clean_and_store(
    raw: DataFrame, layout: OutputLayout, by_year: bool = False
) -> CleaningReport:
    """Clean the reviews and overwrite the clean table, optionally partitioned by year.

    The input is read once: the profile and the rule counts are observed during the write.
    """
    require_columns(raw, cleaning.REQUIRED_COLUMNS, "Cleaning")
    deduplicated = cleaning.deduplicate_with_counts(raw).select(
        "*", *audits.rule_flag_columns()
    )
    count_exprs = [*audits.rule_count_aggregates(), *_null_count_aggregates(raw)]
    observation = Observation()
    valid_reviews = cleaning.keep_valid_reviews(
        deduplicated.observe(observation, *count_exprs)
    )
    cleaned = cleaning.fill_and_derive_columns(
        valid_reviews.select(*map(quoted, raw.columns))
    )
    stored = write_reviews(cleaned, layout.clean_reviews, by_year)

    write_stats = audits.summarize_file_layout(stored).first()
    rows_written = write_stats.row_count or 0
    counts = observation.get if rows_written else {}
    if counts.get("kept_rows") != rows_written:
        # Tasks retried after executor loss are observed twice, and an empty plan is never observed.
        counts = deduplicated.agg(*count_exprs).first().asDict()

    report = CleaningReport(
        input_rows=counts["raw_rows"],
        input_schema=dict(raw.dtypes),
        input_nulls={
            name: counts[f"nulls_{i}"] or 0 for i, name in enumerate(raw.columns)
        },
        rules={
            rule: {
                "rows_before": counts[before],
                "rows_after": counts[after],
                "rows_removed": counts[before] - counts[after],
            }
            for rule, (before, after) in audits.CLEANING_STEPS.items()
        },
        filled_votes=counts["filled_votes"],
        rows_written=rows_written,
        files_written=write_stats.file_count,
    )
    write_report(raw.sparkSession, layout.report("cleaning"), report)
    return report


def ingest_json_lines(
    spark: SparkSession,
    landing_path: str,
    layout: OutputLayout,
    by_year: bool = False,
    keep_undeclared: bool = False,
) -> CleaningReport:
    """Clean the JSON Lines files at ``landing_path`` and quarantine malformed lines.

    Parsing is the most expensive step, so it is materialized once and reused by both outputs.
    ``keep_undeclared`` costs two extra passes to discover and read fields not in the schema.
    """
    parsed = json_lines.parse_review_lines(json_lines.read_lines(spark, landing_path))
    with Scratch(spark) as scratch:
        if keep_undeclared:
            parsed = scratch.store(parsed.drop(*REVIEW_COLUMNS))
        else:
            parsed = scratch.store(json_lines.forget_good_lines(parsed))
        quarantine_lines(parsed, layout)
        return clean_and_store(
            json_lines.good_reviews(parsed, keep_undeclared), layout, by_year
        )


def quarantine_lines(parsed: DataFrame, layout: OutputLayout) -> DataFrame:
    """Quarantine malformed lines with their source and reason, and return the written table."""
    return write_table(
        json_lines.bad_lines(parsed), filesystem.join(layout.quarantine, "lines")
    )


def quarantine_rejects(raw: DataFrame, layout: OutputLayout) -> DataFrame:
    """Quarantine rejected rows with all columns and the reason, and return the written table."""
    return write_table(
        audits.rejected_reviews(raw), filesystem.join(layout.quarantine, "reviews")
    )


def backfill_year(table_path: str, year: int, *sources: DataFrame) -> DataFrame:
    """Rebuild one year partition from the union of ``sources`` and return the full table.

    Only that year is read from the sources, and other partitions are left untouched. This is a
    no-op if the sources have no clean reviews for that year.
    """
    timestamp = col("timestamp")
    in_year = (timestamp >= year_start_millis(year)) & (
        timestamp < year_start_millis(year + 1)
    )
    combined = union_by_name(
        source.filter(in_year).select(*REVIEW_COLUMNS) for source in sources
    )
    table = YearTable(combined.sparkSession, table_path)
    table.replace(cleaning.clean_reviews(combined))
    return table.read()
