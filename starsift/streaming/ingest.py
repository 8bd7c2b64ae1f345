"""Streaming ingestion and cleaning of JSON Lines files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.cleaning import build_clean_view
from starsift.schema import CLEAN_REVIEW_SCHEMA
from starsift.sources import json_lines
from starsift.sources.tables import read_parquet
from starsift.storage import filesystem
from starsift.streaming.starting import start_query


class LandingIngest:
    """Appends reviews from landing files to a clean table and bad lines to a quarantine table.

    Both are Spark file sinks, which commit each micro-batch exactly once across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_trigger: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the clean and quarantine queries on ``landing_dir``."""
        lines = json_lines.stream_lines(self.spark, landing_dir, files_per_trigger)
        parsed = json_lines.parse_review_lines(lines)
        return [
            self._append(
                build_clean_view(json_lines.good_reviews(parsed)),
                "clean_reviews",
                interval,
            ),
            self._append(json_lines.bad_lines(parsed), "quarantine", interval),
        ]

    def _append(
        self, df: DataFrame, table_name: str, interval: str | None
    ) -> StreamingQuery:
        checkpoint_dir = filesystem.join(self.folder, "checkpoints", table_name)
        writer = df.writeStream.option("path", filesystem.join(self.folder, table_name))
        return start_query(writer.format("parquet"), checkpoint_dir, interval)

    def catch_up(self, landing_dir: str, files_per_trigger: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        queries = self.start(landing_dir, files_per_trigger=files_per_trigger)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        """Read the clean reviews ingested so far."""
        path = filesystem.join(self.folder, "clean_reviews")
        return read_parquet(self.spark, path, CLEAN_REVIEW_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        """Read the lines quarantined so far."""
        path = filesystem.join(self.folder, "quarantine")
        return read_parquet(
            self.spark, path, "file_name string, line string, reason string"
        )
