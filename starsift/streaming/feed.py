"""Streaming source, base job class and replay helpers for the review feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.windows import first_per_group
from starsift.schema import FEED_SCHEMA
from starsift.storage import filesystem
from starsift.streaming.starting import start_query


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream deliveries from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(input_dir)


class FeedJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under one directory.

    A new instance with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, *segments: str) -> str:
        """Return a path under the job's directory."""
        return filesystem.join(self.folder, *segments)

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return deliveries

    @abstractmethod
    def store(self, df: DataFrame, trigger_id: int) -> None:
        """Write one micro-batch. Must be idempotent: a failure is retried with the same rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``deliveries``; see :func:`start_query` for ``interval``."""
        writer = self.prepare(deliveries).writeStream.foreachBatch(self.store)
        return start_query(writer, self.path("checkpoint"), interval)

    def catch_up(self, input_dir: str, files_per_trigger: int | None = None) -> None:
        """Process the files that arrived in ``input_dir`` since the last run, then stop."""
        self.start(
            read_feed_stream(self.spark, input_dir, files_per_trigger)
        ).awaitTermination()

    def first_deliveries(self, df: DataFrame, trigger_id: int) -> DataFrame:
        """Deduplicate deliveries within this micro-batch and against earlier micro-batches.

        Seen IDs are partitioned by ``batch_no``, which all duplicates of a delivery share. Feed
        batches can therefore arrive in any order, and each micro-batch reads only the partitions
        for the feed batches it contains.
        """
        seen_dir = self.path("seen")
        ids = df.select("delivery_id", "batch_no", lit(trigger_id).alias("trigger"))
        writer = ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(seen_dir, partitionBy=["batch_no", "trigger"])
        paths = [
            filesystem.literal(filesystem.join(seen_dir, f"batch_no={batch_no}"))
            for (batch_no,) in df.select("batch_no").distinct().collect()
        ]
        if not paths:
            return df
        seen_ids = (
            self.spark.read.option("basePath", seen_dir)
            .schema(ids.schema)
            .parquet(*paths)
        )
        processed_ids = seen_ids.filter(col("trigger") < trigger_id)
        deduplicated = first_per_group(df, ["delivery_id"], ["batch_no"])
        return deduplicated.join(processed_ids, "delivery_id", "left_anti")


def split_into_runs(feed: DataFrame, num_runs: int) -> list[DataFrame]:
    """Split a stored feed by batch into at most ``num_runs`` ordered chunks of similar size."""
    batch_no = col("batch_no")
    quantiles = [i / num_runs for i in range(1, num_runs)]
    bounds = (
        feed.agg(percentile_approx(batch_no, quantiles)).first()[0]
        if quantiles
        else None
    )
    chunks, remaining = [], feed
    for bound in sorted(set(bounds or [])):
        chunks.append(remaining.filter(batch_no <= bound))
        remaining = feed.filter(batch_no > bound)
    return [*chunks, remaining]


def replay(feed: DataFrame, job: FeedJob, num_runs: int = 3) -> DataFrame:
    """Replay a stored feed through ``job``, restarting it between runs, and return its result."""
    input_dir = job.path("inbox")
    for deliveries in split_into_runs(feed, num_runs):
        deliveries.write.parquet(input_dir, mode="append")
        job.catch_up(input_dir)
    return job.read()
