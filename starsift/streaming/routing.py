"""Routing of deliveries to on-time, late and invalid tables, so late reviews are not dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.operators.deliveries import delay_millis, classify_delivery
from starsift.schema import FEED_SCHEMA
from starsift.sources.tables import read_parquet
from starsift.streaming.feed import FeedJob


class DeliveryRouting(FeedJob):
    """Writes each delivery once, with all its columns, to the table ``routes/route=<route>``."""

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.withColumns(
            {"delay_ms": delay_millis(), "route": classify_delivery()}
        )

    def store(self, df: DataFrame, trigger_id: int) -> None:
        """Write all three routes in one pass; a retried micro-batch overwrites its partitions."""
        new_df = self.first_deliveries(df, trigger_id).withColumn(
            "trigger", lit(trigger_id)
        )
        writer = new_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path("routes"), partitionBy=["route", "trigger"])

    def read(self) -> DataFrame:
        """Read all three routes; filtering on ``route`` prunes the other partitions."""
        schema = f"{FEED_SCHEMA.toDDL()}, delay_ms bigint, route string, trigger bigint"
        return read_parquet(self.spark, self.path("routes"), schema).drop("trigger")
