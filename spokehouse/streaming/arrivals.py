"""File stream sources and trigger configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse.sources import storage
from spokehouse.sources.feeds import FEED_SCHEMAS


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming job.

    Attributes:
        files_per_batch: Maximum files per micro-batch; the rest are deferred to later batches.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If unset, the job
            processes all available files and then stops, which suits a scheduled run.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
        """Read a directory of Parquet files as a stream, using the feed's declared schema."""
        reader = spark.readStream.schema(FEED_SCHEMAS[feed])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            source_dir
        )

    def start(self, writer: DataStreamWriter, table_root: str) -> StreamingQuery:
        """Start the query that maintains the table, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = storage.join(table_root, "_checkpoint")
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


CATCH_UP_TRIGGER = TriggerConfig()
