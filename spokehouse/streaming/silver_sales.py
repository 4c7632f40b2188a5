"""Streaming ingestion of order line files into the silver layer."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import SALES
from spokehouse.streaming.arrivals import CATCH_UP_TRIGGER, TriggerConfig


def start_sales_to_silver(
    spark: SparkSession,
    sales_folder: str,
    table_path: str,
    trigger: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Start a stream that appends order lines with parsed dates and load metadata, exactly once.

    The file sink records each committed batch's files in its metadata log. Spark reads the table
    through that log, so partial output from a failed batch is never visible.
    """
    order_lines_df = trigger.read(spark, sales_folder, SALES.feed)
    silver_df = refine(order_lines_df, SALES, "feed_folder", "load_date")
    return trigger.start(
        silver_df.writeStream.format("parquet").option("path", table_path), table_path
    )
