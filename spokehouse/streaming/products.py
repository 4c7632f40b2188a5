"""Streaming upserts from dated product files into the denormalized product dimension."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.gold.upserts import ProductDimension
from spokehouse.streaming.arrivals import CATCH_UP_TRIGGER, TriggerConfig


def start_products_upsert(
    spark: SparkSession,
    updates_folder: str,
    dimension: ProductDimension,
    trigger: TriggerConfig = CATCH_UP_TRIGGER,
) -> StreamingQuery:
    """Start a stream that upserts product updates into the dimension. Replays are idempotent."""
    updates_df = trigger.read(spark, updates_folder, "product_updates")
    writer = updates_df.writeStream.foreachBatch(
        lambda batch_df, _: dimension.merge(batch_df)
    )
    return trigger.start(writer, dimension.root)
