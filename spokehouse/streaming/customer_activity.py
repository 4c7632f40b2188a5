"""Running purchase aggregates per customer for the dashboard's churn metric."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from spokehouse.gold.measures import filter_valid_customer_lines
from spokehouse.operators.frames import filter_not_null, union_by_name
from spokehouse.operators.upsert_table import UpsertTable
from spokehouse.session import session_settings
from spokehouse.sources.datasets import SALES
from spokehouse.streaming.arrivals import CATCH_UP_TRIGGER, TriggerConfig


def start_customer_activity(
    spark: SparkSession,
    sales_dir: str,
    table_root: str,
    trigger: TriggerConfig = CATCH_UP_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track each customer's first and last order date, line count and distinct order count.

    The state store holds one entry per order and four aggregate values per customer. An order that
    spans micro-batches is therefore counted once, and entries stay a fixed size however much a
    customer buys. Only the customers updated in a micro-batch are upserted into the table.

    ``state_partitions`` defaults to the session's shuffle partitions. The count is fixed on the
    first run, and each partition adds overhead to every micro-batch, so size it to the feed.
    """
    lines = filter_valid_customer_lines(trigger.read(spark, sales_dir, SALES.feed))
    lines_with_order = filter_not_null(lines, "order_number")
    orders = _deduplicate_stream(
        lines_with_order.select("customer_key", "order_number")
    )
    activity = (
        union_by_name([lines.select("customer_key", "order_date"), orders])
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count("order_date").alias("line_count"),
            count("order_number").alias("orders"),
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        _table(spark, table_root).merge(batch_df.withColumn("batch_id", lit(batch_id)))

    writer = activity.writeStream.outputMode("update").foreachBatch(merge_batch)
    conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with session_settings(spark, conf):
        return trigger.start(writer, table_root)


def read_customer_activity(
    spark: SparkSession, table_root: str, lapse_days: int = 365
) -> DataFrame:
    """Read customer activity as of the last committed micro-batch.

    Customers are ``lapsed`` if their last order is more than ``lapse_days`` before the latest
    order date across all customers.
    """
    customers = _table(spark, table_root).read().drop("batch_id")
    latest_date = customers.agg(F.max("last_order_date")).scalar()
    return customers.withColumn(
        "lapsed", datediff(latest_date, "last_order_date") > lapse_days
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    On a stream, ``distinct`` shuffles every duplicate to the task that holds its state.
    Deduplicating each Arrow batch first limits the skew caused by a single very large order.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def _table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, root, "customer_key", order=["batch_id"])
