"""Control totals for reconciling a silver table before and after a reload or rewrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spokehouse.functions.numbers import total
from spokehouse.operators.grouping import sum_by


def compute_sales_totals(sales: DataFrame) -> DataFrame:
    """Return the row count, distinct row count, units and order date range per yearly feed."""
    row_counts = sum_by(sales.withColumn("copies", lit(1)), sales.columns)
    return row_counts.groupBy("feed_folder").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        total(col("copies") * col("order_quantity")).alias("units"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def compute_returns_totals(returns: DataFrame) -> DataFrame:
    """Aggregate returns into one row with the row count, units returned and latest return date."""
    return returns.agg(
        count("*").alias("row_count"),
        total("return_quantity").alias("units_returned"),
        F.max("return_date").alias("last_return_date"),
    )
