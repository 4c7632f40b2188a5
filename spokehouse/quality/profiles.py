"""Feed profiling: row counts, column statistics and spot checks by product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField

from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.frames import union_by_name
from spokehouse.sources.datasets import SALES


def summarize_sales_feeds(sales: DataFrame) -> DataFrame:
    """Count the rows and source columns of each yearly sales feed."""
    source_columns = sales.drop("feed_folder", "load_date").columns
    return sales.groupBy("feed_folder").agg(
        count("*").alias("row_count"), lit(len(source_columns)).alias("column_count")
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-null count, mean, sample stddev, min and max.

    Unlike ``describe``, this covers date columns and keeps the statistics numeric. Fixed-width
    columns share one aggregation. String columns share another, because their min and max require
    a slower aggregation strategy.
    """
    string_fields = [
        field for field in df.schema if isinstance(field.dataType, StringType)
    ]
    field_groups = filter(
        None,
        ([field for field in df.schema if field not in string_fields], string_fields),
    )
    stats_arrays = (
        array(*(struct(*_build_column_statistics(field)) for field in group))
        for group in field_groups
    )
    return union_by_name(
        df.agg(stats.alias("columns")).select(inline("columns"))
        for stats in stats_arrays
    )


def sales_for_product(sales: DataFrame, product_key: int) -> DataFrame:
    """Return all order lines for one product. The filter is pushed down to the Parquet scan."""
    order_lines = sales.filter(col("product_key") == product_key).select(*SALES.columns)
    return type_dates(order_lines, *SALES.date_columns)


def _build_column_statistics(field: StructField) -> list[Column]:
    column = col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    null_double = lit(None).cast("double")
    return [
        lit(field.name).alias("column_name"),
        count(column).alias("value_count"),
        (avg(column).cast("double") if is_numeric else null_double).alias("mean"),
        (stddev_samp(column) if is_numeric else null_double).alias("stddev"),
        F.min(column).cast("string").alias("min_value"),
        F.max(column).cast("string").alias("max_value"),
    ]
