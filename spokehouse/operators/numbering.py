"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from spokehouse.operators import sizing
from spokehouse.sources.tables import materialize

_SMALL_GROUP_ROWS = 100_000
_MAX_ROWS_PER_TASK = 5_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    first: int = 1,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by`` and starting at ``first``.

    Ties are numbered in arbitrary order, so the result is deterministic if ``order_by`` covers all
    the columns that can differ.

    Args:
        df: The DataFrame to number.
        order_by: The sort keys.
        output_col: The name of the row number column.
        first: The number of the first row.
        group_sizes: Each value of the first sort key with its row count as ``size``. Only valid if
            that key is an ascending, low-cardinality column such as a date. If no group is too
            large for one task, rows are numbered per group, at half the cost.
    """
    # There is only one row per group, so compute the sizes once and keep them on the driver.
    sizes = None if group_sizes is None else group_sizes.toArrow()
    if sizes is not None and _are_groups_balanced(
        sizes, df.sparkSession.sparkContext.defaultParallelism
    ):
        numbered = _number_by_group(df, order_by, sizes)
    else:
        numbered = _number_by_range_partition(df, order_by)
    return numbered.select((col("_rows_before") + first).alias(output_col), *df.columns)


def _are_groups_balanced(sizes: pa.Table, num_tasks: int) -> bool:
    max_group_size, total_rows = (
        agg_func(sizes["size"]).as_py() or 0 for agg_func in (pc.max, pc.sum)
    )
    return max_group_size <= min(
        max(total_rows / num_tasks, _SMALL_GROUP_ROWS), _MAX_ROWS_PER_TASK
    )


def _number_by_group(
    df: DataFrame, order_by: Sequence[Column | str], sizes: pa.Table
) -> DataFrame:
    """Number each row by its index within its group plus the total size of preceding groups."""
    group_col = order_by[0]
    sizes = sizes.sort_by(group_col, null_placement="at_start")
    preceding_rows = pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["size"])
    offsets = df.sparkSession.createDataFrame(
        pa.table({"_group": sizes[group_col], "_start": preceding_rows})
    )
    # Repartition by row count, since Spark would otherwise size the sort tasks by compressed bytes.
    if (row_count := pc.sum(sizes["size"]).as_py() or 0) > sizing.ROWS_PER_TASK:
        df = df.repartition(
            sizing.estimate_tasks_for_rows(df.sparkSession, row_count), group_col
        )
    index_in_group = (
        row_number().over(Window.partitionBy(group_col).orderBy(*order_by)) - 1
    )
    return (
        df.withColumn("_place", index_in_group)
        .join(broadcast(offsets), col(group_col).eqNullSafe(col("_group")))
        .withColumn("_rows_before", col("_start") + col("_place"))
    )


def _number_by_range_partition(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number each row by its index within its range partition plus the size of preceding partitions.

    The partitions are balanced regardless of skew. They are materialized so that their boundaries
    stay fixed across retries.
    """
    # Using the input partition ID as the last sort key lets identical rows span several partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed = sorted_df.select(
        *df.columns,
        spark_partition_id().alias("_slice"),
        monotonically_increasing_id().alias("_place"),
    )
    indexed = materialize(indexed, "sorted")

    # One row per sorted partition, so the window and the broadcast below are always small.
    partition_stats = indexed.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_place").alias("low")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_slice")) - col("size")
    offsets = partition_stats.select(
        "_slice", (preceding_rows - col("low")).alias("_shift")
    )
    with_offsets = indexed.join(broadcast(offsets), "_slice")
    return with_offsets.withColumn("_rows_before", col("_place") + col("_shift"))
