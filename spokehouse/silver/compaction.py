"""Compact a table's small files into fewer, larger ones."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from spokehouse.operators.sizing import estimate_size_bytes
from spokehouse.sources import tables

TARGET_FILE_BYTES = 64 << 20


def compact(df: DataFrame, target_path: str, files: int | None = None) -> DataFrame:
    """Rewrite a stored table as evenly sized files at ``target_path``, which may be its own path.

    ``files`` defaults to one file per 64 MB, with a minimum of one. The rows are shuffled rather
    than coalesced, so the scan stays parallel even for a single output file.
    Adjacent rows stay together, which preserves the compression ratio without a sort.
    """
    if files is None:
        files = max(1, math.ceil(estimate_size_bytes(df) / TARGET_FILE_BYTES))
    repartitioned = (
        _repartition_evenly(df, files) if files > 1 else df.repartition(files)
    )
    return tables.write_and_reload(repartitioned, target_path)


def _repartition_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition into equally sized ranges of rows that are contiguous in storage order."""
    indexed = df.withColumns(
        {"_split": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    # One row per input split, so the windows and the broadcast below are always small.
    split_stats = indexed.groupBy("_split").agg(
        count("*").alias("size"), F.min("_place").alias("low")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_split")) - col("size")
    total_rows = F.sum("size").over(Window.partitionBy()).alias("_all_rows")
    offsets = split_stats.select(
        "_split", (preceding_rows - col("low")).alias("_shift"), total_rows
    )
    partition_id = floor(
        (col("_place") + col("_shift")) * num_partitions / col("_all_rows")
    )
    # A left join keeps every row even if the two scans produce different input splits.
    with_partition_id = indexed.join(broadcast(offsets), "_split", "left").select(
        *df.columns,
        pmod(coalesce(partition_id, "_split"), lit(num_partitions))
        .cast("int")
        .alias("_run")
    )
    return with_partition_id.repartitionById(num_partitions, "_run").drop("_run")
