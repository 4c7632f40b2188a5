"""Size estimates for choosing join strategies and task counts. None of them triggers a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import storage

# Sorting or grouping this many narrow rows takes a few hundred MB of memory per task.
ROWS_PER_TASK = 1_000_000

_BYTES_PER_TASK = 128 << 20
_MAX_TASKS = 1 << 20
_MOST_FOOTERS = 256


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, derived from its input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_parquet_rows(df: DataFrame) -> int:
    """Estimate the row count of the DataFrame's input files, or return 0 unless all are Parquet.

    Counts come from the file footers. With many files, they are extrapolated from an evenly spaced
    sample.
    """
    files = sorted(df.inputFiles())
    if not files or not all(file.endswith(".parquet") for file in files):
        return 0
    sample_size = min(len(files), _MOST_FOOTERS)
    sampled_files = (files[i * len(files) // sample_size] for i in range(sample_size))
    sampled_row_count = sum(
        storage.parquet_row_count(df.sparkSession, file) for file in sampled_files
    )
    return sampled_row_count * len(files) // sample_size


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_tasks_for_bytes(spark: SparkSession, size_in_bytes: int) -> int:
    """Estimate the number of tasks for the given data size, with at least one task per core."""
    num_tasks = min(math.ceil(size_in_bytes / _BYTES_PER_TASK), _MAX_TASKS)
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def estimate_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Estimate tasks like ``estimate_tasks_for_bytes``, for rows held uncompressed in memory."""
    return estimate_tasks_for_bytes(spark, row_count * _BYTES_PER_TASK // ROWS_PER_TASK)
