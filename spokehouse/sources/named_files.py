"""A sink and a source for files whose paths come from a DataFrame column."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokehouse.session import session_settings
from spokehouse.sources import storage, task_io

# A Python worker buffers several batches at once and retains that memory after its task ends.
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def write_named_files(parts: DataFrame, root: str, journal: str | None = None) -> None:
    """Write each row as a file under ``root`` from the executors.

    Each file is written atomically, and task retries are idempotent. A task buffers only a few MB
    of content at a time, regardless of how many files it writes.

    Args:
        parts: Rows with a trusted relative ``path`` and text ``content``. If they also have a
            0-based ``part_no`` and ``is_last``, the path is a directory of ``part-NNNNN`` files.
        root: A directory on a file system that PyArrow can access from the executors.
        journal: A directory under the root. As files complete, their rows are appended to it as
            Parquet, without the content, so it stays accurate even if the job fails partway.
    """
    root_uri = storage.to_uri(parts.sparkSession, root)
    write = partial(task_io.write_batches, root_uri=root_uri, journal=journal)
    binary_parts = parts.withColumn("content", col("content").cast("binary"))
    written = binary_parts.mapInArrow(write, parts.drop("content").schema)
    with session_settings(parts.sparkSession, _SMALL_BATCH_CONFIG):
        written.write.format("noop").mode("append").save()


def read_named_files(parts: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column read from each row's ``path`` and optional ``part_no``.

    Spark's built-in readers take a list of paths, which would have to be collected to the driver.
    """
    read = partial(
        task_io.read_batches, root_uri=storage.to_uri(parts.sparkSession, root)
    )
    schema = StructType([*parts.schema, *StructType.fromDDL("content binary")])
    return parts.mapInArrow(read, schema)


def list_named_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """List the relative ``path`` and ``length`` of every file at or below ``names`` under ``root``.

    Hidden and empty files are skipped, as in Spark's built-in readers. Unlike those, this never
    collects the listing to the driver: tasks list the directories and repartition their entries.
    """
    root_uri = storage.to_uri(spark, root)
    parallelism = spark.sparkContext.defaultParallelism
    paths = spark.tvf.explode(lit(names).cast("array<string>")).toDF("path")
    paths = paths.withColumn("length", lit(None).cast("bigint"))

    def expand_paths(entries: DataFrame, deep: bool) -> DataFrame:
        list_entries = partial(task_io.list_batches, root_uri=root_uri, deep=deep)
        return entries.mapInArrow(list_entries, entries.schema)

    children = expand_paths(
        paths.repartition(max(min(len(names), parallelism), 1)), deep=False
    )
    return expand_paths(children.repartition(parallelism), deep=True)
