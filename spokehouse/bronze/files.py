"""Read and write bronze files and the commit log that tracks completed targets.

A target is always the folder ``<bronze root>/<folder>/<file name>``, regardless of size. It has one
file per part (see ``spokehouse.bronze.hosts``), starting at ``part-00000``. Each file includes the
header and quotes all values, so any CSV reader can load the full target and a task can validate its
records against the header without a shuffle. A single file written to a target path by another tool
can also be read.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    rtrim,
    sequence,
    shiftleft,
    size,
    split_part,
    when,
)

from spokehouse.bronze.hosts import PART_BYTES, RemoteHost
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions import csv_text
from spokehouse.functions.numbers import total
from spokehouse.functions.text import lower_ascii
from spokehouse.operators.sizing import estimate_tasks_for_bytes
from spokehouse.operators.versions import get_latest_versions
from spokehouse.sources import storage
from spokehouse.sources.named_files import (
    list_named_files,
    read_named_files,
    write_named_files,
)
from spokehouse.sources.tables import materialize
from spokehouse.sources.task_io import VISIBLE_SUFFIX

_COMMIT_LOG_FOLDER = "_receipts"
_COMMIT_LOG_SCHEMA = (
    "p_sink_folder string, p_file_name string, run_no int, rel_url string, "
    "part_no int, is_last boolean, records int, source_bytes bigint"
)
_ESTIMATED_RECORD_BYTES = 100


def get_latest_run_no(spark: SparkSession, bronze_root: str) -> int:
    """Return the latest ingestion run number for a bronze root, or 0 if there are no runs."""
    runs = storage.find(spark, storage.join(bronze_root, _COMMIT_LOG_FOLDER, "[0-9]*"))
    return max(map(int, runs), default=0)


def start_run(spark: SparkSession, bronze_root: str) -> int:
    """Allocate the next run number for a bronze root, starting at 1."""
    run_no = get_latest_run_no(spark, bronze_root) + 1
    storage.make_folder(
        spark, storage.join(bronze_root, _COMMIT_LOG_FOLDER, str(run_no))
    )
    return run_no


def write_bronze(parts: DataFrame, bronze_root: str, run_no: int) -> None:
    """Write parts and record each in the commit log once written. Target names must be path-safe."""
    # Write an empty source as one blank line, because Spark omits zero-byte files from listings.
    content = csv_text.to_quoted_csv(array_compact(concat(array("header"), "records")))
    files = parts.select(
        *TARGET_KEY_COLUMNS,
        lit(run_no).alias("run_no"),
        "rel_url",
        "part_no",
        "is_last",
        size("records").alias("records"),
        "source_bytes",
        concat_ws("/", *TARGET_KEY_COLUMNS).alias("path"),
        content.alias("content"),
    )
    write_named_files(files, bronze_root, journal=f"{_COMMIT_LOG_FOLDER}/{run_no}")


def get_completed_targets(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Return each completed target with the ``run_no`` that wrote it, its ``rel_url`` and its size.

    Size is reported as ``records``, ``source_bytes`` and ``parts``. A target is complete when the
    latest run that wrote to it has a commit log entry for every part.
    """
    run_folders = _list_matching_paths(
        spark, storage.join(bronze_root, _COMMIT_LOG_FOLDER), "*"
    )
    commit_log = spark.read.schema(_COMMIT_LOG_SCHEMA).parquet(*run_folders)
    part_count = F.max(when(col("is_last"), col("part_no") + 1))
    target_versions = (
        commit_log.repartition(*TARGET_KEY_COLUMNS)
        .distinct()
        .groupBy(*TARGET_KEY_COLUMNS, "run_no", "rel_url")
        .agg(
            F.sum("records").alias("records"),
            F.sum("source_bytes").alias("source_bytes"),
            part_count.alias("parts"),
            (count("*") == part_count).alias("is_whole"),
        )
    )
    return (
        get_latest_versions(target_versions, TARGET_KEY_COLUMNS, ["run_no"])
        .filter("is_whole")
        .drop("is_whole")
    )


def read_bronze(
    spark: SparkSession,
    bronze_root: str,
    folder: str = "[!_]*",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read the parts of all targets in folders matching a glob pattern such as ``Sales *``.

    Files much larger than ``part_bytes``, which other tools may write, are read by byte range.
    ``part_no`` starts at 0 and increases within each target, but may have gaps.
    """
    files = materialize(list_stored_files(spark, bronze_root, folder), "listing")
    max_file_bytes = 3 * part_bytes
    is_oversized = col("length") > max_file_bytes
    file_count, total_bytes, has_oversized = files.agg(
        count("*"), total("length"), bool_or(is_oversized)
    ).first()
    small_files = files.filter(~is_oversized).select(
        *TARGET_KEY_COLUMNS, "base_no", col("rel_url").alias("path")
    )
    repartitioned_df = small_files.repartition(
        max(min(file_count, estimate_tasks_for_bytes(spark, total_bytes)), 1)
    )
    contents = read_named_files(repartitioned_df, bronze_root)
    parts = _split_into_lines(contents.withColumnRenamed("base_no", "part_no"))
    if not has_oversized:
        return parts

    oversized_files = files.filter(is_oversized).select(
        *TARGET_KEY_COLUMNS, "base_no", "rel_url"
    )
    host = RemoteHost(storage.to_uri(spark, bronze_root), part_bytes)
    range_parts = host.fetch(host.find(oversized_files), oversized_files)
    range_parts = range_parts.withColumn("part_no", col("base_no") + col("part_no"))
    return parts.unionByName(range_parts.select(*parts.columns))


def read_targets(targets: DataFrame, bronze_root: str) -> DataFrame:
    """Read parts for a subset of ``get_completed_targets`` without opening or listing other files."""
    part_numbers = explode(sequence(lit(0), col("parts") - 1)).alias("part_no")
    requested_parts = targets.select(
        *TARGET_KEY_COLUMNS,
        concat_ws("/", *TARGET_KEY_COLUMNS).alias("path"),
        part_numbers,
    )
    record_count = targets.agg(total("records")).first()[0]
    repartitioned_df = requested_parts.repartition(
        estimate_tasks_for_bytes(
            targets.sparkSession, record_count * _ESTIMATED_RECORD_BYTES
        )
    )
    return _split_into_lines(read_named_files(repartitioned_df, bronze_root))


def list_targets(spark: SparkSession, bronze_root: str, folder: str) -> DataFrame:
    """List the folder and file name of each target ``read_bronze`` would read, without opening it."""
    return (
        list_stored_files(spark, bronze_root, folder)
        .filter(col("base_no") == 0)
        .select(*TARGET_KEY_COLUMNS)
    )


def explode_records(
    parts: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per ``record``, with ``keep_cols``, ``part_no`` and ``place`` (index in the part).

    With ``keep_empty``, an empty part produces one row with a null record.
    """
    # With a non-outer explode, Spark infers an array size filter that splits every file twice.
    records = parts.select(
        *keep_cols, "part_no", posexplode_outer("records").alias("place", "record")
    )
    return records if keep_empty else records.filter(isnotnull("record"))


@cache
def header_names() -> Column:
    """Parse a part's ``header`` into column names, unquoted and lowercased but not trimmed."""
    return csv_text.split_fields(lower_ascii("header"))


@cache
def record_fields() -> Column:
    """Parse a ``record`` into an array of field values."""
    return csv_text.split_fields(col("record"))


def with_record_no(
    records: DataFrame, parts: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Add ``record_no``, a 1-based row number across all parts with the same ``file_keys``.

    ``parts`` must have either a ``records`` array or a ``record_count`` column.
    """
    record_count = (
        col("record_count") if "record_count" in parts.columns else size("records")
    )
    offset = (
        F.sum(record_count).over(Window.partitionBy(*file_keys).orderBy("part_no"))
        - record_count
    )
    part_starts = parts.select(*file_keys, "part_no", (offset + 1).alias("record_no"))
    joined_df = records.join(part_starts, [*file_keys, "part_no"])
    return joined_df.withColumn("record_no", col("record_no") + col("place"))


def require_root(spark: SparkSession, bronze_root: str) -> None:
    """Raise if the bronze root does not exist, so a mistyped path is not treated as empty."""
    if not storage.exists(spark, bronze_root):
        raise FileNotFoundError(f"there is no bronze root at {bronze_root}")


def list_stored_files(
    spark: SparkSession, bronze_root: str, folder: str = "[!_]*"
) -> DataFrame:
    """List files in folders matching a glob pattern, with their target, ``rel_url`` and ``length``."""
    require_root(spark, bronze_root)
    folders = storage.find(spark, storage.join(bronze_root, folder))
    files = list_named_files(spark, bronze_root, folders).withColumnRenamed(
        "path", "rel_url"
    )
    rel_url = col("rel_url")
    folder_name, file_name, part_name = (
        split_part(rel_url, lit("/"), lit(n)) for n in (1, 2, 3)
    )
    part_no = regexp_extract(part_name, "[0-9]+", 0).try_cast("bigint")
    return files.withColumns(
        {
            "p_sink_folder": folder_name,
            "p_file_name": rtrim(file_name, lit(VISIBLE_SUFFIX)),
            # Reserve the low 32 bits for the split index in case the file is read by byte range.
            "base_no": shiftleft(coalesce(part_no, lit(0)), 32),
        }
    )


def _split_into_lines(files: DataFrame) -> DataFrame:
    lines = csv_text.split_lines(
        csv_text.drop_byte_order_mark(col("content").cast("string"))
    )
    return files.withColumn("lines", lines).select(
        *TARGET_KEY_COLUMNS,
        "part_no",
        get("lines", 0).alias("header"),
        F.slice("lines", 2, size("lines")).alias("records"),
    )


def _list_matching_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    names = storage.find(spark, storage.join(parent, pattern))
    return [storage.join(parent, name) for name in names]
