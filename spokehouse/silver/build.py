"""Build the silver tables from bronze CSV folders or Parquet feeds.

Under the silver root, each dataset has a table named after it. ``_quarantine/<dataset>`` holds its
rejected records, and ``_header_errors/<dataset>`` lists its files with an invalid header.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokehouse.bronze.files import (
    get_completed_targets,
    get_latest_run_no,
    list_targets,
    read_bronze,
)
from spokehouse.operators.comparison import has_same_rows, summarize_table
from spokehouse.operators.frames import union_by_name
from spokehouse.session import run_concurrently
from spokehouse.silver.refine import refine
from spokehouse.silver.validation import CheckedRecords
from spokehouse.sources import storage, tables
from spokehouse.sources.datasets import DATASETS, Dataset
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.tables import WriteMode

logger = logging.getLogger(__name__)


def silver_path(silver_root: str, dataset: Dataset) -> str:
    """Return the path of a dataset's silver table."""
    return storage.join(silver_root, dataset.name)


def quarantine_path(silver_root: str, dataset: Dataset) -> str:
    """Return the path of a dataset's quarantine table."""
    return storage.join(silver_root, "_quarantine", dataset.name)


def header_errors_path(silver_root: str, dataset: Dataset) -> str:
    """Return the path of the table that lists a dataset's files with an invalid header."""
    return storage.join(silver_root, "_header_errors", dataset.name)


def read_silver(spark: SparkSession, silver_root: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's silver table."""
    return spark.read.parquet(silver_path(silver_root, dataset))


def read_quarantine(
    spark: SparkSession, silver_root: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Read the quarantined records for the given datasets."""
    return spark.read.parquet(
        *(quarantine_path(silver_root, dataset) for dataset in datasets)
    )


def write_silver(
    df: DataFrame, dataset: Dataset, silver_root: str, mode: WriteMode = "ignore"
) -> bool:
    """Write a feed's rows as the dataset's silver table and return whether it was written."""
    return tables.write_table(
        refine(df, dataset), silver_path(silver_root, dataset), mode
    )


def append_silver(df: DataFrame, dataset: Dataset, silver_root: str) -> None:
    """Append a feed's rows to the dataset's silver table. Gold views reflect them immediately."""
    refine(df, dataset).write.parquet(silver_path(silver_root, dataset), mode="append")


def silver_from_feeds(
    feeds: FeedReader,
    silver_root: str,
    datasets: Sequence[Dataset] = DATASETS,
    mode: WriteMode = "ignore",
) -> None:
    """Write silver tables from Parquet feeds, whose numeric columns need no validation.

    If ``ignore`` mode skips an existing table that differs from its feed, a warning is logged.
    """

    def write_dataset(dataset: Dataset) -> None:
        feed = feeds.of(dataset)
        if not write_silver(feed, dataset, silver_root, mode):
            if not has_same_rows(
                refine(feed, dataset), read_silver(feeds.spark, silver_root, dataset)
            ):
                logger.warning(
                    "silver %s differs from its feed; use 'overwrite'", dataset.name
                )

    run_concurrently(feeds.spark, write_dataset, datasets)


def build_silver(
    spark: SparkSession, bronze_root: str, silver_root: str, mode: WriteMode = "ignore"
) -> list[str]:
    """Load all eight datasets from bronze, and return the names of the tables that were written.

    ``ignore`` mode skips completed tables, so retrying an interrupted run only writes the rest.
    """
    load = partial(load_dataset, spark, bronze_root, silver_root, mode=mode)
    written_flags = run_concurrently(spark, load, DATASETS)
    return [
        dataset.name
        for dataset, was_written in zip(DATASETS, written_flags)
        if was_written
    ]


def load_dataset(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    dataset: Dataset,
    mode: WriteMode = "ignore",
) -> bool:
    """Load a dataset from bronze into one typed, compacted table and quarantine rejected records.

    Returns whether the table was written. Each bronze file is read once, regardless of how many
    invalid records it contains.
    """
    table_dir = silver_path(silver_root, dataset)
    quarantine_dir = quarantine_path(silver_root, dataset)
    errors_dir = header_errors_path(silver_root, dataset)
    if not any(
        [
            tables.needs_writing(spark, path, mode)
            for path in (table_dir, quarantine_dir, errors_dir)
        ]
    ):
        return False

    origin = {"bronze_run": get_latest_run_no(spark, bronze_root)}
    validated = CheckedRecords(read_bronze(spark, bronze_root, dataset.folder), dataset)

    def write_accepted() -> bool:
        return tables.write_table(
            validated.accepted().hint("rebalance"), table_dir, mode, origin=origin
        )

    def write_header_errors() -> None:
        report_wrong_headers(
            tables.write_and_reload(validated.wrong_headers(), errors_dir), errors_dir
        )

    def write_quarantine() -> None:
        tables.write_table(validated.refused(), quarantine_dir, "overwrite")

    was_written, *_ = run_concurrently(
        spark,
        lambda step: step(),
        [write_accepted, write_header_errors, write_quarantine],
    )
    validated.release()
    return was_written


def report_wrong_headers(files: DataFrame, path: str) -> None:
    """If any files have an invalid header, log an error with their count and the report path."""
    if count := files.count():
        logger.error("refused %d file(s) with an unexpected header: %s", count, path)


def find_stale_tables(
    spark: SparkSession, bronze_root: str, silver_root: str
) -> list[str]:
    """Return the names of ``build_silver`` tables that predate their latest bronze files."""
    folder = col("p_sink_folder")
    run_no = col("run_no")
    latest_runs = get_completed_targets(spark, bronze_root).agg(
        *(F.max(when(dataset.owns(folder), run_no)) for dataset in DATASETS)
    )
    origins = (
        tables.read_table_origin(spark, silver_path(silver_root, dataset))
        for dataset in DATASETS
    )
    return [
        dataset.name
        for dataset, latest_run, origin in zip(DATASETS, latest_runs.first(), origins)
        if latest_run and latest_run > origin.get("bronze_run", 0)
    ]


def quarantine_bronze(spark: SparkSession, bronze_root: str, path: str) -> DataFrame:
    """Write and return the bronze records that fail validation, without loading silver tables."""

    def get_rejected_records(dataset: Dataset) -> DataFrame:
        return CheckedRecords(
            read_bronze(spark, bronze_root, dataset.folder), dataset
        ).refused()

    return tables.write_and_reload(
        union_by_name(run_concurrently(spark, get_rejected_records, DATASETS)), path
    )


def summarize_silver(
    spark: SparkSession, bronze_root: str, silver_root: str
) -> DataFrame:
    """Count the bronze files, rejected records, rows, columns and null cells for each table."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        files = list_targets(spark, bronze_root, dataset.folder)
        rejected = read_quarantine(spark, silver_root, [dataset])
        return summarize_table(
            read_silver(spark, silver_root, dataset), dataset.name
        ).select(
            "table_name",
            files.select(F.count("*")).scalar().alias("files"),
            rejected.select(F.count("*")).scalar().alias("refused_records"),
            "row_count",
            "column_count",
            "null_cells",
        )

    return union_by_name(run_concurrently(spark, summarize_dataset, DATASETS))
