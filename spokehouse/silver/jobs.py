"""Silver jobs that read a folder of Parquet feeds containing the manifest and archived sources.

Each job ingests the files it needs into bronze and loads them from there. Given the ``root`` of an
earlier run, it skips completed files and tables; otherwise it uses a new working directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.bronze.files import read_bronze
from spokehouse.bronze.hosts import ArchiveHost
from spokehouse.bronze.landing import ingest_manifest
from spokehouse.silver import build
from spokehouse.silver.validation import recover_rejected_rows
from spokehouse.sources import storage, tables
from spokehouse.sources.datasets import CALENDAR, CUSTOMERS, PRODUCTS, SALES, Dataset
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.lake import Lake


def silver_build(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load every dataset from its CSV files and summarize the accepted and rejected records."""
    lake = _ingest_bronze(spark, data_dir, root)
    build.build_silver(spark, lake.bronze, lake.silver)
    return build.summarize_silver(spark, lake.bronze, lake.silver)


def silver_sales_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the sales files for all years into a single table for reporting."""
    return _load_dataset(spark, data_dir, root, SALES)


def silver_customers_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the customer files and add a full name column for reporting."""
    return _load_dataset(spark, data_dir, root, CUSTOMERS)


def silver_products_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the product files, leaving descriptions and prices unchanged."""
    return _load_dataset(spark, data_dir, root, PRODUCTS)


def silver_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Preview the records that a load would reject, so the sources can be fixed first."""
    lake = _ingest_bronze(spark, data_dir, root)
    path = storage.join(lake.silver, "_quarantine_preview")
    return build.quarantine_bronze(spark, lake.bronze, path).drop("record")


def silver_sales_recovery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover sales rows from files with reordered or extra columns and write them for review."""
    lake = _ingest_bronze(spark, data_dir, root, only=SALES)
    recovered = recover_rejected_rows(
        read_bronze(spark, lake.bronze, SALES.folder), SALES
    )
    return tables.write_and_reload(
        recovered.hint("rebalance"), storage.join(lake.silver, "_recovered", SALES.name)
    )


def silver_calendar(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the calendar feed with parsed dates, so reports can group by month and year."""
    silver_root = Lake.under(spark, root).silver
    build.write_silver(FeedReader(spark, data_dir).calendar, CALENDAR, silver_root)
    return build.read_silver(spark, silver_root, CALENDAR)


def _ingest_bronze(
    spark: SparkSession, data_dir: str, root: str | None, only: Dataset | None = None
) -> Lake:
    feeds = FeedReader(spark, data_dir)
    lake = Lake.under(spark, root)
    manifest = (
        feeds.manifest.filter(only.owns(col("p_sink_folder")))
        if only
        else feeds.manifest
    )
    ingest_manifest(manifest, ArchiveHost(feeds.archive), lake.bronze)
    return lake


def _load_dataset(
    spark: SparkSession, data_dir: str, root: str | None, dataset: Dataset
) -> DataFrame:
    lake = _ingest_bronze(spark, data_dir, root, only=dataset)
    build.load_dataset(spark, lake.bronze, lake.silver, dataset)
    return build.read_silver(spark, lake.silver, dataset)
