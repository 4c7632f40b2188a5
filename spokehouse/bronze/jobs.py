"""Bronze jobs over a folder of Parquet feeds containing the manifest and archived source files."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.bronze import inspection, landing, manifests, provenance
from spokehouse.bronze.hosts import ArchiveHost
from spokehouse.sources import storage
from spokehouse.sources.delimited import read_delimited, write_delimited
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.lake import Lake


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the manifest against the host to detect missing, unlisted and duplicate files."""
    feeds = FeedReader(spark, data_dir)
    return manifests.audit_manifest(feeds.manifest, feeds.archive)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files with changed or reordered columns so the drift can be reported upstream."""
    feeds = FeedReader(spark, data_dir)
    file_metadata = landing.fetch_target_metadata(
        feeds.manifest, ArchiveHost(feeds.archive)
    )
    return inspection.detect_header_drift(file_metadata)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each ingested column to help define or validate a schema."""
    return inspection.infer_column_types(_fetch_manifest_parts(spark, data_dir))


def bronze_provenance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write an audit copy of all records with file-level lineage, partitioned by load date."""
    path = storage.join(Lake.under(spark, root).bronze, "_provenance", "records")
    audit_records = provenance.write_provenance(
        _fetch_manifest_parts(spark, data_dir), path
    )
    return provenance.summarize_provenance(audit_records)


def bronze_quoted_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export products as quoted CSV and read them back to show the round trip is lossless."""
    products = FeedReader(spark, data_dir).products
    path = storage.join(
        Lake.under(spark, root).bronze, "_exports", storage.unique_name("products")
    )
    write_delimited(products, path)
    return read_delimited(spark, path, products.schema)


def _fetch_manifest_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = FeedReader(spark, data_dir)
    return landing.fetch_target_parts(feeds.manifest, ArchiveHost(feeds.archive))
