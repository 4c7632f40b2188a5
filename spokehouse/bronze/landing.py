"""Ingest the files listed in a manifest from their host into the bronze layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from spokehouse.bronze import files, manifests
from spokehouse.bronze.hosts import Host, RemoteHost
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.manifest import read_manifest
from spokehouse.sources.tables import materialize


@dataclass(frozen=True)
class IngestionResult:
    """The result of an ingestion run, including its manifest and the available source files."""

    run_no: int
    bronze_root: str
    manifest: DataFrame
    served: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the target, ``status`` and ingested ``records`` count of each manifest entry."""
        latest_entries = manifests.get_latest_valid_entries(self.manifest, self.served)
        ingested = latest_entries.join(
            self._finished(), [*TARGET_KEY_COLUMNS, "rel_url"]
        )
        return manifests.get_entry_statuses(self.manifest, self.served, ingested)

    def copied(self) -> DataFrame:
        """Return the targets copied by this run."""
        return self._finished().filter(col("run_no") == self.run_no)

    def _finished(self) -> DataFrame:
        return files.get_completed_targets(self.manifest.sparkSession, self.bronze_root)


def ingest(
    spark: SparkSession, manifest_path: str, base_url: str, bronze_root: str
) -> IngestionResult:
    """Ingest the files listed in a JSON manifest from ``base_url``."""
    return ingest_manifest(
        read_manifest(spark, manifest_path), RemoteHost(base_url), bronze_root
    )


def ingest_manifest(
    manifest: DataFrame, host: Host, bronze_root: str
) -> IngestionResult:
    """Copy each source file not yet loaded into its target, leaving all values unchanged.

    Malformed records are ingested too; validation happens in silver. Completed targets are
    skipped, so a rerun resumes an interrupted load and picks up new manifest entries. The file at
    each source URL is assumed to be immutable. Concurrent runs must not share a bronze root.
    """
    available_files = host.find(manifests.get_source_urls(manifest))
    pending = manifests.get_latest_valid_entries(manifest, available_files)
    run_no = files.start_run(manifest.sparkSession, bronze_root)
    if run_no > 1:
        completed = files.get_completed_targets(manifest.sparkSession, bronze_root)
        pending = pending.join(completed, [*TARGET_KEY_COLUMNS, "rel_url"], "left_anti")
    files.write_bronze(host.fetch(available_files, pending), bronze_root, run_no)
    return IngestionResult(run_no, bronze_root, manifest, available_files)


def fetch_target_parts(manifest: DataFrame, host: Host) -> DataFrame:
    """Fetch the file parts this manifest would load into bronze, without writing them."""
    available_files = host.find(manifests.get_source_urls(manifest))
    return host.fetch(
        available_files, manifests.get_latest_valid_entries(manifest, available_files)
    )


def fetch_target_metadata(manifest: DataFrame, host: Host) -> DataFrame:
    """Fetch the source file's ``header`` and ``record_count`` for each manifest target."""
    available_files = host.find(manifests.get_source_urls(manifest))
    metadata = materialize(host.outline(available_files), "outlines")
    return lookup_join(
        manifests.get_latest_valid_entries(manifest, metadata),
        metadata,
        ["rel_url"],
        "inner",
    )


def fetch_records(source_urls: DataFrame, host: Host) -> DataFrame:
    """Fetch each ``rel_url`` once and parse it into numbered records and their ``fields``.

    ``fits_header`` indicates whether a record's field count matches its file's header. URLs that
    are not available on the host produce no rows.
    """
    available_files = host.find(source_urls)
    parts = materialize(
        host.fetch(available_files, available_files.select("rel_url")), "fetched"
    )
    parts_with_width = parts.withColumn("width", size(files.header_names()))
    records = files.with_record_no(
        files.explode_records(parts_with_width, "rel_url", "width"), parts, ["rel_url"]
    )
    return records.withColumn("fields", files.record_fields()).select(
        "rel_url",
        "record_no",
        "fields",
        (size("fields") == col("width")).alias("fits_header"),
    )


def get_ingestion_history(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Count the ``files`` and ``records`` currently in bronze by folder and ``run_no``."""
    grouped_targets = files.get_completed_targets(spark, bronze_root).groupBy(
        "p_sink_folder", "run_no"
    )
    return grouped_targets.agg(
        count("*").alias("files"), F.sum("records").alias("records")
    )
