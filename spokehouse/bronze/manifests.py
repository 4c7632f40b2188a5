"""Resolve manifest entries and reconcile them with the files available on the host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from spokehouse.functions.text import is_non_empty, is_safe_name
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import lookup_join

TARGET_KEY_COLUMNS = ("p_sink_folder", "p_file_name")


def get_source_urls(manifest: DataFrame) -> DataFrame:
    """Return the manifest's non-empty source URLs as ``rel_url``, including duplicates."""
    return manifest.filter(is_non_empty("p_rel_url")).select(
        col("p_rel_url").alias("rel_url")
    )


def get_latest_valid_entries(
    manifest: DataFrame, available_files: DataFrame
) -> DataFrame:
    """Return each target's latest valid ``entry_no`` and ``rel_url`` with an available source."""
    entries = _with_availability(manifest, available_files).filter(
        _is_valid() & col("is_served")
    )
    return entries.groupBy(*TARGET_KEY_COLUMNS).agg(
        max_by("p_rel_url", "entry_no").alias("rel_url"),
        F.max("entry_no").alias("entry_no"),
    )


def get_entry_statuses(
    manifest: DataFrame, available_files: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Return each entry's ``status``, using the ``entry_no`` and ``records`` in ``ingested``.

    An entry is ``invalid`` if it has no URL or an unsafe name, ``missing_source`` if its file is
    not on the host, and ``superseded`` if a later entry writes to the same target.
    """
    status = (
        when(~_is_valid(), "invalid")
        .when(~col("is_served"), "missing_source")
        .when(isnull("records"), "superseded")
        .otherwise("landed")
    )
    return (
        _with_availability(manifest, available_files)
        .join(ingested.select("entry_no", "records"), "entry_no", "left")
        .select("entry_no", *TARGET_KEY_COLUMNS, status.alias("status"), "records")
    )


def audit_manifest(manifest: DataFrame, available_files: DataFrame) -> DataFrame:
    """Return the entry count, distinct target count and ``finding`` per listed or hosted URL."""
    has_target = is_non_empty("p_sink_folder") & is_non_empty("p_file_name")
    entries = manifest.select(
        col("p_rel_url").alias("rel_url"),
        when(has_target, struct(*TARGET_KEY_COLUMNS)).alias("target"),
        lit(False).alias("is_file"),
    )
    files = available_files.select("rel_url", lit(True).alias("is_file"))
    finding = (
        when(~col("is_served"), "missing")
        .when(col("entries") == 0, "unlisted")
        .when(col("targets") == 0, "no_target")
        .when(col("targets") > 1, "copied_twice")
        .when(col("entries") > 1, "listed_twice")
        .otherwise("ok")
    )
    return (
        union_by_name([entries, files])
        .filter(is_non_empty("rel_url"))
        .groupBy("rel_url")
        .agg(
            bool_or("is_file").alias("is_served"),
            count_if(~col("is_file")).alias("entries"),
            count_distinct("target").alias("targets"),
        )
        .withColumn("finding", finding)
    )


def _is_valid() -> Column:
    return (
        is_non_empty("p_rel_url")
        & is_safe_name("p_sink_folder")
        & is_safe_name("p_file_name")
    )


def _with_availability(manifest: DataFrame, available_files: DataFrame) -> DataFrame:
    sources = available_files.select(
        col("rel_url").alias("p_rel_url"), lit(True).alias("is_served")
    )
    return lookup_join(manifest, sources, ["p_rel_url"]).fillna({"is_served": False})
