"""Snappy Parquet tables whose writes are safe to retry after an interruption.

A table is a plain Parquet directory written by any tool. This module adds a start marker before
writing, and Spark adds its success marker on commit. A directory counts as partially written only
if it has a start marker but no success marker. Writes never delete data: replaced tables are moved
to a sibling ``_replaced`` directory, from which they can be restored.
"""

import logging
from collections.abc import Mapping, Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from spokehouse.session import create_partitioned_writer
from spokehouse.sources import storage

logger = logging.getLogger(__name__)

WriteMode = Literal["ignore", "overwrite"]

START_MARKER = "_STARTED"
SUCCESS_MARKER = "_SUCCESS"
REPLACED_DIR = "_replaced"

_STAGING_DIR = "_incoming"
_STREAM_METADATA_DIR = "_spark_metadata"


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a complete table exists at ``path``."""
    markers = (
        storage.join(path, name) for name in (SUCCESS_MARKER, _STREAM_METADATA_DIR)
    )
    if any(storage.exists(spark, marker) for marker in markers):
        return True
    has_start_marker = storage.exists(spark, storage.join(path, START_MARKER))
    return not has_start_marker and bool(
        storage.find(spark, storage.join(path, "[!_.]*"))
    )


def read_table_origin(spark: SparkSession, path: str) -> dict:
    """Return the provenance metadata stored by ``write_table``, or an empty dict if absent."""
    marker = storage.join(path, START_MARKER)
    return storage.read_json(spark, marker) if storage.exists(spark, marker) else {}


def needs_writing(spark: SparkSession, path: str, mode: WriteMode) -> bool:
    """Return whether a write in this mode would proceed, so callers can skip preparing it.

    Any interrupted replacement of the table is completed first.
    """
    if mode not in get_args(WriteMode):
        raise ValueError(f"mode must be one of {get_args(WriteMode)}, not {mode!r}")
    if not storage.exists(spark, path):
        _resume_replacement(spark, path)
    return mode == "overwrite" or not is_table_complete(spark, path)


def write_table(
    df: DataFrame,
    path: str,
    mode: WriteMode = "ignore",
    partition_by: Sequence[str] = (),
    origin: Mapping[str, object] | None = None,
) -> bool:
    """Write ``df`` as the table at ``path`` and return whether a write occurred.

    ``ignore`` leaves an existing complete table untouched. ``overwrite`` replaces it entirely, but
    only after staging the new data, so a failed write leaves the old table in place and ``df`` may
    read from the table it replaces. ``origin`` is stored with the table as provenance metadata.
    """
    spark = df.sparkSession
    if not needs_writing(spark, path, mode):
        return False
    if not storage.exists(spark, path):
        _write_parquet(df, path, partition_by, origin)
        return True

    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    attempt_id = storage.unique_name(name)
    staging_path = storage.join(parent, _STAGING_DIR, attempt_id)
    archive_path = storage.join(parent, REPLACED_DIR, attempt_id)
    if mode == "ignore":
        logger.warning("%s is not a finished table and moves to %s", path, archive_path)
    _write_parquet(df, staging_path, partition_by, origin)
    storage.move(spark, path, archive_path)
    storage.move(spark, staging_path, path)
    return True


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    write_table(df, path, "overwrite", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Materialize ``df`` in shared scratch storage for reuse by downstream steps.

    Unlike a cache, the copy survives executor loss. It also truncates the lineage and gives Spark
    accurate size statistics for join planning. It is deleted when the application exits.
    """
    return ScratchCopy(df, label, compression).rows


class ScratchCopy:
    """A materialized DataFrame whose storage can be released early, such as between iterations."""

    def __init__(self, df: DataFrame, label: str, compression: str = "snappy") -> None:
        self._folder = storage.ScratchFolder(df.sparkSession, label)
        path = storage.join(self._folder.path, "rows")
        df.write.parquet(path, compression=compression)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the copy. ``rows`` must not be read afterwards."""
        self._folder.remove()


def _write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    origin: Mapping[str, object] | None,
) -> None:
    storage.write_json_atomic(
        df.sparkSession, storage.join(path, START_MARKER), origin or {}
    )
    (
        create_partitioned_writer(df, partition_by)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(path, mode="append", compression="snappy")
    )


def _resume_replacement(spark: SparkSession, path: str) -> None:
    """Promote the staged table if a replacement was interrupted after archiving the old one."""
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    for attempt_id in storage.find(spark, storage.join(parent, _STAGING_DIR, "*")):
        matches_table = attempt_id.rpartition("-")[0] == name
        if matches_table and storage.exists(
            spark, storage.join(parent, REPLACED_DIR, attempt_id)
        ):
            storage.move(spark, storage.join(parent, _STAGING_DIR, attempt_id), path)
            return
