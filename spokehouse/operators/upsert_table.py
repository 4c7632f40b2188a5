"""A persisted table with one row per key that supports batch upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spokehouse.operators.frames import filter_not_null, union_by_name
from spokehouse.operators.versions import DELIVERY_ORDER, get_latest_versions
from spokehouse.sources import storage
from spokehouse.sources.snapshots import SnapshotTable
from spokehouse.sources.tables import ScratchCopy

_BUCKET = "key_bucket"


class UpsertTable:
    """A copy-on-write table, hash-bucketed by key. A merge rewrites only the affected buckets.

    Each merge commits a versioned snapshot of those buckets, with metadata that maps every other
    bucket to the snapshot containing it. Merges are therefore atomic and work the same way at any
    size. A snapshot expires once neither the current nor the previous version references it.

    Rows with a null key are dropped. Ties on key and ``order`` are broken by keeping the highest
    row by the remaining columns. The first write fixes ``num_buckets``; aim for a few hundred MB
    per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        order: Sequence[str] = DELIVERY_ORDER,
        num_buckets: int = 16,
    ) -> None:
        self._spark = spark
        self._snapshots = SnapshotTable(spark, root)
        self._key = key
        self._order = order
        self._buckets = num_buckets

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, with one row per key, if it does not already exist."""
        if self._snapshots.version() is None:
            self.merge(df)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, updating existing keys and inserting new ones. Merging is idempotent."""
        current_version = self._snapshots.version()
        new_version = 0 if current_version is None else current_version + 1
        old_bucket_versions = (
            self._snapshots.origin(current_version)["homes"]
            if new_version
            else [None] * self._buckets
        )
        bucket_expr = pmod(
            xxhash64(col(self._key).cast("string")), lit(len(old_bucket_versions))
        )

        staged_batch = ScratchCopy(filter_not_null(batch, self._key), "batch")
        affected_buckets = {
            bucket
            for (bucket,) in staged_batch.rows.select(bucket_expr).distinct().collect()
        }
        if affected_buckets or not new_version:
            df = (
                union_by_name(
                    [self._read(current_version, affected_buckets), staged_batch.rows]
                )
                if new_version
                else staged_batch.rows
            )
            tie_breakers = [
                name for name in df.columns if name not in (self._key, *self._order)
            ]
            merged = get_latest_versions(df, [self._key], [*self._order, *tie_breakers])
            bucket_versions = [
                new_version if bucket in affected_buckets else version
                for bucket, version in enumerate(old_bucket_versions)
            ]
            metadata = {"homes": bucket_versions, "schema": merged.schema.jsonValue()}
            bucketed = merged.withColumn(_BUCKET, bucket_expr).hint(
                "rebalance", _BUCKET
            )
            self._snapshots.commit(bucketed, new_version, [_BUCKET], metadata)
            self._snapshots.expire(
                keep={current_version, *bucket_versions, *old_bucket_versions}
            )
        staged_batch.release()

    def read(self) -> DataFrame:
        """Return the latest version of every key."""
        return self._read(self._snapshots.version())

    def _read(
        self, version: int | None, bucket_ids: set[int] | None = None
    ) -> DataFrame:
        metadata = self._snapshots.origin(version)
        bucket_paths = [
            storage.join(self._snapshots.path(bucket_version), f"{_BUCKET}={bucket}")
            for bucket, bucket_version in enumerate(metadata["homes"])
            if bucket_version is not None
            and (bucket_ids is None or bucket in bucket_ids)
        ]
        return self._spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *bucket_paths
        )
