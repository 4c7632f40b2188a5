"""Versioned tables that support batch updates with concurrent readers."""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import storage, tables


@dataclass(frozen=True)
class SnapshotTable:
    """A directory of versioned Parquet snapshots, where the latest committed one is current.

    Each change is written as a new snapshot, so readers never see partial writes and an interrupted
    write leaves the last committed snapshot current. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def version(self) -> int | None:
        """Return the current snapshot version, or None before the first commit."""
        committed = (
            v
            for v in reversed(self._listed())
            if tables.is_table_complete(self.spark, self.path(v))
        )
        return next(committed, None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current snapshot, or an earlier ``version``."""
        return self.spark.read.parquet(self.path(version))

    def origin(self, version: int | None = None) -> dict:
        """Return the provenance metadata of the current snapshot, or of an earlier ``version``."""
        return tables.read_table_origin(self.spark, self.path(version))

    def commit(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        origin: Mapping[str, object] | None = None,
    ) -> None:
        """Write the next snapshot, or snapshot ``version`` unless it is already committed."""
        if version is None:
            current = self.version()
            version = 0 if current is None else current + 1
        tables.write_table(df, self.path(version), "ignore", partition_by, origin)

    def expire(self, keep: Container[int | None] = ()) -> None:
        """Archive older snapshots to ``_replaced``, except for the versions in ``keep``.

        This keeps the table's directory listing short. Archived snapshots are never current.
        """
        current = self.version() or 0
        for version in self._listed():
            if version < current and version not in keep:
                archive_path = storage.join(
                    self.root, tables.REPLACED_DIR, _name(version)
                )
                storage.move(self.spark, self.path(version), archive_path)

    def path(self, version: int | None = None) -> str:
        """Return the directory of the current snapshot, or of the given ``version``."""
        version = self.version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no finished snapshot under {self.root}")
        return storage.join(self.root, _name(version))

    def _listed(self) -> list[int]:
        names = storage.find(self.spark, storage.join(self.root, "v[0-9]*"))
        return [int(name.removeprefix("v")) for name in names]


def _name(version: int) -> str:
    return f"v{version:010d}"
