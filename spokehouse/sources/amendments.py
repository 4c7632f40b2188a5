"""Exactly-once appends and deletes for plain Parquet tables.

A load stages its new files, writes a commit record listing the file moves, and then applies them.
A failure before the commit leaves the tables unchanged; after the commit, the next load completes
any remaining moves. Deletes rewrite only the data files that contain matching rows and move the
old files to ``_replaced``. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit

from spokehouse.operators.joins import lookup_join
from spokehouse.session import create_partitioned_writer, run_concurrently
from spokehouse.sources import storage, tables

_LOADS_DIR = "_loads"
_COMMIT_FILE = "committed.json"


@dataclass(frozen=True)
class LoadLog:
    """A transaction log of sequentially numbered loads for the tables under a root."""

    spark: SparkSession
    root: str

    def folders(self) -> list[str]:
        """Return the folder of each committed load, oldest first."""
        commit_paths = storage.glob_relative_paths(
            self.spark, self.root, f"{_LOADS_DIR}/*/{_COMMIT_FILE}"
        )
        return [
            storage.join(self.root, path.rpartition("/")[0]) for path in commit_paths
        ]

    def last_facts(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return self._last_note().get("facts", {})

    def finish(self) -> None:
        """Apply any pending file moves from the latest commit."""
        root = storage.qualify_path(self.spark, self.root)

        def apply_move(relative_paths: Sequence[str]) -> None:
            source, target = (storage.join(root, path) for path in relative_paths)
            if storage.exists(self.spark, source):
                storage.move(self.spark, source, target)

        run_concurrently(self.spark, apply_move, self._last_note().get("moves", []))

    def _last_note(self) -> dict:
        load_dirs = self.folders()
        return (
            storage.read_json(self.spark, storage.join(load_dirs[-1], _COMMIT_FILE))
            if load_dirs
            else {}
        )


class LoadTransaction:
    """A transaction for the next load. Tables must be under the root and only change on ``commit``.

    Attributes:
        number: The load's sequence number in the log, starting at 1.
        folder: Where the load may store its own records. They are only valid once it is committed.
    """

    def __init__(self, log: LoadLog) -> None:
        log.finish()
        self.number = len(log.folders()) + 1
        self._log, self._name = log, storage.unique_name(f"{self.number:010d}")
        self.folder = storage.join(log.root, _LOADS_DIR, self._name)
        self._moves: list[tuple[str, str]] = []

    def add(
        self, table_path: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Stage ``df`` as new files to append to the table."""
        staging_dir = storage.join(self.folder, storage.unique_name("staged"))
        create_partitioned_writer(df, partition_by).parquet(
            staging_dir, compression="snappy"
        )
        for file in storage.glob_relative_paths(
            self._log.spark, staging_dir, "*/" * len(partition_by) + "part-*"
        ):
            self._moves.append(
                (self._relative(staging_dir, file), self._relative(table_path, file))
            )

    def withdraw(
        self, table_path: str, keys: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Stage the deletion of rows matching ``keys``, which must be distinct."""
        key_columns, spark = keys.columns, self._log.spark
        min_values, max_values = keys.agg(
            array(*map(F.min, key_columns)), array(*map(F.max, key_columns))
        ).first()
        if None in min_values or not storage.find(
            spark, storage.join(table_path, "[!_.]*")
        ):
            return
        table_df = spark.read.parquet(table_path)
        candidates = table_df.withColumn("_file", col("_metadata.file_path"))
        for column, min_value, max_value in zip(key_columns, min_values, max_values):
            candidates = candidates.filter(col(column).between(min_value, max_value))
        # Safe to collect: one path per file to rewrite, and Spark already holds the full listing.
        matched_files = (
            candidates.select("_file", *key_columns)
            .distinct()
            .join(keys, key_columns)
            .select("_file")
        )
        split_paths = (
            unquote(uri).split("/") for (uri,) in matched_files.distinct().collect()
        )
        files_to_rewrite = [
            "/".join(segments[-1 - len(partition_by) :]) for segments in split_paths
        ]
        if not files_to_rewrite:
            return

        reader = spark.read.schema(table_df.schema).option("basePath", table_path)
        affected_df = reader.parquet(
            *(storage.join(table_path, file) for file in files_to_rewrite)
        )
        flagged_df = lookup_join(
            affected_df, keys.withColumn("_goes", lit(True)), key_columns
        )
        self.add(
            table_path,
            flagged_df.filter(isnull("_goes")).select(table_df.columns),
            partition_by,
        )
        for file in (self._relative(table_path, file) for file in files_to_rewrite):
            self._moves.append(
                (file, storage.join(tables.REPLACED_DIR, self._name, file))
            )

    def commit(self, **metadata: object) -> None:
        """Commit all staged changes and store ``metadata`` for the next load."""
        commit_record = {"facts": metadata, "moves": self._moves}
        storage.write_json_atomic(
            self._log.spark, storage.join(self.folder, _COMMIT_FILE), commit_record
        )
        self._log.finish()

    def _relative(self, folder: str, file: str) -> str:
        return storage.join(folder, file).removeprefix(storage.join(self._log.root, ""))
