"""Daily incremental silver load, which reads only new or replaced bronze files.

Every row, accepted or rejected, carries its source file and load number. Each load records the
files it processed, and the next load compares those records with the bronze ingestion receipts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from spokehouse.bronze import files
from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions.numbers import total
from spokehouse.operators.comparison import summarize_table
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.versions import get_latest_versions
from spokehouse.session import run_concurrently
from spokehouse.silver import build
from spokehouse.silver.validation import CheckedRecords
from spokehouse.sources import storage, tables
from spokehouse.sources.amendments import LoadTransaction, LoadLog
from spokehouse.sources.datasets import (
    DATASETS,
    RETURNS,
    SALES,
    Dataset,
    resolve_dataset_name,
)

LINEAGE_COLUMNS = (*TARGET_KEY_COLUMNS, "load_no")

_FILES_DIR = "files"
_FILE_SCHEMA = (
    "table_name string, p_sink_folder string, p_file_name string, rel_url string, run_no int, "
    "load_no int, accepted bigint, withdrawn bigint"
)
_QUANTITY_COLUMNS = {SALES: "order_quantity", RETURNS: "return_quantity"}


@dataclass(frozen=True)
class SilverLoad:
    """The result of an incremental load: the silver root and the ``files`` it processed."""

    silver_root: str
    files: DataFrame

    def summary(self) -> DataFrame:
        """Return this load's file and row change counts and the current totals for each table."""
        spark = self.files.sparkSession
        changes = self.files.groupBy("table_name").agg(
            count_if(isnull("withdrawn")).alias("files_added"),
            count("withdrawn").alias("files_replaced"),
            total("accepted").alias("rows_added"),
            total("withdrawn").alias("rows_removed"),
        )

        def get_table_metrics(dataset: Dataset) -> DataFrame:
            df = build.read_silver(spark, self.silver_root, dataset).drop(
                *LINEAGE_COLUMNS
            )
            units = total(_QUANTITY_COLUMNS.get(dataset, lit(0))).alias("units")
            rejected = build.read_quarantine(spark, self.silver_root, [dataset]).select(
                lit(dataset.name).alias("table_name"), lit(1).alias("refused_records")
            )
            return union_by_name([summarize_table(df, dataset.name, units), rejected])

        metric_columns = [
            *changes.columns[1:],
            "refused_records",
            "row_count",
            "null_cells",
            "units",
        ]
        metrics = union_by_name(
            [changes, *run_concurrently(spark, get_table_metrics, DATASETS)]
        )
        return metrics.groupBy("table_name").agg(
            *(total(name).alias(name) for name in metric_columns)
        )


def load_new_files(
    spark: SparkSession, bronze_root: str, silver_root: str
) -> SilverLoad:
    """Incrementally update the eight silver tables from bronze.

    New files are appended. If a file was re-ingested from a different source, its rows are replaced
    in both the silver table and the quarantine. The resulting rows match a full build. An
    interrupted run is safe to retry, and a run with nothing to do writes nothing.

    Raises:
        FileExistsError: If a table was not written by this load, so its rows lack file lineage.
    """
    files.require_root(spark, bronze_root)
    txn = LoadTransaction(LoadLog(spark, silver_root))
    _validate_table_ownership(spark, silver_root, is_first=txn.number == 1)
    pending = tables.materialize(
        _find_pending_files(spark, bronze_root, silver_root), "pending"
    )
    replaced_counts = dict(
        pending.groupBy("table_name").agg(count("withdrawn")).collect()
    )
    datasets_to_load = [
        dataset
        for dataset in DATASETS
        if dataset.name in replaced_counts or txn.number == 1
    ]
    if not datasets_to_load:
        return SilverLoad(silver_root, _read_file_records(spark, []))

    def stage_dataset(dataset: Dataset) -> CheckedRecords:
        dataset_files = pending.filter(col("table_name") == dataset.name)
        validated = CheckedRecords(
            files.read_targets(dataset_files, bronze_root), dataset
        )
        errors_dir = build.header_errors_path(silver_root, dataset)
        accepted = validated.accepted(*TARGET_KEY_COLUMNS).hint(
            "rebalance", *TARGET_KEY_COLUMNS
        )
        outputs = {
            build.silver_path(silver_root, dataset): accepted,
            build.quarantine_path(silver_root, dataset): validated.refused(),
            errors_dir: validated.wrong_headers(),
        }
        for path, df in outputs.items():
            txn.add(path, df.withColumn("load_no", lit(txn.number)))
            if replaced_counts.get(dataset.name):
                txn.withdraw(
                    path,
                    dataset_files.filter(isnotnull("withdrawn")).select(
                        *TARGET_KEY_COLUMNS
                    ),
                )
        build.report_wrong_headers(outputs[errors_dir], errors_dir)
        return validated

    results = run_concurrently(spark, stage_dataset, datasets_to_load)
    file_records = pending.join(
        union_by_name(validated.accepted_per_file() for validated in results),
        list(TARGET_KEY_COLUMNS),
    )
    file_records = file_records.withColumn("load_no", lit(txn.number))
    file_records.write.parquet(storage.join(txn.folder, _FILES_DIR))
    txn.commit()
    for validated in results:
        validated.release()
    return SilverLoad(silver_root, _read_file_records(spark, [txn.folder]))


def last_load(spark: SparkSession, silver_root: str) -> int:
    """Return the latest committed load number for this root, or 0 if there is none."""
    return len(LoadLog(spark, silver_root).folders())


def read_loaded_files(
    spark: SparkSession, silver_root: str, after_load: int = 0
) -> DataFrame:
    """Return the files processed by loads after ``after_load``, with their table name and source.

    ``accepted`` counts the rows a file added. ``withdrawn`` counts the rows of the version it
    replaced, and is null for a new file.
    """
    return _read_file_records(spark, LoadLog(spark, silver_root).folders()[after_load:])


def _read_file_records(spark: SparkSession, load_dirs: list[str]) -> DataFrame:
    return spark.read.schema(_FILE_SCHEMA).parquet(
        *(storage.join(d, _FILES_DIR) for d in load_dirs)
    )


def _find_pending_files(
    spark: SparkSession, bronze_root: str, silver_root: str
) -> DataFrame:
    loaded_files = get_latest_versions(
        read_loaded_files(spark, silver_root), TARGET_KEY_COLUMNS, ["load_no"]
    ).select(
        *TARGET_KEY_COLUMNS,
        col("run_no").alias("held_run"),
        col("accepted").alias("withdrawn"),
    )
    return (
        files.get_completed_targets(spark, bronze_root)
        .withColumn("table_name", resolve_dataset_name(col("p_sink_folder")))
        .join(loaded_files, list(TARGET_KEY_COLUMNS), "left")
        .filter(isnotnull("table_name") & ~col("run_no").eqNullSafe(col("held_run")))
        .drop("held_run")
    )


def _validate_table_ownership(
    spark: SparkSession, silver_root: str, is_first: bool
) -> None:
    for dataset in DATASETS:
        path = build.silver_path(silver_root, dataset)
        is_rebuilt = storage.exists(spark, storage.join(path, tables.START_MARKER))
        if is_rebuilt or is_first and tables.is_table_complete(spark, path):
            raise FileExistsError(
                f"{path} was not written by the daily load; use a new silver root"
            )
