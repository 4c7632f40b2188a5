"""Incrementally update gold from the daily silver loads, without rebuilding the fact table.

Each fact row records its source file and the number of the run that inserted it. New IDs continue
from the highest ID ever assigned, so IDs are stable and never reused.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.bronze.manifests import TARGET_KEY_COLUMNS
from spokehouse.functions.numbers import total
from spokehouse.gold import build, star, views, yearly
from spokehouse.operators.versions import get_latest_versions
from spokehouse.session import run_concurrently
from spokehouse.silver.build import read_silver
from spokehouse.silver.incremental import last_load, read_loaded_files
from spokehouse.sources import storage, tables
from spokehouse.sources.amendments import LoadTransaction, LoadLog
from spokehouse.sources.datasets import RETURNS, SALES

_FACT_LINEAGE_SCHEMA = (
    f"{star.FACT_SCHEMA}, p_sink_folder string, p_file_name string, run_no int"
)


def count_pending_loads(spark: SparkSession, silver_root: str, gold_root: str) -> int:
    """Count the daily silver loads not yet applied to gold."""
    last_applied_load = LoadLog(spark, gold_root).last_facts().get("silver_load", 0)
    return last_load(spark, silver_root) - last_applied_load


def update_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    namespace: str = views.DEFAULT_NAMESPACE,
) -> None:
    """Apply pending silver loads to gold, and register the views and tables.

    Rows from new source files are appended to the fact table and rows from replaced ones are
    deleted. Its other files, and therefore unaffected year partitions, are left untouched. A
    dimension is overwritten if any of its source datasets changed. An interrupted run is safe to
    retry.

    Raises:
        FileExistsError: If the fact table was written by another job and so has no file lineage.
    """
    load_log = LoadLog(spark, gold_root)
    fact_path = build.table_path(gold_root, "sales_fact")
    transaction = LoadTransaction(load_log)
    last_commit = load_log.last_facts()
    is_rebuilt = storage.exists(spark, storage.join(fact_path, tables.START_MARKER))
    if is_rebuilt or not last_commit and tables.is_table_complete(spark, fact_path):
        raise FileExistsError(
            f"{fact_path} was not written by the daily load; use a new gold root"
        )

    LoadLog(spark, silver_root).finish()
    views.publish_views(spark, silver_root, namespace)
    last_applied_load = last_commit.get("silver_load", 0)
    latest_load = last_load(spark, silver_root)
    if latest_load > last_applied_load:
        files_df = read_loaded_files(spark, silver_root, last_applied_load)
        latest_files_df = get_latest_versions(files_df, TARGET_KEY_COLUMNS, ["load_no"])
        new_row_counts = dict(
            latest_files_df.groupBy("table_name").agg(total("accepted")).collect()
        )
        last_id = last_commit.get("last_id", 0)

        def update_table(table: str) -> None:
            if last_commit and not any(
                dataset.name in new_row_counts for dataset in views.SOURCES[table]
            ):
                return
            if table != "sales_fact":
                view_df = views.read_view(spark, table, namespace)
                tables.write_table(
                    view_df, build.table_path(gold_root, table), "overwrite"
                )
                return
            storage.make_folder(spark, fact_path)
            new_df = _build_new_fact_rows(
                spark, silver_root, last_applied_load, last_id + 1
            )
            new_df = yearly.with_year(
                new_df.withColumn("run_no", lit(transaction.number))
            )
            transaction.add(fact_path, new_df, [yearly.YEAR])
            is_fact_source = col("table_name").isin(SALES.name, RETURNS.name)
            replaced_df = files_df.filter(
                is_fact_source & (col("withdrawn") > 0)
            ).select(*TARGET_KEY_COLUMNS)
            transaction.withdraw(fact_path, replaced_df.distinct(), [yearly.YEAR])

        run_concurrently(spark, update_table, views.VIEW_SQL)
        inserted_count = new_row_counts.get(SALES.name, 0) + new_row_counts.get(
            RETURNS.name, 0
        )
        transaction.commit(silver_load=latest_load, last_id=last_id + inserted_count)

    def register_table(table: str) -> None:
        is_fact = table == "sales_fact"
        df = (
            read_fact_with_lineage(spark, gold_root)
            if is_fact
            else views.read_view(spark, table, namespace)
        )
        build.register_table(spark, gold_root, table, df.schema, namespace)

    run_concurrently(spark, register_table, views.VIEW_SQL)


def read_fact_with_lineage(spark: SparkSession, gold_root: str) -> DataFrame:
    """Read the daily-loaded fact with each row's source file and the ``run_no`` that added it."""
    path = build.table_path(gold_root, "sales_fact")
    return spark.read.schema(_FACT_LINEAGE_SCHEMA).parquet(path).drop(yearly.YEAR)


def _build_new_fact_rows(
    spark: SparkSession, silver_root: str, after_load: int, first_id: int
) -> DataFrame:
    sales, returns = (
        read_silver(spark, silver_root, dataset).filter(col("load_no") > after_load)
        for dataset in (SALES, RETURNS)
    )
    return star.with_fact_ids(
        star.transactions(sales, returns, TARGET_KEY_COLUMNS),
        first_id,
        TARGET_KEY_COLUMNS,
    )
