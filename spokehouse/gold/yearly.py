"""Partition the fact table by year so that a single-year report scans only one partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spokehouse.functions.numbers import total
from spokehouse.gold.star import FACT_ID, FACT_SCHEMA
from spokehouse.sources import storage, tables

YEAR = "year"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def with_year(fact: DataFrame) -> DataFrame:
    """Add the ``year`` partition column to the fact table."""
    return fact.withColumn(YEAR, F.year("transaction_date"))


def write_partitioned_by_year(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact table partitioned by transaction ``year`` and return the reloaded table.

    Rows without a date go to the null partition. The data is not repartitioned before the write,
    which avoids a shuffle and keeps a large year from being written by a single task.
    """
    return tables.write_and_reload(with_year(fact), path, [YEAR])


def read_year_partition(spark: SparkSession, path: str, year: int | None) -> DataFrame:
    """Read one year's partition (the null partition for None) without listing the others."""
    partition_path = storage.join(
        path, f"year={_NULL_PARTITION_VALUE if year is None else year}"
    )
    paths = [partition_path] if storage.exists(spark, partition_path) else []
    df = spark.read.schema(FACT_SCHEMA).parquet(*paths)
    return df.withColumn("year", lit(year).cast("int"))


def summarize_by_year(fact_by_year: DataFrame) -> DataFrame:
    """Return the row count, net quantity, date range and ID range for each year."""
    return fact_by_year.groupBy("year").agg(
        count("*").alias("fact_rows"),
        total("net_quantity").alias("net_quantity"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.min(FACT_ID).alias("first_id"),
        F.max(FACT_ID).alias("last_id"),
    )
