"""Namespaces and external tables in the session's catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources import storage


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting each part so it may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}")


def register_external(
    spark: SparkSession,
    namespace: str,
    table: str,
    path: str,
    schema: StructType,
    partition_ddl: str | None = None,
) -> None:
    """Register a Parquet folder as an external table, replacing any external table of that name.

    Raises ``ValueError`` if a managed table has that name, as dropping it would delete its files.
    ``partition_ddl`` declares a partition column in addition to ``schema``, such as ``year int``.
    """
    identifier = quote_identifier(namespace, table)
    if spark.catalog.tableExists(identifier):
        if spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(f"{namespace}.{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {identifier}")
    partition_clause = f"PARTITIONED BY ({partition_ddl})" if partition_ddl else ""
    location = (
        storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {identifier} ({columns_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    if partition_ddl:
        spark.catalog.recoverPartitions(identifier)
