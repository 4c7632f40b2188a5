"""Materialize the star schema as external Snappy Parquet tables, partitioning the fact by year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    floor,
    lag,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from spokehouse.gold import star, views, yearly
from spokehouse.operators.comparison import fingerprint, has_same_rows, summarize_table
from spokehouse.operators.frames import union_by_name
from spokehouse.session import run_concurrently
from spokehouse.sources import catalog, storage, tables
from spokehouse.sources.tables import WriteMode

# In dimensions with inferred members, this column distinguishes them from the original rows.
STATUS, ORIGINAL = "status", "original"

_IDS_PER_RANGE = 50_000


class GoldMismatchError(RuntimeError):
    """Raised when the rows of a stored gold table do not match its view."""


def table_name(member: str) -> str:
    """Return a star schema table's external name, e.g. ``extsales_fact`` for ``sales_fact``."""
    return f"ext{member}"


def table_path(gold_root: str, member: str) -> str:
    """Return the storage path of a star schema table."""
    return storage.join(gold_root, table_name(member))


def read_gold(
    spark: SparkSession, gold_root: str, member: str, inferred: bool = True
) -> DataFrame:
    """Read a star schema table from storage, including inferred members if ``inferred`` is true."""
    path = table_path(gold_root, member)
    if member == "sales_fact":
        return spark.read.schema(star.FACT_SCHEMA).parquet(path).drop(yearly.YEAR)
    df = spark.read.parquet(path)
    return df if inferred else _filter_original_rows(df)


def write_gold(
    df: DataFrame, gold_root: str, member: str, mode: WriteMode = "overwrite"
) -> None:
    """Write a star schema table. The fact table is partitioned by year."""
    path = table_path(gold_root, member)
    if member == "sales_fact":
        tables.write_table(yearly.with_year(df), path, mode, [yearly.YEAR])
    else:
        tables.write_table(df, path, mode)


def register_table(
    spark: SparkSession, gold_root: str, member: str, schema: StructType, namespace: str
) -> DataFrame:
    """Register a stored table in the catalog. Filters on the fact's ``year`` prune partitions."""
    name = table_name(member)
    path = table_path(gold_root, member)
    partition_ddl = f"{yearly.YEAR} int" if member == "sales_fact" else None
    catalog.create_namespace(spark, namespace)
    catalog.register_external(spark, namespace, name, path, schema, partition_ddl)
    return spark.table(catalog.quote_identifier(namespace, name))


def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    namespace: str = views.DEFAULT_NAMESPACE,
    mode: WriteMode = "ignore",
) -> DataFrame:
    """Publish the five views, then materialize, register and validate a table for each.

    In ``ignore`` mode complete tables are kept, so retrying an interrupted run writes only the
    rest. If silver has changed, they fail validation and must be rebuilt with ``overwrite``.

    Returns:
        One row per stored table: ``table_name``, ``row_count``, ``column_count``, ``null_cells``.

    Raises:
        GoldMismatchError: If a table differs from its view.
    """
    views.publish_views(spark, silver_root, namespace)

    def build_table(member: str) -> DataFrame:
        name = table_name(member)
        view_df = views.read_view(spark, member, namespace)
        if tables.needs_writing(spark, table_path(gold_root, member), mode):
            write_gold(_build_table_rows(view_df), gold_root, member, mode)
        stored_df = read_gold(spark, gold_root, member)
        registered_df = register_table(
            spark, gold_root, member, stored_df.schema, namespace
        )
        table_df = _filter_original_rows(registered_df.select(*stored_df.columns))
        stats = _compute_table_stats(view_df, table_df, name).toArrow()
        if not _table_matches_view(view_df, table_df, stats.to_pylist()[0]):
            raise GoldMismatchError(
                f"{name} differs from its view; rebuild it with 'overwrite'"
            )
        return spark.createDataFrame(stats.drop_columns(["fingerprint", "misnumbered"]))

    return union_by_name(run_concurrently(spark, build_table, views.VIEW_SQL))


def _build_table_rows(view_df: DataFrame) -> DataFrame:
    """Return the view's rows. For the fact, regenerate the same IDs in a skew-tolerant way."""
    if star.FACT_ID not in view_df.columns:
        return view_df
    return star.with_fact_ids(view_df.drop(star.FACT_ID))


def _filter_original_rows(df: DataFrame) -> DataFrame:
    return (
        df.filter(col(STATUS) == ORIGINAL).drop(STATUS) if STATUS in df.columns else df
    )


def _compute_table_stats(
    view_df: DataFrame, stored_df: DataFrame, name: str
) -> DataFrame:
    """Compute the table's shape, ``fingerprint`` and ``misnumbered`` row count in a single scan."""
    is_fact = star.FACT_ID in view_df.columns
    df = (
        _with_order_check(stored_df)
        if is_fact
        else stored_df.withColumn("follows", lit(True))
    )
    checksum = fingerprint(view_df.drop(star.FACT_ID).columns)
    misnumbered_count = count_if(~col("follows")).alias("misnumbered")
    return summarize_table(
        df, name, checksum, misnumbered_count, columns=stored_df.columns
    )


def _table_matches_view(view_df: DataFrame, stored_df: DataFrame, found: dict) -> bool:
    """Check that the rows match and that any fact IDs are sequential from 1 in the view's order."""
    view_df = view_df.drop(star.FACT_ID)
    # Equal values of different types hash differently, so compare directly if the types differ.
    checksum = (
        found["fingerprint"] if set(view_df.dtypes) <= set(stored_df.dtypes) else None
    )
    return not found["misnumbered"] and has_same_rows(view_df, stored_df, checksum)


def _with_order_check(fact: DataFrame) -> DataFrame:
    """Add a ``follows`` flag: the row has the next sequential ID and a non-decreasing sort key.

    The window is partitioned by ID range. Each range also includes the last row of the previous
    one, so that range boundaries are checked too.
    """
    fact_id = col(star.FACT_ID)
    current_range, next_range = (
        floor(n / _IDS_PER_RANGE) for n in (fact_id - 1, fact_id)
    )
    window = Window.partitionBy("range").orderBy(fact_id)
    is_sequential = fact_id.eqNullSafe(lag(fact_id, default=0).over(window) + 1)
    # Lag each column separately, since a sort key struct would be shuffled along with the columns.
    prev_key = struct(
        *(lag(name).over(window).alias(name) for name in star.FACT_SORT_COLUMNS)
    )
    return (
        fact.withColumn("range", explode_outer(sequence(current_range, next_range)))
        .withColumn(
            "follows", is_sequential & (struct(*star.FACT_SORT_COLUMNS) >= prev_key)
        )
        .filter(col("range").eqNullSafe(current_range))
    )
