"""Publish the star schema as non-materialized catalog views over the silver Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.gold import star
from spokehouse.session import run_concurrently
from spokehouse.sources import catalog, datasets, storage
from spokehouse.sources.datasets import DATASETS

DEFAULT_NAMESPACE = "gold"

# Increasingly fine groupings of the fact sort key. The order number prefix preserves the sort order
# and reduces skew by splitting a high-volume product and date across many groups.
_SORT_KEY_LEVELS = (
    "transaction_date",
    "product_key",
    "left(order_number, 6)",
    "order_number",
)


def _build_fact_view_sql() -> str:
    """Build the fact view SQL, which assigns the same IDs as the materialized table.

    A view cannot materialize sorted partitions, so each level computes an offset from the row
    counts of preceding groups within the parent group. Only rows with the same product and order
    are sorted together. All join keys are unique, so Spark prunes the joins and windows unless
    the ID is selected.
    """
    levels = range(len(_SORT_KEY_LEVELS))
    group_cols = [f"run{level}" for level in levels]
    key_exprs = (
        f"struct({', '.join(_SORT_KEY_LEVELS[: level + 1])}) AS {group_cols[level]}"
        for level in levels
    )
    joins = (f"""LEFT JOIN (
            SELECT {group}, sum(size) OVER (PARTITION BY above ORDER BY {group}) - size AS before_{group}
            FROM (SELECT {group}, first({parent}) AS above, count(*) AS size FROM keyed GROUP BY {group})
        ) USING ({group})""" for parent, group in zip(["0", *group_cols], group_cols))
    offset_cols = [f"before_{group}" for group in group_cols]
    return f"""
        WITH keyed AS (SELECT *, {", ".join(key_exprs)} FROM ({star.build_transactions_sql()}))
        SELECT {" + ".join(offset_cols)} + row_number() OVER (
                   PARTITION BY {group_cols[-1]} ORDER BY {", ".join(star.FACT_SORT_COLUMNS[3:])}
               ) AS {star.FACT_ID},
               * EXCEPT ({", ".join(group_cols + offset_cols)})
        FROM keyed {" ".join(joins)}
    """


VIEW_SQL = {
    "sales_fact": _build_fact_view_sql(),
    "products_dim": star.PRODUCTS_DIM_SQL,
    "customers_dim": star.CUSTOMERS_DIM_SQL,
    "territories_dim": star.TERRITORIES_DIM_SQL,
    "calendar_dim": star.CALENDAR_DIM_SQL,
}
SOURCES = {
    "sales_fact": [datasets.SALES, datasets.RETURNS],
    "products_dim": [datasets.PRODUCTS, datasets.SUBCATEGORIES, datasets.CATEGORIES],
    "customers_dim": [datasets.CUSTOMERS],
    "territories_dim": [datasets.TERRITORIES],
    "calendar_dim": [datasets.CALENDAR],
}


def view_name(member: str) -> str:
    """Return the view name of a star schema table, e.g. ``vw_sales_fact`` for ``sales_fact``."""
    return f"vw_{member}"


def publish_views(
    spark: SparkSession,
    silver_root: str,
    namespace: str = DEFAULT_NAMESPACE,
    definitions: Mapping[str, str] = VIEW_SQL,
) -> None:
    """Create the namespace if needed, then create or replace each view in ``definitions``."""
    catalog.create_namespace(spark, namespace)
    root = storage.qualify_path(spark, silver_root)
    source_tables = {
        dataset.name: catalog.quote_identifier(
            "parquet", storage.join(root, dataset.name)
        )
        for dataset in DATASETS
    }

    def create_view(member: str) -> None:
        name = catalog.quote_identifier(namespace, view_name(member))
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {definitions[member].format(**source_tables)}"
        )

    run_concurrently(spark, create_view, definitions)


def read_view(
    spark: SparkSession, member: str, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Read a published view as a DataFrame."""
    return spark.table(catalog.quote_identifier(namespace, view_name(member)))


def count_view_rows(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return each view's ``view_name`` and ``row_count``, based on the current silver files."""
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count "
        f"FROM {catalog.quote_identifier(namespace, name)}"
        for name in map(view_name, VIEW_SQL)
    )
    return spark.sql(" UNION ALL ".join(count_queries))
