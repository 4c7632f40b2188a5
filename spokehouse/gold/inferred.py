"""Inferred members for late-arriving dimensions: fact keys not yet in the master data files.

Without these placeholders, inner joins to the dimensions silently drop those sales. Each dimension
gets a ``status`` column: ``original`` for members from the build, ``placeholder`` for key-only
rows, and ``filled`` once an update has supplied the attributes. Original members and the fact
table are never modified.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spokehouse.gold import build, star, views
from spokehouse.operators.frames import filter_not_null, union_by_name
from spokehouse.operators.versions import get_latest_versions
from spokehouse.session import run_concurrently
from spokehouse.silver.refine import refine
from spokehouse.sources import tables
from spokehouse.sources.datasets import CUSTOMERS

ORIGINAL = build.ORIGINAL
PLACEHOLDER = "placeholder"
FILLED = "filled"


class _ForeignKey(NamedTuple):
    """A fact foreign key, the dimension key it references, and the dimension's label column."""

    fact_key: str
    key: str
    label: str


_FOREIGN_KEYS = {
    "products_dim": _ForeignKey("product_key", "product_key", "product_name"),
    "customers_dim": _ForeignKey("customer_key", "customer_key", "fullname"),
    "territories_dim": _ForeignKey(
        "sales_territory_key", "sales_territory_key", "sales_region"
    ),
    "calendar_dim": _ForeignKey(
        "transaction_date", "calendar_date", "day_of_week_name"
    ),
}


def build_dimension_updates(
    product_updates: DataFrame,
    customer_updates: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame,
) -> dict[str, DataFrame]:
    """Build dimension rows from the latest update per key. Products must join to the hierarchy."""
    products = get_latest_versions(product_updates, ["product_key"])
    customers = refine(
        get_latest_versions(customer_updates, ["customer_key"]), CUSTOMERS
    )
    return {
        "products_dim": star.products_dim(products, subcategories, categories),
        "customers_dim": star.customers_dim(customers),
    }


def infer_members(
    spark: SparkSession,
    gold_root: str,
    dimension_updates: Mapping[str, DataFrame],
    namespace: str = views.DEFAULT_NAMESPACE,
) -> DataFrame:
    """Add placeholders for unmatched fact keys, and fill placeholders from ``dimension_updates``.

    A dimension that needs no changes is not rewritten.

    Returns:
        Per ``table_name`` and stored ``member_key``: ``status``, ``label`` and ``fact_rows``.

    Raises:
        GoldMismatchError: If a fact key still has no dimension member afterwards.
    """
    fact = build.read_gold(spark, gold_root, "sales_fact")
    build.register_table(spark, gold_root, "sales_fact", fact.schema, namespace)

    def update_dimension(table: str) -> DataFrame:
        fact_key, key, label = _FOREIGN_KEYS[table]
        key_counts_df = (
            filter_not_null(fact, fact_key).groupBy(col(fact_key).alias(key)).count()
        )
        key_counts_df = tables.materialize(key_counts_df, "used-keys")
        dim_df = build.read_gold(spark, gold_root, table)
        upserted_df = _upsert_inferred_members(
            dim_df,
            key_counts_df.select(key),
            dimension_updates.get(table, dim_df.limit(0)),
        )
        if upserted_df is not None:
            dim_df = tables.write_and_reload(
                upserted_df, build.table_path(gold_root, table)
            )
        build.register_table(spark, gold_root, table, dim_df.schema, namespace)
        if not key_counts_df.join(dim_df, key, "left_anti").isEmpty():
            raise build.GoldMismatchError(
                f"{build.table_name(table)} lacks keys of the fact"
            )

        members = filter_not_null(dim_df, key).groupBy(key)
        members = members.agg(
            F.max(build.STATUS).alias("status"), F.max(label).alias("label")
        )
        return members.join(key_counts_df, key, "left").select(
            lit(build.table_name(table)).alias("table_name"),
            col(key).cast("string").alias("member_key"),
            "status",
            "label",
            coalesce("count", lit(0)).alias("fact_rows"),
        )

    return union_by_name(run_concurrently(spark, update_dimension, _FOREIGN_KEYS))


def _upsert_inferred_members(
    dim_df: DataFrame, fact_keys_df: DataFrame, updates: DataFrame
) -> DataFrame | None:
    """Return the dimension with missing keys added and updates applied, or None if unchanged."""
    (key,), status = fact_keys_df.columns, col(build.STATUS)
    has_status = build.STATUS in dim_df.columns
    with_status_df = (
        dim_df if has_status else dim_df.withColumn(build.STATUS, lit(ORIGINAL))
    )
    missing_keys_df = fact_keys_df.join(with_status_df, key, "left_anti")
    pending_keys_df = (
        with_status_df.filter(status == PLACEHOLDER).select(key).union(missing_keys_df)
    )
    pending_keys_df = tables.materialize(pending_keys_df, "placeholders")
    filled_df = updates.join(pending_keys_df, key, "left_semi").dropDuplicates([key])
    if has_status and missing_keys_df.isEmpty() and filled_df.isEmpty():
        return None
    return union_by_name(
        [
            with_status_df.filter(status != PLACEHOLDER),
            filled_df.withColumn(build.STATUS, lit(FILLED)),
            pending_keys_df.join(filled_df, key, "left_anti").withColumn(
                build.STATUS, lit(PLACEHOLDER)
            ),
        ]
    )
