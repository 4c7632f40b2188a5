"""Dimension tables maintained by incremental upserts of master data.

Both store each row's load date and update ID, so late-arriving stale versions and replayed
batches have no effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from spokehouse.functions.text import base_product
from spokehouse.operators.upsert_table import UpsertTable
from spokehouse.operators.versions import DELIVERY_ORDER
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import CUSTOMERS


class CustomerDimension:
    """Customer dimension table. Each batch updates existing customers and inserts new ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = UpsertTable(spark, root, "customer_key")

    def create(self, customers: DataFrame) -> None:
        """Write the initial load if the dimension does not exist."""
        self._table.create(
            refine(_with_null_update_metadata(customers), CUSTOMERS, *DELIVERY_ORDER)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of full customer records."""
        self._table.merge(refine(updates, CUSTOMERS, *DELIVERY_ORDER))

    def read(self) -> DataFrame:
        """Return the gold customer columns and ``last_load_date`` (null if never updated)."""
        return (
            self._table.read()
            .drop("update_id")
            .withColumnRenamed("load_date", "last_load_date")
        )


class ProductDimension:
    """Denormalized product dimension table. A batch can add, recategorize or remove products.

    A product whose latest version has no match in the hierarchy is soft-deleted (``is_listed`` is
    false), so that a stale version cannot restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        subcategories: DataFrame,
        categories: DataFrame,
    ) -> None:
        self.root = root
        self._table = UpsertTable(spark, root, "product_key")
        self._parents = subcategories.join(categories, "product_category_key")

    def create(self, products: DataFrame) -> None:
        """Write the initial load if the dimension does not exist."""
        self._table.create(self._flatten(_with_null_update_metadata(products)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of full product records."""
        self._table.merge(self._flatten(updates))

    def read(self) -> DataFrame:
        """Return the gold product columns and ``last_load_date`` (null if never updated)."""
        active_products = (
            self._table.read().filter("is_listed").drop("is_listed", "update_id")
        )
        return active_products.withColumnRenamed("load_date", "last_load_date")

    def _flatten(self, products: DataFrame) -> DataFrame:
        hierarchy = self._parents.withColumn("is_listed", lit(True))
        return products.join(hierarchy, "product_subcategory_key", "left").select(
            "product_key",
            "product_name",
            base_product("product_name").alias("base_product_name"),
            "category_name",
            "subcategory_name",
            isnotnull("is_listed").alias("is_listed"),
            *DELIVERY_ORDER,
        )


def _with_null_update_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"load_date": lit(None).cast("date"), "update_id": lit(None).cast("bigint")}
    )
