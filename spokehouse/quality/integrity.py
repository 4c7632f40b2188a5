"""Star schema checks: referential integrity and reconciliation of stored tables with their views."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, isnotnull, isnull, lit, when

from spokehouse.functions.numbers import total
from spokehouse.operators.comparison import reconcile
from spokehouse.operators.foreign_keys import count_foreign_key_usage
from spokehouse.operators.frames import union_by_name
from spokehouse.sources import datasets
from spokehouse.sources.datasets import Dataset

FOREIGN_KEYS = {
    datasets.SALES: {
        "product_key": datasets.PRODUCTS,
        "customer_key": datasets.CUSTOMERS,
        "territory_key": datasets.TERRITORIES,
        "order_date": datasets.CALENDAR,
    },
    datasets.RETURNS: {
        "product_key": datasets.PRODUCTS,
        "territory_key": datasets.TERRITORIES,
        "return_date": datasets.CALENDAR,
    },
    datasets.PRODUCTS: {"product_subcategory_key": datasets.SUBCATEGORIES},
    datasets.SUBCATEGORIES: {"product_category_key": datasets.CATEGORIES},
}


def audit_referential_integrity(
    read_dataset: Callable[[Dataset], DataFrame],
) -> DataFrame:
    """Count the total rows, null keys, orphan rows and distinct orphan keys for each foreign key.

    ``read_dataset`` returns a dataset's DataFrame, either as a raw feed or as a silver table.
    """
    usage_dfs, relationships = [], []
    for dataset, foreign_keys in FOREIGN_KEYS.items():
        parent_tables = {
            column: read_dataset(parent) for column, parent in foreign_keys.items()
        }
        relationship = concat(lit(f"{dataset.feed}."), "key_column")
        usage_dfs.append(
            count_foreign_key_usage(read_dataset(dataset), parent_tables).withColumn(
                "relationship", relationship
            )
        )
        relationships += [f"{dataset.feed}.{column}" for column in foreign_keys]

    # Include every relationship so that empty tables still appear in the report.
    relationships_df = (
        usage_dfs[0].sparkSession.tvf.explode(lit(relationships)).toDF("relationship")
    )
    is_orphan = isnotnull("key") & ~col("is_known")
    return (
        union_by_name([*usage_dfs, relationships_df])
        .groupBy("relationship")
        .agg(
            total("row_count").alias("row_count"),
            total(when(isnull("key"), col("row_count"))).alias("null_keys"),
            total(when(is_orphan, col("row_count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def reconcile_tables(
    table_pairs: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count the differences between the view and the stored table for each ``table_name``."""
    return union_by_name(
        reconcile(view, stored).select(lit(name).alias("table_name"), "*")
        for name, (view, stored) in table_pairs.items()
    )
