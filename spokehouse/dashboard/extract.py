"""The pre-aggregated extract that the dashboard imports instead of the full fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.dates import month_start
from spokehouse.gold import measures
from spokehouse.gold.build import read_gold
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import lookup_join
from spokehouse.silver.build import read_silver
from spokehouse.sources import storage, tables
from spokehouse.sources.datasets import PRODUCTS

EXTRACT_FOLDER = "dashboard_extract"


def build_monthly_extract(
    fact: DataFrame,
    products_dim: DataFrame,
    territories_dim: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by month, country and category.

    Each transaction is counted exactly once. Unmatched lookups are grouped under null, and
    duplicate dimension keys are resolved by taking the maximum of each attribute.
    """
    product_attributes = (
        union_by_name(
            [
                measures.select_list_prices(products),
                products_dim.select("product_key", "category_name"),
            ]
        )
        .groupBy("product_key")
        .agg(*(F.max(name).alias(name) for name in ("product_price", "category_name")))
    )
    countries = territories_dim.groupBy("sales_territory_key").agg(
        F.max("country").alias("country")
    )
    priced_fact = lookup_join(fact, product_attributes, ["product_key"])
    fact_with_month = priced_fact.withColumn(
        "month_start", month_start("transaction_date")
    )
    group_keys = ("month_start", "country", "category_name")
    enriched_fact = measures.with_country(
        fact_with_month, countries, "sales_territory_key"
    ).select(
        *group_keys,
        "order_number",
        "customer_key",
        *measures.QUANTITY_COLUMNS,
        "product_price"
    )
    # Sums and distinct counts are aggregated separately; materialize to avoid rerunning the joins.
    enriched_fact = tables.materialize(enriched_fact, "labelled-fact")
    totals = enriched_fact.groupBy(*group_keys).agg(*measures.unit_and_revenue_aggs())
    return (
        union_by_name(
            [measures.count_orders_and_buyers(enriched_fact, group_keys), totals]
        )
        .groupBy(*group_keys)
        .agg(
            *measures.sum_measures(
                *measures.DISTINCT_COUNT_COLUMNS,
                *measures.UNIT_COLUMNS,
                *measures.REVENUE_COLUMNS
            )
        )
    )


def refresh_extract(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Rebuild and return the extract, fully overwriting the previous one under the gold root.

    Prices are read from silver because the product dimension does not include them.
    """
    extract = build_monthly_extract(
        read_gold(spark, gold_root, "sales_fact"),
        read_gold(spark, gold_root, "products_dim"),
        read_gold(spark, gold_root, "territories_dim"),
        read_silver(spark, silver_root, PRODUCTS),
    )
    return tables.write_and_reload(extract, storage.join(gold_root, EXTRACT_FOLDER))
