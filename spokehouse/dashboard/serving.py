"""Serve all dashboard measures from the gold layer without rereading the feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from spokehouse.dashboard import kpis, trends
from spokehouse.gold.build import read_gold
from spokehouse.gold.star import PURCHASE
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.versions import get_latest_versions
from spokehouse.silver.build import read_silver
from spokehouse.sources.datasets import PRODUCTS

_KEY_COLUMNS = (
    "grain",
    "year",
    "period_no",
    "order_date",
    "country",
    "category_name",
    "subcategory_name",
    "product_key",
)
_KEY_ALIASES = {"drill_level": "grain", "quarter": "period_no"}


def build_gold_reports(
    spark: SparkSession, silver_root: str, gold_root: str
) -> dict[str, DataFrame]:
    """Build the eight reports, keyed by name, from the gold star schema and silver prices.

    As in the extract, dimensions are deduplicated by key, keeping the highest attribute values.
    """
    fact = read_gold(spark, gold_root, "sales_fact")
    territories = _deduplicate_by_key(
        read_gold(spark, gold_root, "territories_dim"), "country"
    )
    prices = _deduplicate_by_key(
        read_silver(spark, silver_root, PRODUCTS), "product_price"
    )
    products = read_gold(spark, gold_root, "products_dim", inferred=False)
    hierarchy = _deduplicate_by_key(products, "category_name", "subcategory_name")
    hierarchy = hierarchy.join(prices, "product_key", "left")
    sales = fact.filter(col("transaction_type") == PURCHASE).withColumnsRenamed(
        {"transaction_date": "order_date", "quantity": "order_quantity"}
    )
    return {
        "kpi_summary": kpis.kpi_summary(fact, prices),
        "customer_churn": kpis.customer_churn(sales),
        "product_drilldown": kpis.product_drilldown(fact, hierarchy),
        "quarterly_sales_by_country": trends.quarterly_sales_by_country(
            fact, prices, territories
        ),
        "yoy_growth": trends.yoy_growth(sales, prices),
        "qoq_growth": trends.qoq_growth(sales, prices),
        "ytd_revenue": trends.ytd_revenue(sales, prices),
        "subcategory_weights": kpis.subcategory_weights(sales, hierarchy),
    }


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one table of ``report``, key columns, ``measure`` and ``value``."""

    def unpivot(name: str) -> DataFrame:
        report = reports[name].withColumnsRenamed(_KEY_ALIASES)
        keys = [column for column in report.columns if column in _KEY_COLUMNS]
        measure_structs = [
            struct(
                lit(column).alias("measure"), col(column).cast("double").alias("value")
            )
            for column in report.columns
            if column not in keys
        ]
        return report.select(
            lit(name).alias("report"), *keys, inline(array(*measure_structs))
        )

    return union_by_name(map(unpivot, reports)).select(
        "report", *_KEY_COLUMNS, "measure", "value"
    )


def _deduplicate_by_key(dimension: DataFrame, *attributes: str) -> DataFrame:
    key = dimension.columns[0]
    return get_latest_versions(dimension.select(key, *attributes), [key], attributes)
