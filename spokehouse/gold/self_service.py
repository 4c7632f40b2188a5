"""Catalog views for fiscal periods and product margins, and an analyst report that joins them."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.gold import build, marts, star, views
from spokehouse.sources import catalog

_VIEW_SQL = {
    "fiscal_calendar": marts.FISCAL_CALENDAR_SQL,
    "product_margins": marts.PRODUCT_MARGINS_SQL.format(
        hierarchy=f"({star.HIERARCHY_SQL})"
    ),
}

# Pre-aggregate the fact table by date and product to avoid hot keys in the joins. Deduplicate the
# views to one row per join key so that a duplicate date or product cannot cause fan-out.
_MARGIN_REPORT_SQL = f"""
    WITH daily AS (
        SELECT year, transaction_date AS calendar_date, product_key, count(*) AS fact_rows,
               count_if(transaction_type = '{star.PURCHASE}') AS purchases,
               sum(net_quantity) AS net_quantity
        FROM {{fact}}
        GROUP BY year, transaction_date, product_key
    ),
    periods AS (
        SELECT calendar_date, max(fiscal_period) AS fiscal_period
        FROM {{fiscal_calendar}}
        GROUP BY calendar_date
    ),
    margins AS (
        SELECT product_key, max(struct(category_name, margin_multiplier)) AS product
        FROM {{product_margins}}
        GROUP BY product_key
    )
    SELECT year, fiscal_period, product.category_name, sum(fact_rows) AS fact_rows,
           coalesce(sum(net_quantity), 0) AS net_quantity,
           try_divide(
               sum(purchases * product.margin_multiplier),
               sum(purchases) FILTER (WHERE product.margin_multiplier IS NOT NULL)
           ) AS mean_margin_multiplier
    FROM daily
    LEFT JOIN periods USING (calendar_date)
    LEFT JOIN margins USING (product_key)
    GROUP BY year, fiscal_period, product.category_name
"""


def publish_analyst_views(
    spark: SparkSession, silver_root: str, namespace: str = views.DEFAULT_NAMESPACE
) -> None:
    """Create or replace the ``vw_fiscal_calendar`` and ``vw_product_margins`` views over silver."""
    views.publish_views(spark, silver_root, namespace, _VIEW_SQL)


def margin_report(
    spark: SparkSession, namespace: str = views.DEFAULT_NAMESPACE
) -> DataFrame:
    """Report row count, net units and mean purchase margin by year, fiscal period and category."""
    view_names = {
        view: catalog.quote_identifier(namespace, views.view_name(view))
        for view in _VIEW_SQL
    }
    fact_table = catalog.quote_identifier(namespace, build.table_name("sales_fact"))
    return spark.sql(_MARGIN_REPORT_SQL.format(fact=fact_table, **view_names))
