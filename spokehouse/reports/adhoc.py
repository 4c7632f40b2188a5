"""Temporary views for ad-hoc SQL, and the five top-ten reports that query them.

The queries return the same rows as ``spokehouse.reports.rankings``. They are meant as starting
points for analysts, and show how to pre-aggregate order lines before joining.
"""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.silver.refine import refine
from spokehouse.sources import datasets
from spokehouse.sources.datasets import Dataset

VIEW_DATASETS = (
    datasets.SALES,
    datasets.RETURNS,
    datasets.PRODUCTS,
    datasets.SUBCATEGORIES,
    datasets.CATEGORIES,
    datasets.CUSTOMERS,
)

# Each query returns all the rows to rank for a report: a label, a measure and a tie-breaker key.
REPORT_SQL = {
    "category_revenue": """
        SELECT category_name AS label, round(round(sum(revenue), 2)) AS measure,
               category_name AS tie_breaker
        FROM vw_categories
        LEFT JOIN vw_subcategories USING (product_category_key)
        LEFT JOIN (
            SELECT product_subcategory_key, sum(units * product_price) AS revenue
            FROM (SELECT product_key, sum(order_quantity) AS units FROM vw_sales GROUP BY ALL)
            JOIN vw_products USING (product_key)
            GROUP BY ALL
        ) USING (product_subcategory_key)
        GROUP BY category_name
    """,
    "base_product_profit": """
        SELECT base AS label, round(sum(product_price - product_cost), 2) AS measure,
               base AS tie_breaker
        FROM (SELECT *, substring_index(product_name, ' ', 1) AS base FROM vw_products)
        GROUP BY base
    """,
    "top_selling_products": """
        SELECT substring_index(product_name, ' ', 1) AS label, lines AS measure,
               product_key AS tie_breaker
        FROM (SELECT product_key, count(*) AS lines FROM vw_sales GROUP BY ALL)
        JOIN vw_products USING (product_key)
    """,
    "top_returned_products": """
        SELECT base AS label, sum(records) AS measure, base AS tie_breaker
        FROM (SELECT product_key, count(*) AS records FROM vw_returns GROUP BY ALL)
        JOIN (SELECT *, substring_index(product_name, ' ', 1) AS base FROM vw_products)
            USING (product_key)
        GROUP BY base
    """,
    "top_customers": """
        SELECT fullname AS label, lines AS measure, customer_key AS tie_breaker
        FROM (SELECT customer_key, count(order_number) AS lines FROM vw_sales GROUP BY ALL)
        LEFT JOIN vw_customers USING (customer_key)
    """,
}

_RANK_ORDER_SQL = "measure DESC NULLS LAST, tie_breaker ASC NULLS FIRST"


def register_view(df: DataFrame, dataset: Dataset) -> None:
    """Register a feed or silver table as the temp view ``vw_<dataset>``, with the silver schema."""
    refine(df, dataset).createOrReplaceTempView(f"vw_{dataset.name}")


def run_top_k_reports(spark: SparkSession, k: int = 10) -> DataFrame:
    """Query the registered views for the top ``k`` rows of every report.

    The result has the columns ``report``, ``position``, ``label`` and ``measure``.
    """
    ranked_queries = (f"""
        SELECT '{report}' AS report, row_number() OVER (ORDER BY {_RANK_ORDER_SQL}) AS position,
               label, CAST(measure AS DECIMAL(38, 2)) AS measure
        FROM (SELECT * FROM ({query}) ORDER BY {_RANK_ORDER_SQL} LIMIT {int(k)})
        """ for report, query in REPORT_SQL.items())
    return spark.sql("UNION ALL".join(ranked_queries))
