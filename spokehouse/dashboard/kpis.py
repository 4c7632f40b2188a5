"""Headline KPIs and the product drill-down."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    explode,
    grouping_id,
    lit,
)

from spokehouse.functions.dates import Period, period_columns, period_number
from spokehouse.functions.numbers import MONEY_TYPE, safe_divide
from spokehouse.gold import measures
from spokehouse.gold.measures import (
    QUANTITY_COLUMNS,
    DISTINCT_COUNT_COLUMNS,
    REVENUE_COLUMNS,
    UNIT_COLUMNS,
)
from spokehouse.operators.frames import union_by_name
from spokehouse.reports.rankings import aggregate_subcategory_totals

_DRILL_COLUMNS = ("category_name", "subcategory_name", "product_key")
_DRILL_LEVELS = ["product", "subcategory", "category", "total"]


def kpi_summary(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return a single-row summary of revenue, orders, buyers, units and unit return rate."""
    subtotals = union_by_name(
        [
            measures.aggregate_fact_subtotals(fact, products),
            measures.count_orders_and_buyers(fact),
        ]
    )
    return subtotals.agg(
        *measures.sum_measures(*REVENUE_COLUMNS, *DISTINCT_COUNT_COLUMNS, *UNIT_COLUMNS)
    ).select(
        "gross_revenue",
        (col("gross_revenue") - col("net_revenue"))
        .cast(MONEY_TYPE)
        .alias("returned_revenue"),
        "net_revenue",
        *DISTINCT_COUNT_COLUMNS,
        *UNIT_COLUMNS,
        safe_divide("units_returned", "units_bought").alias("return_rate"),
    )


def customer_churn(sales: DataFrame, period: Period = "year") -> DataFrame:
    """Compute the share of each period's buyers who make no purchase in the next period.

    The latest period is excluded. Rows are keyed by ``year``, plus ``quarter`` or ``month`` for
    shorter periods.
    """
    period_index = col("step")
    return (
        measures.filter_valid_customer_lines(sales)
        .groupBy("customer_key")
        # The set size is bounded by the number of periods, regardless of order volume.
        .agg(collect_set(period_number("order_date", period)).alias("steps"))
        .withColumn("step", explode("steps"))
        .withColumn("is_gone", ~array_contains("steps", period_index + 1))
        .groupBy(period_index)
        .agg(count("*").alias("buyers"), count_if("is_gone").alias("churned"))
        .withColumn("latest", F.max(period_index).over(Window.partitionBy()))
        .filter(period_index < col("latest"))
        .select(*period_columns(period_index, period), "buyers", "churned")
        .withColumn("churn_rate", safe_divide("churned", "buyers"))
    )


def product_drilldown(fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Roll up units and revenue at total, category, subcategory and product level.

    Rolled-up columns are null; ``drill_level`` distinguishes these from nulls in the data.
    Products missing from the hierarchy are excluded, so every level sums to the same totals.
    """
    product_totals = fact.groupBy("product_key").agg(
        *(F.sum(name).alias(name) for name in QUANTITY_COLUMNS)
    )
    drill_level = lit(_DRILL_LEVELS)[bit_count(grouping_id())].alias("drill_level")
    return (
        product_totals.join(hierarchy, "product_key")
        .rollup(*_DRILL_COLUMNS)
        .agg(drill_level, *measures.unit_and_revenue_aggs())
        .select("drill_level", *_DRILL_COLUMNS, *UNIT_COLUMNS, *REVENUE_COLUMNS)
    )


def subcategory_weights(sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute each subcategory's share of total transactions and revenue as word cloud weights."""
    global_window = Window.partitionBy()
    share_columns = {
        "transaction_share": "total_transactions",
        "revenue_share": "revenue",
    }
    return aggregate_subcategory_totals(sales, hierarchy).select(
        "subcategory_name",
        *(
            safe_divide(measure, F.sum(measure).over(global_window)).alias(name)
            for name, measure in share_columns.items()
        ),
    )
