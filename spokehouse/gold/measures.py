"""Measures and row filters shared by the dashboard, analyses and models.

A transaction's value is its quantity times the product's list price. A transaction with a null
quantity, null price or unknown product is kept with a value of 0. Gross revenue is the value of
purchases, and net revenue is gross revenue minus the value of returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from spokehouse.functions.numbers import money_total, total, sum_amount
from spokehouse.gold.star import RETURN
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.frames import filter_not_null, union_by_name
from spokehouse.operators.grouping import sum_by
from spokehouse.operators.joins import lookup_join_preaggregated

QUANTITY_COLUMNS = ("quantity", "return_quantity", "net_quantity")
ROW_COUNT_COLUMNS = ("purchase_rows", "return_rows")
UNIT_COLUMNS = ("units_bought", "units_returned")
REVENUE_COLUMNS = ("gross_revenue", "net_revenue")
DISTINCT_COUNT_COLUMNS = ("orders", "buyers")


def select_list_prices(products: DataFrame) -> DataFrame:
    """Select the product key and list price for price lookups."""
    return products.select("product_key", "product_price")


def filter_valid_customer_lines(sales: DataFrame) -> DataFrame:
    """Keep order lines with a non-null customer key and a valid order date."""
    return keep_dated(filter_not_null(sales, "customer_key"), "order_date", bulk=True)


def with_country(df: DataFrame, territories: DataFrame, join_key: str) -> DataFrame:
    """Add the ``country`` of the territory in ``join_key``; null for null or unmatched keys."""
    countries_df = territories.select(
        col("sales_territory_key").alias(join_key), "country"
    )
    return df.join(countries_df, join_key, "left")


def unit_and_revenue_aggs() -> list[Column]:
    """Return aggregates for ``UNIT_COLUMNS`` and ``REVENUE_COLUMNS`` over priced fact rows."""
    return [
        total("quantity").alias("units_bought"),
        total("return_quantity").alias("units_returned"),
        sum_amount("quantity").alias("gross_revenue"),
        sum_amount("net_quantity").alias("net_revenue"),
    ]


def count_orders_and_buyers(
    fact: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct counts (``DISTINCT_COUNT_COLUMNS``) per group; they are not additive."""
    id_cols = ("order_number", "customer_key")
    ids_df = union_by_name(
        fact.select(*group_cols, name, lit(1).alias("rows")) for name in id_cols
    )
    grouped_ids = sum_by(ids_df, [*group_cols, *id_cols]).groupBy(*group_cols)
    return grouped_ids.agg(
        *(
            count(name).alias(measure)
            for name, measure in zip(id_cols, DISTINCT_COUNT_COLUMNS)
        )
    )


def sum_measures(*measures: str) -> list[Column]:
    """Return aggregates that roll pre-aggregated measures up to a coarser grain."""
    return [
        (money_total if name in REVENUE_COLUMNS else total)(name).alias(name)
        for name in measures
    ]


def aggregate_fact_subtotals(
    fact: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate row counts, units and revenue by low-cardinality columns, e.g. date and territory.

    Purchases and returns get separate subtotals, which the caller must sum. This way each row is
    priced only once, since exact pricing dominates the cost.
    """
    is_return = col("is_return")
    transactions_df = fact.select(
        *group_cols,
        "product_key",
        (col("transaction_type") == RETURN).alias("is_return"),
        lit(1).alias("rows"),
        "net_quantity",
    )
    additive_cols = ["rows", "net_quantity"]
    priced_df = lookup_join_preaggregated(
        transactions_df, select_list_prices(products), ["product_key"], additive_cols
    )
    row_count = F.sum("rows")
    units = F.sum("net_quantity")
    revenue = sum_amount("net_quantity")
    return priced_df.groupBy(*group_cols, is_return).agg(
        when(~is_return, row_count).alias("purchase_rows"),
        when(is_return, row_count).alias("return_rows"),
        when(~is_return, units).alias("units_bought"),
        when(is_return, -units).alias("units_returned"),
        when(~is_return, revenue).alias("gross_revenue"),
        revenue.alias("net_revenue"),
    )


def aggregate_revenue_by_date(
    sales: DataFrame, products: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum gross ``revenue`` by valid ``order_date`` and low-cardinality columns such as territory.

    A date with several formats in the raw feed gets one subtotal per format, for the caller to sum.
    """
    lines_df = sales.select("order_date", *group_cols, "product_key", "order_quantity")
    priced_df = lookup_join_preaggregated(
        lines_df, select_list_prices(products), ["product_key"], ["order_quantity"]
    )
    subtotals_df = priced_df.groupBy("order_date", *group_cols).agg(
        sum_amount("order_quantity").alias("revenue")
    )
    return keep_dated(subtotals_df, "order_date")
