"""Ranking reports. Ties are broken by the ranked key, so results are deterministic.

In all reports, a transaction is an order line with a non-null order number, not a distinct order.
Revenue is at list price, rounded to whole currency units, and null if there are no values to sum.
Order lines are pre-aggregated by product before joining the product table, which avoids skew from
best sellers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from spokehouse.functions.numbers import total, whole_amount
from spokehouse.functions.text import base_product, full_name
from spokehouse.operators.frames import union_by_name, top_k, with_rank


def category_revenue(
    sales: DataFrame, hierarchy: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` categories by revenue. Categories with no sales rank last."""
    product_sales = _aggregate_sales(sales, "product_key").join(
        hierarchy, "product_key"
    )
    with_all_categories = union_by_name(
        [product_sales, categories.select("category_name")]
    )
    totals = with_all_categories.groupBy("category_name").agg(
        _sum_transactions(), _sum_revenue()
    )
    return top_k(totals, "revenue", "category_name", k)


def aggregate_subcategory_totals(sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Sum transactions and revenue for each subcategory name with at least one transaction."""
    product_sales = _aggregate_sales(sales, "product_key").join(
        hierarchy, "product_key"
    )
    totals = product_sales.groupBy("subcategory_name").agg(
        _sum_transactions(), _sum_revenue()
    )
    return totals.filter(col("total_transactions") > 0)


def rank_subcategories_by_revenue(sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return every subcategory that has sales, with its revenue rank in ``position``."""
    totals = aggregate_subcategory_totals(sales, hierarchy)
    return with_rank(totals, "revenue", "subcategory_name").orderBy("position")


def base_product_profit(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` base products by unit profit summed across all variants, sold or not."""
    profit = F.round(F.sum(col("product_price") - col("product_cost")), 2)
    totals = products.groupBy(base_product("product_name").alias("base_product")).agg(
        profit.cast("decimal(38,2)").alias("total_profit")
    )
    return top_k(totals, "total_profit", "base_product", k)


def top_selling_products(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by order line count.

    Variants are ranked separately but share their base product label.
    """
    line_counts = sales.groupBy("product_key").agg(count("*").alias("total_sales"))
    labelled = line_counts.join(products, "product_key").select(
        "product_key", base_product("product_name").alias("base_product"), "total_sales"
    )
    return top_k(labelled, "total_sales", "product_key", k)


def top_returned_products(
    returns: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` base products by number of return records, regardless of quantity."""
    return_counts = returns.groupBy("product_key").count().join(products, "product_key")
    totals = return_counts.groupBy(
        base_product("product_name").alias("base_product")
    ).agg(F.sum("count").alias("total_returns"))
    return top_k(totals, "total_returns", "base_product", k)


def top_customers(
    sales: DataFrame, customers: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by transaction count.

    Null and unknown customer keys are ranked too, but have no name. The ranking needs no join, so
    prices and names are only looked up for the top customers.
    """
    line_counts = sales.groupBy("customer_key").agg(
        count("order_number").alias("lines")
    )
    top_customer_keys = top_k(line_counts, "lines", "customer_key", k).toDF(
        "winner", "lines"
    )

    def filter_top_customers(df: DataFrame) -> DataFrame:
        is_top_customer = col("customer_key").eqNullSafe(col("winner"))
        return df.join(broadcast(top_customer_keys), is_top_customer, "left_semi")

    customer_sales = _aggregate_sales(
        filter_top_customers(sales), "customer_key", "product_key"
    )
    priced_sales = customer_sales.join(
        products.select("product_key", "product_price"), "product_key", "left"
    )
    customer_names = filter_top_customers(customers).select(
        "customer_key", full_name().alias("fullname")
    )
    totals = (
        union_by_name([priced_sales, customer_names])
        .groupBy("customer_key")
        .agg(F.max("fullname").alias("fullname"), _sum_transactions(), _sum_revenue())
    )
    return top_k(totals, "total_transactions", "customer_key", k)


def _aggregate_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    return sales.groupBy(*group_cols).agg(
        count("order_number").alias("transactions"),
        F.sum("order_quantity").alias("units"),
    )


def _sum_transactions() -> Column:
    return total("transactions").alias("total_transactions")


def _sum_revenue() -> Column:
    return whole_amount(F.sum(col("units") * col("product_price"))).alias("revenue")
