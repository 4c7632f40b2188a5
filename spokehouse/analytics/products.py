"""Product analytics: revenue, margins, returns and inventory age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, datediff, lit, when, year

from spokehouse.functions.numbers import MONEY_TYPE, safe_divide, total, sum_amount
from spokehouse.gold.measures import with_country
from spokehouse.gold.star import PURCHASE
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.frames import filter_not_null, top_k_per_group
from spokehouse.operators.joins import (
    as_of_join,
    lookup_join,
    lookup_join_preaggregated,
)
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import RETURNS

_HIERARCHY_COLUMNS = ("category_name", "subcategory_name")


def product_return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute unit totals and return rates for all products, even unsold ones. Rates may exceed 1."""
    totals = fact.groupBy("product_key").agg(
        count_if(col("transaction_type") == PURCHASE).alias("line_count"),
        F.sum("quantity").alias("units_bought"),
        F.sum("return_quantity").alias("units_returned"),
        F.sum("net_quantity").alias("net_quantity"),
    )
    return (
        products.select("product_key", "product_name")
        .join(totals, "product_key", "left")
        .fillna(0, subset=totals.columns[1:])
        .withColumn("return_rate", safe_divide("units_returned", "units_bought"))
    )


def realized_margin(fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Compute profit and margin net of returns, by year and subcategory.

    Returns are attributed to the year of the return. Transactions with a missing date, quantity,
    cost or price, or with no match in the product hierarchy, are excluded.
    """
    amount_cols = ("product_cost", "product_price")
    priced_products = filter_not_null(hierarchy, *amount_cols).select(
        "product_key", *_HIERARCHY_COLUMNS, *amount_cols
    )
    net_units = keep_dated(
        filter_not_null(fact, "net_quantity"), "transaction_date", bulk=True
    ).select(
        year("transaction_date").alias("year"),
        "product_key",
        col("net_quantity").alias("units"),
    )
    return (
        lookup_join_preaggregated(
            net_units, priced_products, ["product_key"], ["units"], "inner"
        )
        .groupBy("year", *_HIERARCHY_COLUMNS)
        .agg(
            F.sum("units").alias("net_quantity"),
            sum_amount("units").alias("net_revenue"),
            sum_amount("units", "product_cost").alias("net_cost"),
        )
        .withColumn("profit", (col("net_revenue") - col("net_cost")).cast(MONEY_TYPE))
        .withColumn("margin", safe_divide("profit", "net_revenue"))
    )


def top_products_by_country(
    sales: DataFrame, products: DataFrame, territories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by revenue per country and year, excluding unknown products."""
    revenue = coalesce(col("units") * col("product_price"), lit(0)).cast(MONEY_TYPE)
    product_revenue = (
        with_country(
            keep_dated(sales, "order_date", bulk=True), territories, "territory_key"
        )
        .groupBy("country", year("order_date").alias("year"), "product_key")
        .agg(F.sum("order_quantity").alias("units"))
        .join(products, "product_key")
        .withColumn("revenue", revenue)
    )
    ranked_df = top_k_per_group(
        product_revenue, ["country", "year"], "revenue", "product_key", k
    )
    return ranked_df.select(
        "country", "year", "position", "product_key", "product_name", "revenue"
    )


def returns_last_sale(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Match each return to the latest sale date on or before it, by product and territory.

    Returns have no order number, so this is the best available match. ``last_sale_date`` is null
    for unmatched returns. Both sides are deduplicated by join key and day before the as-of join.
    """
    join_keys = ["product_key", "territory_key"]
    sale_days = sales.filter(col("order_quantity") > 0).select(
        *join_keys, col("order_date").alias("day")
    )
    refined_returns = refine(returns, RETURNS).withColumn("day", col("return_date"))
    return_days = refined_returns.select(*join_keys, "day").distinct()
    matches = as_of_join(
        return_days, keep_dated(sale_days.distinct(), "day"), join_keys, "day", "sale"
    )
    return lookup_join(refined_returns, matches, [*join_keys, "day"]).select(
        *RETURNS.columns,
        col("sale.day").alias("last_sale_date"),
        datediff("return_date", "sale.day").alias("days_since_sale"),
    )


def stock_age(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize days from stock date to order date per subcategory key; backorders are negative.

    The median and 90th percentile are exact. They are computed from a histogram of order lines by
    age, whose size is bounded by the date range regardless of the number of lines.
    """
    group_key = "product_subcategory_key"
    ages = keep_dated(sales, "order_date", "stock_date", bulk=True).select(
        "product_key",
        datediff("order_date", "stock_date").alias("age"),
        lit(1).alias("lines"),
    )
    subcategory_lookup = products.select("product_key", group_key)
    subcategory_window = Window.partitionBy(group_key)
    histogram = (
        lookup_join_preaggregated(
            ages, subcategory_lookup, ["product_key"], ["lines"], "inner"
        )
        .groupBy(group_key, "age")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("up_to_age", F.sum("lines").over(subcategory_window.orderBy("age")))
        .withColumn("all_lines", F.sum("lines").over(subcategory_window))
    )

    def age_percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_age") * 100 >= col("all_lines") * percent, col("age"))
        )

    return histogram.groupBy(group_key).agg(
        F.sum("lines").alias("line_count"),
        total(when(col("age") < 0, col("lines"))).alias("backordered_lines"),
        safe_divide(F.sum(col("age") * col("lines")), F.sum("lines")).alias(
            "mean_days"
        ),
        age_percentile(50).alias("median_days"),
        age_percentile(90).alias("p90_days"),
    )
