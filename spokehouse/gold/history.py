"""SCD Type 2 history for products and customers, built from the dated master data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import total, sum_amount
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.joins import as_of_join
from spokehouse.operators.versions import build_scd2_history, get_daily_versions

_DEMOGRAPHIC_COLUMNS = (
    "marital_status",
    "annual_income",
    "total_children",
    "education_level",
    "occupation",
    "home_owner",
)


def build_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's cost and price, with no gaps or overlaps."""
    return build_scd2_history(
        products, updates, "product_key", ["product_cost", "product_price"]
    )


def build_demographic_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of customer demographics, which the dimension overwrites."""
    return build_scd2_history(customers, updates, "customer_key", _DEMOGRAPHIC_COLUMNS)


def revenue_at_historic_prices(
    sales: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute monthly revenue at the price effective on each order date and at the initial price.

    ``repriced_lines`` counts the order lines for which the two prices differ. Lines are
    pre-aggregated by product and day before the price lookup.
    """
    daily_df = sales.groupBy("product_key", col("order_date").alias("day")).agg(
        count("*").alias("lines"), F.sum("order_quantity").alias("units")
    )
    prices_df = get_daily_versions(updates, "product_key", ["product_price"])
    price_changes_df = prices_df.withColumnRenamed("load_date", "day")
    effective_price = when(isnull("repricing"), col("product_price")).otherwise(
        col("repricing.product_price")
    )
    priced_df = (
        as_of_join(
            keep_dated(daily_df, "day", bulk=True),
            price_changes_df,
            ["product_key"],
            "day",
            "repricing",
        )
        .join(products.select("product_key", "product_price"), "product_key", "left")
        .withColumn("historic_price", effective_price)
    )
    is_repriced = ~col("historic_price").eqNullSafe(col("product_price"))
    return priced_df.groupBy(month_start("day").alias("month_start")).agg(
        total("lines").alias("line_count"),
        total(when(is_repriced, col("lines"))).alias("repriced_lines"),
        sum_amount("units").alias("list_revenue"),
        sum_amount("units", "historic_price").alias("historic_revenue"),
    )
