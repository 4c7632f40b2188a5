"""Data marts for analysts that complement the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from spokehouse.functions.numbers import MONEY_TYPE, total
from spokehouse.functions.text import full_name
from spokehouse.operators import sizing
from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.grouping import preaggregate_hot_keys
from spokehouse.operators.joins import lookup_join
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import SALES
from spokehouse.sources.tables import materialize

# Salt buckets are hash-partitioned across tasks, so each task needs several to balance the load.
_SALT_BUCKETS_PER_TASK = 20

# As in ``spokehouse.gold.star``, the same SQL defines both a DataFrame and a catalog view.
FISCAL_CALENDAR_SQL = """
    SELECT calendar_date, quarter(calendar_date) AS fiscal_quarter,
           concat_ws('', 'Q', quarter(calendar_date), '-', year(calendar_date)) AS fiscal_period
    FROM {calendar}
"""
PRODUCT_MARGINS_SQL = """
    SELECT product_key, product_name, category_name, subcategory_name,
           try_divide(double(product_price), double(product_cost)) + 0D AS margin_multiplier
    FROM {hierarchy}
"""


def enriched_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each order line with the customer name, product name, price and line revenue.

    Lines with a null or unmatched join key are kept, with nulls in the lookup columns.
    """
    names_df = customers.select("customer_key", full_name().alias("fullname"))
    prices_df = products.select("product_key", "product_name", "product_price")
    with_customer_df = lookup_join(refine(sales, SALES), names_df, ["customer_key"])
    return lookup_join(
        with_customer_df, prices_df, ["product_key"], keys_from=sales
    ).select(
        *SALES.columns,
        "fullname",
        "product_name",
        "product_price",
        (col("order_quantity") * col("product_price"))
        .cast(MONEY_TYPE)
        .alias("line_revenue"),
    )


def net_sales_by_product_join(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Net each sale against each return of the same product, counting duplicates in ``copies``.

    This is equivalent to joining the feeds on the product key only: a sale of 5 with returns of 1
    and 2 yields net quantities 4 and 3. The join fans out, so its sums are not the true net; use
    the fact table for that. Pairs are counted rather than materialized: a sale joins to one row
    per distinct return quantity of its product, regardless of the number of returns. The join
    cardinality is computed up front and determines the number of tasks.
    """
    return_counts_df = returns.groupBy(
        "product_key", coalesce("return_quantity", lit(0)).alias("returned")
    ).agg(count("*").alias("return_count"))
    num_tasks, bucket_counts_df = _plan_salt_buckets(sales, return_counts_df)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("product_hash", _product_hash())
        return lookup_join(hashed_df, bucket_counts_df, ["product_hash"]).fillna(
            {"lanes": 1}
        )

    sale_keys = ("order_date", "product_key", "customer_key")
    join_keys = ["product_key", "lane"]
    line_keys = [*sale_keys, "order_quantity"]
    _, lines_df = preaggregate_hot_keys(
        sales.select(*line_keys, lit(1).alias("count")), line_keys
    )
    lines_df = type_dates(with_bucket_count(lines_df), "order_date", bulk=True)
    lines_df = lines_df.withColumn(
        "lane", pmod(xxhash64("order_date", "customer_key"), "lanes")
    )
    # Co-locate and aggregate identical sales so their pairs can be counted without another shuffle.
    salted_sales_df = (
        lines_df.repartition(num_tasks, *join_keys)
        .groupBy(*line_keys, "lane")
        .agg(F.sum("count").alias("count"))
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    salted_returns_df = (
        with_bucket_count(return_counts_df)
        .withColumn("lane", all_salts)
        .repartition(num_tasks, *join_keys)
    )
    joined_df = salted_sales_df.join(
        salted_returns_df.hint("shuffle_hash"), join_keys, "left"
    )
    net_quantity = col("order_quantity").cast("bigint") - coalesce("returned", lit(0))
    pair_count = F.sum(col("count") * coalesce("return_count", lit(1)))
    grouped_pairs = joined_df.groupBy(
        *sale_keys, "lane", net_quantity.alias("net_quantity")
    )
    return grouped_pairs.agg(pair_count.alias("copies")).drop("lane")


def fiscal_calendar(calendar: DataFrame) -> DataFrame:
    """Map dates to a fiscal quarter and period, e.g. ``Q1-2023``. Fiscal years start in January."""
    typed_df = type_dates(calendar, "calendar_date")
    return calendar.sparkSession.sql(FISCAL_CALENDAR_SQL, calendar=typed_df)


def product_margins(hierarchy: DataFrame) -> DataFrame:
    """Compute each product's price-to-cost ratio, or null if the cost is zero or missing."""
    return hierarchy.sparkSession.sql(PRODUCT_MARGINS_SQL, hierarchy=hierarchy)


def _plan_salt_buckets(
    sales: DataFrame, return_counts_df: DataFrame
) -> tuple[int, DataFrame]:
    """Return the join's task count and the salt bucket count (``lanes``) of each skewed product."""
    joined_df = (
        sales.groupBy("product_key")
        .count()
        .join(return_counts_df, "product_key", "left")
    )
    sizes_df = joined_df.groupBy(_product_hash()).agg(F.sum("count").alias("size"))
    sizes_df = materialize(sizes_df, "product-sizes")
    num_tasks = sizing.estimate_tasks_for_rows(
        sales.sparkSession, sizes_df.agg(total("size")).first()[0]
    )
    num_buckets = ceil(
        col("size") * _SALT_BUCKETS_PER_TASK / sizing.ROWS_PER_TASK
    ).alias("lanes")
    return num_tasks, materialize(
        sizes_df.select("product_hash", num_buckets).filter("lanes > 1"), "lanes"
    )


def _product_hash() -> Column:
    # Unlike the key, the hash is never null, so sales with a null product key are salted too.
    return xxhash64(col("product_key").cast("string")).alias("product_hash")
