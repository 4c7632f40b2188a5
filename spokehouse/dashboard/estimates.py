"""Approximate measures computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    when,
    year,
)

from spokehouse.functions.numbers import sum_amount
from spokehouse.gold.measures import (
    filter_valid_customer_lines,
    select_list_prices,
    with_country,
)
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.frames import filter_not_null
from spokehouse.operators.joins import lookup_join

# 2**14 registers take at most 16 KB and give a standard error of 0.8 percent.
_SKETCH_LOG_SIZE = 14
# Limits the rank error of an approximate percentile to 1/10,000 of the row count.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_GRAINS = ["quarter", "year", "country", "total"]


def buyer_sketches(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute the order line count and a HyperLogLog sketch of buyers per country and quarter."""
    return (
        with_country(filter_valid_customer_lines(sales), territories, "territory_key")
        .groupBy(
            "country",
            year("order_date").alias("year"),
            quarter("order_date").alias("quarter"),
        )
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_key", _SKETCH_LOG_SIZE).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers at quarter, year, country and total grain using only sketches.

    Sketches are merged by union, so a buyer in multiple quarters or countries is counted once.
    """
    return (
        sketches.rollup("country", "year", "quarter")
        .agg(
            lit(_GRAINS)[bit_count(grouping_id())].alias("grain"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("grain", "country", "year", "quarter", "line_count", "approx_customers")
    )


def estimate_order_value_percentiles(
    sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the order count and approximate p50, p90 and p99 order value per quarter.

    Each order is assigned to the quarter of its earliest line. The sketch stores doubles, so each
    estimate is matched back to an order to recover its exact decimal value.
    """
    order_lines = keep_dated(
        filter_not_null(sales, "order_number"), "order_date", bulk=True
    )
    priced_lines = lookup_join(
        order_lines, select_list_prices(products), ["product_key"], keys_from=sales
    )
    min_order_date = F.min("order_date")
    orders = priced_lines.groupBy("order_number").agg(
        year(min_order_date).alias("year"),
        quarter(min_order_date).alias("quarter"),
        sum_amount("order_quantity").alias("value"),
    )
    value_as_double = col("value").cast("double")
    quarterly_percentiles = orders.groupBy("year", "quarter").agg(
        percentile_approx(
            value_as_double, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("picks")
    )
    percentile_aggs = (
        F.min(when(value_as_double == col("picks")[index], col("value"))).alias(name)
        for index, name in enumerate(_PERCENTILES)
    )
    # Safe to broadcast: there is only one row per quarter.
    return (
        orders.join(broadcast(quarterly_percentiles), ["year", "quarter"], "left")
        .groupBy("year", "quarter")
        .agg(count("*").alias("orders"), *percentile_aggs)
    )
