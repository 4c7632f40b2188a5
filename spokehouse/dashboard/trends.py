"""Revenue trends. Transactions without a valid date are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    when,
    year,
)

from spokehouse.functions.dates import period_columns, period_number
from spokehouse.functions.numbers import safe_divide
from spokehouse.gold import measures
from spokehouse.operators.date_columns import keep_dated

_GROWTH_COLUMNS = ("revenue", "previous_revenue", "growth")


def quarterly_sales_by_country(
    fact: DataFrame, products: DataFrame, territories: DataFrame
) -> DataFrame:
    """Aggregate gross and net revenue by country and quarter.

    Returns are attributed to their own territory and date, not those of the original sale.
    """
    date_col = "transaction_date"
    territory_col = "sales_territory_key"
    daily_totals = keep_dated(
        measures.aggregate_fact_subtotals(fact, products, [date_col, territory_col]),
        date_col,
    )
    return (
        measures.with_country(daily_totals, territories, territory_col)
        .groupBy(
            "country", year(date_col).alias("year"), quarter(date_col).alias("quarter")
        )
        .agg(*measures.sum_measures(*measures.REVENUE_COLUMNS))
    )


def yoy_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth at year, quarter and month grain."""
    period_by_grain = create_map(
        *(lit("year"), lit(1)),
        *(lit("quarter"), quarter("order_date")),
        *(lit("month"), month("order_date")),
    )
    revenue = measures.aggregate_revenue_by_date(sales, products).select(
        explode(period_by_grain).alias("grain", "period_no"),
        year("order_date").alias("year"),
        "revenue",
    )
    growth = _compare_to_previous_period(revenue, "year", ["grain", "period_no"])
    return growth.select("grain", "year", "period_no", *_GROWTH_COLUMNS)


def qoq_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each quarter's revenue growth over the previous calendar quarter."""
    quarter_index = period_number("order_date", "quarter")
    revenue = measures.aggregate_revenue_by_date(sales, products).withColumn(
        "step", quarter_index
    )
    growth = _compare_to_previous_period(revenue, "step")
    return growth.select(*period_columns(col("step"), "quarter"), *_GROWTH_COLUMNS)


def ytd_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue and its year-to-date running total."""
    grouped_by_date = measures.aggregate_revenue_by_date(sales, products).groupBy(
        "order_date"
    )
    ytd_window = Window.partitionBy(year("order_date")).orderBy("order_date")
    return grouped_by_date.agg(F.sum("revenue").alias("revenue")).withColumn(
        "ytd_revenue", F.sum("revenue").over(ytd_window)
    )


def _compare_to_previous_period(
    revenue: DataFrame, period_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum revenue by ``period_col`` and compute growth over the immediately preceding period.

    Each row is exploded into its own period and the next. A period that follows a gap in sales
    therefore has a null ``previous_revenue``, whereas ``lag`` would return an older period's value.
    """
    is_current_period = col("steps_ahead") == 0
    revenue_change = col("revenue") - col("previous_revenue")
    return (
        revenue.withColumn("steps_ahead", explode(lit([0, 1])))
        .groupBy(*group_keys, (col(period_col) + col("steps_ahead")).alias(period_col))
        .agg(
            F.sum(when(~is_current_period, col("revenue"))).alias("previous_revenue"),
            F.sum(when(is_current_period, col("revenue"))).alias("revenue"),
        )
        .filter(isnotnull("revenue"))
        .withColumn("growth", safe_divide(revenue_change, "previous_revenue"))
    )
