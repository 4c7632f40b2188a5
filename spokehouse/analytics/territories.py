"""Sales territory analytics: scorecards and rolling revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_set, explode, lit, unix_date

from spokehouse.functions.numbers import money_total, safe_divide
from spokehouse.gold import measures
from spokehouse.gold.measures import (
    DISTINCT_COUNT_COLUMNS,
    REVENUE_COLUMNS,
    UNIT_COLUMNS,
)
from spokehouse.operators.date_columns import type_dates
from spokehouse.operators.frames import union_by_name

_TERRITORY_KEY = "sales_territory_key"


def territory_scorecard(
    fact: DataFrame, products: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute orders, buyers, revenue, return rate and share of continent revenue per territory."""
    partial_aggregates = [
        measures.aggregate_fact_subtotals(fact, products, [_TERRITORY_KEY]),
        measures.count_orders_and_buyers(fact, [_TERRITORY_KEY]),
    ]
    territory_metrics = (
        territories.join(union_by_name(partial_aggregates), _TERRITORY_KEY, "left")
        .groupBy(*territories.columns)
        .agg(
            *measures.sum_measures(
                *DISTINCT_COUNT_COLUMNS, *REVENUE_COLUMNS, *UNIT_COLUMNS
            )
        )
    )
    continent_revenue = F.sum("gross_revenue").over(Window.partitionBy("continent"))
    return territory_metrics.select(
        *territories.columns,
        *DISTINCT_COUNT_COLUMNS,
        *REVENUE_COLUMNS,
        safe_divide("units_returned", "units_bought").alias("return_rate"),
        safe_divide("gross_revenue", continent_revenue).alias("continent_share"),
    )


def rolling_territory_revenue(
    sales: DataFrame,
    products: DataFrame,
    territories: DataFrame,
    calendar: DataFrame,
    window_days: int = 28,
) -> DataFrame:
    """Compute daily revenue per territory and its rolling sum over ``window_days`` days.

    The window ends on and includes the current day. Days without sales are zero-filled so charts
    have no gaps. Sales on dates missing from the calendar produce no output row but still count
    towards later rolling sums.
    """
    # The array size is bounded by the number of distinct dates, regardless of data volume.
    calendar_dates = (
        type_dates(calendar, "calendar_date").agg(collect_set("calendar_date")).scalar()
    )
    date_spine = territories.select(
        _TERRITORY_KEY,
        explode(calendar_dates).alias("calendar_date"),
        lit(True).alias("is_shown"),
    )
    daily_revenue = measures.aggregate_revenue_by_date(
        sales, products, ["territory_key"]
    ).withColumnsRenamed(
        {"territory_key": _TERRITORY_KEY, "order_date": "calendar_date"}
    )
    territory_window = Window.partitionBy(_TERRITORY_KEY).orderBy(
        unix_date("calendar_date")
    )
    rolling_window = territory_window.rangeBetween(1 - window_days, 0)
    return (
        union_by_name([date_spine, daily_revenue])
        .groupBy(_TERRITORY_KEY, "calendar_date")
        .agg(
            money_total("revenue").alias("revenue"),
            bool_or("is_shown").alias("is_shown"),
        )
        .withColumn(f"revenue_{window_days}d", F.sum("revenue").over(rolling_window))
        .filter("is_shown")
        .drop("is_shown")
    )
