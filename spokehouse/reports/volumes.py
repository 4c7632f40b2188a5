"""Order volume and customer count reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from spokehouse.operators.date_columns import type_dates


def count_daily_order_lines(sales: DataFrame) -> DataFrame:
    """Count the lines with a non-null order number per order date, including null dates.

    Despite its name, ``total_order_quantity`` counts order lines, not units.
    """
    lines_by_raw_date = sales.groupBy("order_date").agg(
        count("order_number").alias("lines")
    )
    grouped_by_date = type_dates(lines_by_raw_date, "order_date").groupBy("order_date")
    return grouped_by_date.agg(F.sum("lines").alias("total_order_quantity"))


def yearly_quantity(sales: DataFrame) -> DataFrame:
    """Sum the units ordered per year. Lines without a valid date are grouped under a null year."""
    units_by_raw_date = sales.groupBy("order_date").agg(
        F.sum("order_quantity").alias("units")
    )
    grouped_by_year = type_dates(units_by_raw_date, "order_date").groupBy(
        year("order_date").alias("year")
    )
    return grouped_by_year.agg(F.sum("units").alias("total_quantity")).orderBy("year")


def customer_count(customers: DataFrame) -> DataFrame:
    """Count all customer accounts, including those with no orders."""
    return customers.agg(count("*").alias("total_customers"))
