"""Checks for duplicate and late-arriving records in the feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.dates import month_start
from spokehouse.functions.numbers import safe_divide, total
from spokehouse.gold.star import PURCHASE, RETURN
from spokehouse.operators.date_columns import keep_dated
from spokehouse.operators.frames import union_by_name
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.versions import get_latest_versions
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import SALES
from spokehouse.sources.tables import materialize

_ORDER_LINE_KEY = ("order_number", "order_line_item")


def resent_order_lines(sales: DataFrame) -> DataFrame:
    """Report order lines delivered more than once and the extra units they add to the fact table.

    ``versions`` counts the distinct records among a line's ``copies``. The highest quantity in the
    latest load is treated as correct, and ``surplus_units`` is the total of all other copies.
    """
    versions = (
        _flag_possible_duplicates(sales)
        .filter("may_repeat")
        .groupBy(*SALES.columns)
        .agg(
            count("*").alias("copies"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )
    line_stats = versions.groupBy(*_ORDER_LINE_KEY).agg(
        count("*").alias("versions"),
        F.min("first_load").alias("first_load_date"),
        F.max(struct("last_load", "order_quantity")).alias("latest"),
        total(col("copies") * col("order_quantity")).alias("units"),
        F.sum("copies").alias("copies"),
    )
    return line_stats.filter(col("copies") > 1).select(
        *_ORDER_LINE_KEY,
        "copies",
        "versions",
        "first_load_date",
        col("latest.last_load").alias("last_load_date"),
        col("latest.order_quantity").alias("latest_quantity"),
        (col("units") - coalesce("latest.order_quantity", lit(0))).alias(
            "surplus_units"
        ),
    )


def deduplicate_order_lines(sales: DataFrame) -> DataFrame:
    """Return typed order lines, deduplicated with the same precedence as ``resent_order_lines``.

    Lines with a null order or line number cannot be identified as duplicates, so all are kept.
    """
    order_lines = refine(
        _flag_possible_duplicates(sales), SALES, "load_date", "may_repeat"
    )
    tie_breakers = [
        name
        for name in SALES.columns
        if name not in (*_ORDER_LINE_KEY, "order_quantity")
    ]
    precedence = ["load_date", "order_quantity", *tie_breakers]
    latest = get_latest_versions(
        order_lines.filter("may_repeat"), _ORDER_LINE_KEY, precedence
    )
    return latest.unionByName(order_lines.filter("NOT may_repeat")).drop("may_repeat")


def late_arrivals(
    sales: DataFrame, returns: DataFrame, grace_days: int = 7
) -> DataFrame:
    """Summarize arrival delays by transaction type and month.

    A row is late if it was loaded more than ``grace_days`` after its transaction date. The maximum
    delay shows how long a month's figures keep changing.
    """
    arrivals = union_by_name(
        [
            _summarize_arrivals(sales, PURCHASE, "order_date", "order_quantity"),
            _summarize_arrivals(returns, RETURN, "return_date", "return_quantity"),
        ]
    )
    delay_days = datediff("load_date", "day")
    is_late = delay_days > grace_days
    return arrivals.groupBy(
        "transaction_type", month_start("day").alias("month_start")
    ).agg(
        F.sum("rows").alias("row_count"),
        total(when(is_late, col("rows"))).alias("late_rows"),
        total(when(is_late, col("units"))).alias("late_units"),
        safe_divide(F.sum(delay_days * col("rows")), F.sum("rows")).alias(
            "mean_delay_days"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )


def _flag_possible_duplicates(sales: DataFrame) -> DataFrame:
    """Add ``may_repeat``, which is true for all duplicate lines and for rare hash collisions.

    Duplicates are rare. Detecting candidates by a hash of the order and line number first means
    that only those rows need to be grouped with all their columns.
    """
    has_line_key = isnotnull("order_number") & isnotnull("order_line_item")
    hashed = sales.withColumn(
        "line_hash", when(has_line_key, xxhash64(*_ORDER_LINE_KEY))
    )
    duplicate_hashes = hashed.groupBy("line_hash").count().filter(col("count") > 1)
    joined = lookup_join(
        hashed, materialize(duplicate_hashes, "repeated-lines"), ["line_hash"]
    )
    return joined.select(*sales.columns, isnotnull("count").alias("may_repeat"))


def _summarize_arrivals(
    feed: DataFrame, transaction_type: str, date_col: str, quantity_col: str
) -> DataFrame:
    load_totals = feed.groupBy(col(date_col).alias("day"), "load_date").agg(
        count("*").alias("rows"), F.sum(quantity_col).alias("units")
    )
    return keep_dated(load_totals, "day").withColumn(
        "transaction_type", lit(transaction_type)
    )
