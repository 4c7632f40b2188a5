"""Customer analytics: RFM scoring, cohort retention and revenue by demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
)

from spokehouse.functions.dates import month_start, period_number
from spokehouse.functions.numbers import (
    MONEY_TYPE,
    money_total,
    safe_divide,
    sum_amount,
)
from spokehouse.functions.text import income_band
from spokehouse.gold.measures import filter_valid_customer_lines, select_list_prices
from spokehouse.operators.frames import filter_not_null
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.sources.tables import materialize

_ATTRIBUTES = (
    "gender",
    "marital_status",
    "education_level",
    "occupation",
    "home_owner",
)
_QUINTILE_PERCENTILES = (20, 40, 60, 80)


def buyer_profiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (as of the latest sale), distinct ``orders`` and ``revenue`` per buyer."""
    buyers = (
        lookup_join(
            filter_valid_customer_lines(sales),
            select_list_prices(products),
            ["product_key"],
            keys_from=sales,
        )
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_number").alias("orders"),
            sum_amount("order_quantity").alias("revenue"),
        )
    )
    buyers = materialize(buyers, "buyers")
    as_of_date = buyers.agg(F.max("last_order_date")).scalar()
    recency = datediff(as_of_date, "last_order_date").alias("recency_days")
    return buyers.select("customer_key", recency, "orders", "revenue")


def rfm_scores(profiles: DataFrame) -> DataFrame:
    """Assign each buyer quintile scores from 1 to 5 for recency, frequency and monetary value.

    A score is 1 plus the number of full quintiles of buyers with a strictly worse value, so ties
    get the same score. Using four exact cut points per metric avoids ranking the buyers.
    """
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("revenue"),
    }
    metrics_df = profiles.select(
        *(metric.cast(MONEY_TYPE).alias(name) for name, metric in metrics.items())
    )
    unpivoted_df = metrics_df.unpivot([], list(metrics), "score", "merit")
    quintiles = exact_percentiles(
        unpivoted_df, ["score"], "merit", _QUINTILE_PERCENTILES
    )
    # Safe to collect: there is only one row per score.
    cut_points = {name: cuts for name, *cuts in quintiles.collect()}

    def compute_score(name: str) -> Column:
        above_cut_flags = (
            (metrics[name] > cut).cast("int") for cut in cut_points.get(name, [])
        )
        return sum(above_cut_flags, lit(1))

    return profiles.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first purchase."""
    months_since = period_number("month", "month") - period_number(
        "cohort_month", "month"
    )
    cohort_activity = (
        filter_valid_customer_lines(sales)
        .groupBy("customer_key")
        # The set size is bounded by the number of months, regardless of order volume.
        .agg(collect_set(month_start("order_date")).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def revenue_by_demographics(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate accounts, buyers and revenue by each of six customer attributes in a single pass."""
    customer_spend = (
        lookup_join(
            filter_not_null(sales, "customer_key"),
            select_list_prices(products),
            ["product_key"],
        )
        .groupBy("customer_key")
        .agg(sum_amount("order_quantity").alias("spent"))
    )
    return (
        customers.join(customer_spend, "customer_key", "left")
        .withColumn("income_band", income_band("annual_income").cast("string"))
        .unpivot("spent", [*_ATTRIBUTES, "income_band"], "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(
            count("*").alias("customers"),
            count("spent").alias("buyers"),
            money_total("spent").alias("revenue"),
        )
    )
