"""Standard reports over a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.gold.star import join_product_hierarchy
from spokehouse.reports import adhoc, rankings, volumes
from spokehouse.sources.feeds import FeedReader


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return rankings.category_revenue(feeds.sales, hierarchy, feeds.categories)


def subcategory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all subcategories with at least one sale by revenue."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return rankings.rank_subcategories_by_revenue(feeds.sales, hierarchy)


def base_product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten base products by unit profit, summed across their variants."""
    return rankings.base_product_profit(FeedReader(spark, data_dir).products)


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by order line count."""
    feeds = FeedReader(spark, data_dir)
    return rankings.top_selling_products(feeds.sales, feeds.products)


def top_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten base products by number of returns."""
    feeds = FeedReader(spark, data_dir)
    return rankings.top_returned_products(feeds.returns, feeds.products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by transaction count, with their revenue."""
    feeds = FeedReader(spark, data_dir)
    return rankings.top_customers(feeds.sales, feeds.customers, feeds.products)


def daily_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per day."""
    return volumes.count_daily_order_lines(FeedReader(spark, data_dir).sales)


def yearly_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per year."""
    return volumes.yearly_quantity(FeedReader(spark, data_dir).sales)


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer accounts."""
    return volumes.customer_count(FeedReader(spark, data_dir).customers)


def adhoc_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feeds as temp views for ad-hoc SQL and run all top-ten reports against them."""
    feeds = FeedReader(spark, data_dir)
    for dataset in adhoc.VIEW_DATASETS:
        adhoc.register_view(feeds.of(dataset), dataset)
    return adhoc.run_top_k_reports(spark)
