"""Dashboard jobs over a folder of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.dashboard import estimates, extract, kpis, serving, trends
from spokehouse.gold.from_feeds import ensure_gold
from spokehouse.gold.star import join_product_hierarchy, transactions
from spokehouse.sources import storage, tables
from spokehouse.sources.datasets import PRODUCTS
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.lake import Lake


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: revenue, orders, buyers and return rate."""
    feeds = FeedReader(spark, data_dir)
    return kpis.kpi_summary(transactions(feeds.sales, feeds.returns), feeds.products)


def customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual customer churn."""
    return kpis.customer_churn(FeedReader(spark, data_dir).sales)


def quarterly_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly customer churn."""
    return kpis.customer_churn(FeedReader(spark, data_dir).sales, "quarter")


def product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute drill-down totals for each level of the product hierarchy."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return kpis.product_drilldown(transactions(feeds.sales, feeds.returns), hierarchy)


def subcategory_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subcategory's transaction and revenue share as word cloud weights."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return kpis.subcategory_weights(feeds.sales, hierarchy)


def quarterly_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross and net revenue by country and quarter."""
    feeds = FeedReader(spark, data_dir)
    fact = transactions(feeds.sales, feeds.returns)
    return trends.quarterly_sales_by_country(fact, feeds.products, feeds.territories)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth to control for seasonality."""
    feeds = FeedReader(spark, data_dir)
    return trends.yoy_growth(feeds.sales, feeds.products)


def qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter revenue growth to show short-term trends."""
    feeds = FeedReader(spark, data_dir)
    return trends.qoq_growth(feeds.sales, feeds.products)


def ytd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and year-to-date revenue."""
    feeds = FeedReader(spark, data_dir)
    return trends.ytd_revenue(feeds.sales, feeds.products)


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers from HLL sketches, stored so new slices need no sales scan."""
    feeds = FeedReader(spark, data_dir)
    sketches = estimates.buyer_sketches(feeds.sales, feeds.territories)
    path = storage.join(Lake.under(spark, root).gold, "buyer_sketches")
    return estimates.active_customers(tables.write_and_reload(sketches, path))


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per quarter."""
    feeds = FeedReader(spark, data_dir)
    return estimates.estimate_order_value_percentiles(feeds.sales, feeds.products)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the dashboard extract from the gold tables, building them only if missing."""
    lake = _prepare_gold_lake(spark, data_dir, root)
    return extract.refresh_extract(spark, lake.silver, lake.gold)


def dashboard_from_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute all dashboard measures from the gold tables as one long-format table."""
    lake = _prepare_gold_lake(spark, data_dir, root)
    return serving.unpivot_reports(
        serving.build_gold_reports(spark, lake.silver, lake.gold)
    )


def _prepare_gold_lake(spark: SparkSession, data_dir: str, root: str | None) -> Lake:
    lake = Lake.under(spark, root)
    gold_tables = ["sales_fact", "products_dim", "territories_dim"]
    ensure_gold(FeedReader(spark, data_dir), lake, gold_tables, [PRODUCTS])
    return lake
