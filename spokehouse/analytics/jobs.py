"""Analytics jobs that read from a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import baskets, customers, identity, products, territories
from spokehouse.gold.star import join_product_hierarchy, transactions
from spokehouse.sources.feeds import FeedReader


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers on recency, frequency and monetary value (RFM) for campaign targeting."""
    feeds = FeedReader(spark, data_dir)
    return customers.rfm_scores(customers.buyer_profiles(feeds.sales, feeds.products))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention over time for each monthly cohort of new buyers."""
    return customers.cohort_retention(FeedReader(spark, data_dir).sales)


def revenue_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down buyers and revenue by gender, income, education and other attributes."""
    feeds = FeedReader(spark, data_dir)
    return customers.revenue_by_demographics(
        feeds.sales, feeds.customers, feeds.products
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by email, or by name and birth date, to count unique customers."""
    return identity.identity_clusters(FeedReader(spark, data_dir).customers)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit sales and return rates for all products, including those with no sales."""
    feeds = FeedReader(spark, data_dir)
    return products.product_return_rates(
        transactions(feeds.sales, feeds.returns), feeds.products
    )


def realized_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly profit and margin per subcategory, net of costs and returns."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return products.realized_margin(transactions(feeds.sales, feeds.returns), hierarchy)


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per country and year, for assortment planning."""
    feeds = FeedReader(spark, data_dir)
    return products.top_products_by_country(
        feeds.sales, feeds.products, feeds.territories
    )


def returns_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale and identify unmatched returns."""
    feeds = FeedReader(spark, data_dir)
    return products.returns_last_sale(feeds.sales, feeds.returns)


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory age statistics and backorder counts per subcategory."""
    feeds = FeedReader(spark, data_dir)
    return products.stock_age(feeds.sales, feeds.products)


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales metrics for each territory, including its share of continent revenue."""
    feeds = FeedReader(spark, data_dir)
    fact = transactions(feeds.sales, feeds.returns)
    return territories.territory_scorecard(fact, feeds.products, feeds.territories)


def rolling_territory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day revenue for each territory and calendar day."""
    feeds = FeedReader(spark, data_dir)
    return territories.rolling_territory_revenue(
        feeds.sales, feeds.products, feeds.territories, feeds.calendar
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together, for cross-selling."""
    return baskets.basket_pairs(FeedReader(spark, data_dir).sales)


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent subcategory itemsets from orders to identify bundle candidates."""
    feeds = FeedReader(spark, data_dir)
    return baskets.frequent_subcategory_sets(feeds.sales, feeds.products)
