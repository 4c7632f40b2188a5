"""Data quality checks over a directory of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.quality import deliveries, integrity, profiles
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import SALES
from spokehouse.sources.feeds import FeedReader


def sales_feed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each yearly sales feed to detect incomplete feeds."""
    return profiles.summarize_sales_feeds(FeedReader(spark, data_dir).sales)


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column to reveal missing values and outliers."""
    return profiles.profile(refine(FeedReader(spark, data_dir).sales, SALES))


def sales_for_product(
    spark: SparkSession, data_dir: str, product_key: int = 397
) -> DataFrame:
    """Return the raw order lines of one product for manual spot checks."""
    return profiles.sales_for_product(FeedReader(spark, data_dir).sales, product_key)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each star schema join would drop due to a null or orphan foreign key."""
    return integrity.audit_referential_integrity(FeedReader(spark, data_dir).of)


def resent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order lines and the units that are double-counted as a result."""
    return deliveries.resent_order_lines(FeedReader(spark, data_dir).sales)


def sales_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines so that resent records do not inflate totals."""
    return deliveries.deduplicate_order_lines(FeedReader(spark, data_dir).sales)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays by month to help decide when a month can be closed."""
    feeds = FeedReader(spark, data_dir)
    return deliveries.late_arrivals(feeds.sales, feeds.returns)
