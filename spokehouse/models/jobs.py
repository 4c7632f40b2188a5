"""Model jobs over a directory of Parquet feeds. The default cutoffs leave a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics.customers import buyer_profiles
from spokehouse.models import churn, demand, recommendations, segments
from spokehouse.sources.feeds import FeedReader


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments instead of using fixed score bands."""
    feeds = FeedReader(spark, data_dir)
    return segments.segment_customers(buyer_profiles(feeds.sales, feeds.products))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return each customer's predicted and actual churn for the six months from the cutoff."""
    return churn.predict_churn(FeedReader(spark, data_dir).sales, cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast units per subcategory for 13 weeks from the cutoff, with actuals, to plan stock."""
    feeds = FeedReader(spark, data_dir)
    return demand.demand_forecast(feeds.sales, feeds.products, cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend ten products to each customer, based on purchases before the cutoff."""
    feeds = FeedReader(spark, data_dir)
    return recommendations.product_recommendations(feeds.sales, feeds.products, cutoff)
