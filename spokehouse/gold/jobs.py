"""Jobs that build gold tables directly from a directory of Parquet feeds.

Jobs that write take an output ``root``, which defaults to a new shared working directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.gold import build, history, inferred, marts, self_service, star, yearly
from spokehouse.gold.from_feeds import ensure_gold, build_star_table
from spokehouse.gold.incremental import IncrementalFact
from spokehouse.gold.upserts import CustomerDimension
from spokehouse.gold.views import DEFAULT_NAMESPACE
from spokehouse.operators.batches import build_batch_filters
from spokehouse.silver.build import silver_from_feeds
from spokehouse.sources import storage, tables
from spokehouse.sources.datasets import CALENDAR, CATEGORIES, PRODUCTS, SUBCATEGORIES
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.lake import Lake
from spokehouse.sources.tables import WriteMode

FACT_BATCH_STARTS = (date(2024, 7, 1), date(2024, 10, 1))
CUSTOMER_BATCH_STARTS = (date(2024, 1, 1),)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    mode: WriteMode = "ignore",
) -> DataFrame:
    """Build and validate the five star schema tables, and register them for BI tools.

    Existing views and external tables with the same names in ``namespace`` are repointed to the new
    files. With a previously built root, changed feeds are reported; use ``overwrite`` to load them.
    """
    lake = Lake.under(spark, root)
    silver_from_feeds(FeedReader(spark, data_dir), lake.silver, mode=mode)
    return build.build_gold(spark, lake.silver, lake.gold, namespace, mode)


def gold_sales_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fact table, with a deterministic ID for every sale and return."""
    return _materialize_gold_table(spark, data_dir, root, "sales_fact")


def gold_products_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the product dimension with its hierarchy denormalized, saving BI tools two joins."""
    return _materialize_gold_table(spark, data_dir, root, "products_dim")


def gold_customers_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension with all attributes used to slice measures."""
    return _materialize_gold_table(spark, data_dir, root, "customers_dim")


def gold_territories_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the territory dimension for rollups by region, country and continent."""
    return _materialize_gold_table(spark, data_dir, root, "territories_dim")


def gold_calendar_dim(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the calendar dimension with weekday and month names for chart axes."""
    return _materialize_gold_table(spark, data_dir, root, "calendar_dim")


def gold_fact_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by year, so current reports can prune older partitions."""
    fact = build_star_table(FeedReader(spark, data_dir), "sales_fact")
    path = _get_gold_path(spark, root, build.table_name("sales_fact"))
    return yearly.summarize_by_year(yearly.write_partitioned_by_year(fact, path))


def gold_inferred_members(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Add inferred members for unmatched fact keys, so dimension joins do not drop sales."""
    feeds = FeedReader(spark, data_dir)
    lake = Lake.under(spark, root)
    ensure_gold(feeds, lake)
    dimension_updates = inferred.build_dimension_updates(
        feeds.product_updates,
        feeds.customer_updates,
        feeds.subcategories,
        feeds.categories,
    )
    return inferred.infer_members(spark, lake.gold, dimension_updates, namespace)


def gold_self_service_sql(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Register the fact table and the fiscal period and margin views, then run the margin report."""
    lake = Lake.under(spark, root)
    view_sources = [CALENDAR, PRODUCTS, SUBCATEGORIES, CATEGORIES]
    ensure_gold(FeedReader(spark, data_dir), lake, ["sales_fact"], view_sources)
    schema = build.read_gold(spark, lake.gold, "sales_fact").schema
    build.register_table(spark, lake.gold, "sales_fact", schema, namespace)
    self_service.publish_analyst_views(spark, lake.silver, namespace)
    # Materialize eagerly, since a later job may repoint the same catalog names to other files.
    return tables.materialize(
        self_service.margin_report(spark, namespace), "margin-report"
    )


def gold_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_starts: Sequence[date] = FACT_BATCH_STARTS,
) -> DataFrame:
    """Append newly loaded rows to the fact table in batches, for consumers that need stable IDs."""
    feeds = FeedReader(spark, data_dir)
    fact = IncrementalFact(spark, _get_gold_path(spark, root, "sales_fact_incremental"))
    for batch_filter in build_batch_filters(batch_starts).values():
        fact.append(
            feeds.sales.filter(batch_filter), feeds.returns.filter(batch_filter)
        )
    return fact.read()


def customers_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batch_starts: Sequence[date] = CUSTOMER_BATCH_STARTS,
) -> DataFrame:
    """Upsert customer updates into the stored customer dimension in batches."""
    feeds = FeedReader(spark, data_dir)
    dimension = CustomerDimension(
        spark, _get_gold_path(spark, root, "customers_current")
    )
    dimension.create(feeds.customers)
    for batch_filter in build_batch_filters(batch_starts).values():
        dimension.merge(feeds.customer_updates.filter(batch_filter))
    return dimension.read()


def product_price_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 cost and price history, which the latest product file does not keep."""
    feeds = FeedReader(spark, data_dir)
    history_df = history.build_price_history(feeds.products, feeds.product_updates)
    return tables.write_and_reload(
        history_df, _get_gold_path(spark, root, "product_price_history")
    )


def customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer demographics for point-in-time analysis."""
    feeds = FeedReader(spark, data_dir)
    history_df = history.build_demographic_history(
        feeds.customers, feeds.customer_updates
    )
    return tables.write_and_reload(
        history_df, _get_gold_path(spark, root, "customer_history")
    )


def revenue_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue at the initial list price with revenue at the order-date price."""
    feeds = FeedReader(spark, data_dir)
    return history.revenue_at_historic_prices(
        feeds.sales, feeds.products, feeds.product_updates
    )


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with names and prices for analysts."""
    feeds = FeedReader(spark, data_dir)
    return marts.enriched_sales(feeds.sales, feeds.customers, feeds.products)


def net_sales_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to returns on the product key only, for comparison with the fact table."""
    feeds = FeedReader(spark, data_dir)
    return marts.net_sales_by_product_join(feeds.sales, feeds.returns)


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map dates to fiscal periods such as Q1-2023 for financial reporting."""
    return marts.fiscal_calendar(FeedReader(spark, data_dir).calendar)


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's markup, which shows the products priced below cost."""
    feeds = FeedReader(spark, data_dir)
    hierarchy = star.join_product_hierarchy(
        feeds.products, feeds.subcategories, feeds.categories
    )
    return marts.product_margins(hierarchy)


def _get_gold_path(spark: SparkSession, root: str | None, folder: str) -> str:
    return storage.join(Lake.under(spark, root).gold, folder)


def _materialize_gold_table(
    spark: SparkSession, data_dir: str, root: str | None, table: str
) -> DataFrame:
    gold_root = Lake.under(spark, root).gold
    build.write_gold(
        build_star_table(FeedReader(spark, data_dir), table), gold_root, table
    )
    return build.read_gold(spark, gold_root, table)
