"""Build the star schema from Parquet feeds, for jobs that need gold but not all of silver."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from spokehouse.gold import build, star, views
from spokehouse.session import run_concurrently
from spokehouse.silver.build import silver_from_feeds
from spokehouse.silver.refine import refine
from spokehouse.sources import tables
from spokehouse.sources.datasets import Dataset
from spokehouse.sources.feeds import FeedReader
from spokehouse.sources.lake import Lake

_DIMENSION_BUILDERS = {
    "products_dim": star.products_dim,
    "customers_dim": star.customers_dim,
    "territories_dim": star.territories_dim,
    "calendar_dim": star.calendar_dim,
}


def build_star_table(feeds: FeedReader, table: str) -> DataFrame:
    """Build the fact table or a dimension directly from the feeds."""
    if table == "sales_fact":
        return star.sales_fact(feeds.sales, feeds.returns)
    return _DIMENSION_BUILDERS[table](
        *(refine(feeds.of(dataset), dataset) for dataset in views.SOURCES[table])
    )


def ensure_gold(
    feeds: FeedReader,
    lake: Lake,
    gold_tables: Iterable[str] = tuple(views.SOURCES),
    silver_datasets: Sequence[Dataset] = (),
) -> None:
    """Write any missing ``gold_tables`` and ``silver_datasets``, skipping those that exist."""

    def write_if_missing(table: str) -> None:
        if tables.needs_writing(
            feeds.spark, build.table_path(lake.gold, table), "ignore"
        ):
            build.write_gold(build_star_table(feeds, table), lake.gold, table, "ignore")

    steps = [partial(write_if_missing, table) for table in gold_tables]
    steps.append(partial(silver_from_feeds, feeds, lake.silver, silver_datasets))
    run_concurrently(feeds.spark, lambda step: step(), steps)
