"""Raw Parquet feeds, each stored as a ``<feed>.parquet`` file or directory under a common root.

Feeds are not cleaned. Dates are still ``M/d/yyyy`` strings, rows may be duplicated and foreign keys
may be orphaned. Only the master data files are unique on their first column.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import datasets, storage, tables
from spokehouse.sources.datasets import Dataset


def _build_source_ddl(dataset: Dataset) -> str:
    return ", ".join(f"{field.name} {field.delivered_type}" for field in dataset.fields)


FEED_SCHEMAS = {
    "order_lines": f"{_build_source_ddl(datasets.SALES)}, feed_folder string, load_date date",
    "product_returns": f"{_build_source_ddl(datasets.RETURNS)}, load_date date",
    "products": _build_source_ddl(datasets.PRODUCTS),
    "product_subcategories": _build_source_ddl(datasets.SUBCATEGORIES),
    "product_categories": _build_source_ddl(datasets.CATEGORIES),
    "customer_accounts": _build_source_ddl(datasets.CUSTOMERS),
    "territories": _build_source_ddl(datasets.TERRITORIES),
    "calendar_days": _build_source_ddl(datasets.CALENDAR),
    "product_updates": f"update_id bigint, {_build_source_ddl(datasets.PRODUCTS)}, load_date date",
    "customer_updates": f"update_id bigint, {_build_source_ddl(datasets.CUSTOMERS)}, load_date date",
    "feed_manifest": "entry_no bigint, p_rel_url string, p_sink_folder string, p_file_name string",
    "source_files": "rel_url string, body string",
}


@dataclass(frozen=True)
class FeedReader:
    """Reads the feeds under ``root`` with explicit schemas to avoid schema inference.

    ``root`` may also be a silver root, in which case its tables replace the feeds of the eight
    datasets. Silver tables lack the load metadata columns, which only delivery-level jobs need.
    """

    spark: SparkSession
    root: str

    def of(self, dataset: Dataset) -> DataFrame:
        """Read the feed for one of the eight datasets."""
        if self._is_silver:
            return self.spark.read.parquet(storage.join(self.root, dataset.name))
        return self._read(dataset.feed)

    @property
    def sales(self) -> DataFrame:
        """Order lines, with their yearly source feed and load date."""
        return self.of(datasets.SALES)

    @property
    def returns(self) -> DataFrame:
        """Product returns, with their load date. They have no order or customer key."""
        return self.of(datasets.RETURNS)

    @property
    def products(self) -> DataFrame:
        """The initial load of products."""
        return self.of(datasets.PRODUCTS)

    @property
    def subcategories(self) -> DataFrame:
        """The middle level of the product hierarchy."""
        return self.of(datasets.SUBCATEGORIES)

    @property
    def categories(self) -> DataFrame:
        """The top level of the product hierarchy."""
        return self.of(datasets.CATEGORIES)

    @property
    def customers(self) -> DataFrame:
        """The initial load of customers."""
        return self.of(datasets.CUSTOMERS)

    @property
    def territories(self) -> DataFrame:
        """Sales territories with their country and continent."""
        return self.of(datasets.TERRITORIES)

    @property
    def calendar(self) -> DataFrame:
        """The days of the reporting calendar."""
        return self.of(datasets.CALENDAR)

    @property
    def product_updates(self) -> DataFrame:
        """Full-row product updates from subsequent dated loads."""
        return self._read("product_updates")

    @property
    def customer_updates(self) -> DataFrame:
        """Full-row customer updates from subsequent dated loads."""
        return self._read("customer_updates")

    @property
    def manifest(self) -> DataFrame:
        """The manifest's copy entries, numbered by position."""
        return self._read("feed_manifest")

    @property
    def archive(self) -> DataFrame:
        """The source host's CSV files, one complete file per row."""
        return self._read("source_files")

    @cached_property
    def _is_silver(self) -> bool:
        return tables.is_table_complete(
            self.spark, storage.join(self.root, datasets.SALES.name)
        )

    def _read(self, feed: str) -> DataFrame:
        path = storage.join(self.root, f"{feed}.parquet")
        return self.spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)
