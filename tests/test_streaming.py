"""Tests for streaming jobs across micro-batches, restarts and batch replay after a crash."""

from datetime import date
from decimal import Decimal

import pytest

from spokehouse.gold.upserts import ProductDimension
from spokehouse.sources.datasets import CATEGORIES, PRODUCTS, SUBCATEGORIES, TERRITORIES
from spokehouse.streaming import customer_activity, live_kpis, products, silver_sales
from spokehouse.streaming.arrivals import TriggerConfig
from tests.support import row_multiset, feed, write_feed_file

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def table(tmp_path):
    return tmp_path / "table"


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a file to a feed's input directory and returns the directory."""

    def add_feed_file(feed_name, *records):
        input_dir = tmp_path / feed_name
        write_feed_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", feed_name, records
        )
        return str(input_dir)

    return add_feed_file


def simulate_crash_before_last_commit(table_path):
    """Delete the latest checkpoint commit so the already written batch is replayed on restart."""
    last_commit = max(
        (table_path / "_checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def line(day, order="SO1", customer=1, quantity=1):
    return {
        "order_date": day,
        "order_number": order,
        "customer_key": customer,
        "order_quantity": quantity,
        "product_key": 1,
        "territory_key": 1,
    }


def test_order_lines_are_written_to_silver_exactly_once(spark, table, deliver):
    input_dir = deliver("order_lines", line("1/1/2024"), line("1/1/2024"))
    deliver("order_lines", line("never"))
    silver_sales.start_sales_to_silver(
        spark, input_dir, str(table), ONE_FILE_PER_BATCH
    ).awaitTermination()

    simulate_crash_before_last_commit(table)
    deliver("order_lines", line("1/1/1999"))
    query = silver_sales.start_sales_to_silver(
        spark, input_dir, str(table), TriggerConfig(interval="1 second")
    )
    query.processAllAvailable()
    query.stop()

    assert row_multiset(
        spark.read.parquet(str(table)).select("order_date")
    ) == row_multiset(
        [(date(2024, 1, 1),), (date(2024, 1, 1),), (None,), (date(1999, 1, 1),)]
    )


def test_late_rows_update_kpis_by_event_date_and_replays_are_idempotent(
    spark, table, deliver
):
    prices_df = feed(spark, PRODUCTS, {"product_key": 1, "product_price": Decimal(10)})
    territories_df = feed(spark, TERRITORIES, (1, "North", "Aland", "East"))
    sales_dir = deliver(
        "order_lines", line("1/1/2020", quantity=2), line("never", quantity=None)
    )
    returns_dir = deliver("product_returns")

    def run_stream():
        start_query = live_kpis.start_live_kpis
        start_query(
            spark, sales_dir, returns_dir, prices_df, territories_df, str(table)
        ).awaitTermination()

    run_stream()
    deliver("order_lines", line("6/1/2024"))
    run_stream()
    simulate_crash_before_last_commit(table)
    deliver("order_lines", line("01/01/2020", quantity=3))
    deliver("product_returns", ("1/1/2020", 1, 1, 1, date.max))
    run_stream()

    assert row_multiset(live_kpis.read_live_kpis(spark, str(table))) == row_multiset(
        [
            (date(2020, 1, 1), "Aland", 2, 1, 5, 1, 50, 40),
            (date(2024, 6, 1), "Aland", 1, 0, 1, 0, 10, 10),
            (None, "Aland", 1, 0, 0, 0, 0, 0),
        ]
    )


def test_order_spanning_multiple_batches_is_counted_once(spark, table, deliver):
    input_dir = deliver(
        "order_lines", line("1/2/2024"), line("1/1/2023", None, customer=2)
    )

    def run_stream():
        customer_activity.start_customer_activity(
            spark, input_dir, str(table)
        ).awaitTermination()

    run_stream()
    simulate_crash_before_last_commit(table)
    deliver(
        "order_lines", line("1/2/2024"), line("5/5/2020", "SO2"), line("never", "SO3")
    )
    deliver(
        "order_lines", line("1/2/2023", customer=3), line("1/1/2030", customer=None)
    )
    run_stream()

    assert row_multiset(
        customer_activity.read_customer_activity(spark, str(table))
    ) == row_multiset(
        [
            (1, date(2020, 5, 5), date(2024, 1, 2), 3, 2, False),
            (2, date(2023, 1, 1), date(2023, 1, 1), 1, 0, True),
            (3, date(2023, 1, 2), date(2023, 1, 2), 1, 1, False),
        ]
    )


def test_stale_update_does_not_restore_removed_product(spark, table, deliver):
    def make_product(product_key, subcategory_key, month=None):
        load_metadata = (
            {"update_id": month, "load_date": date(2024, month, 1)} if month else {}
        )
        return {
            "product_key": product_key,
            "product_subcategory_key": subcategory_key,
            **load_metadata,
        }

    subcategories_df = feed(spark, SUBCATEGORIES, (1, "Road", 1), (2, None, 1))
    categories_df = feed(spark, CATEGORIES, (1, None))
    dimension = ProductDimension(spark, str(table), subcategories_df, categories_df)
    dimension.create(
        feed(
            spark, PRODUCTS, make_product(1, 1), make_product(2, 1), make_product(3, 1)
        )
    )

    input_dir = deliver(
        "product_updates", make_product(1, 404, month=6), make_product(2, 2, month=6)
    )
    products.start_products_upsert(spark, input_dir, dimension).awaitTermination()
    simulate_crash_before_last_commit(table)
    deliver("product_updates", make_product(1, 1, month=3), make_product(4, 1, month=3))
    products.start_products_upsert(spark, input_dir, dimension).awaitTermination()

    assert row_multiset(
        dimension.read().select("product_key", "subcategory_name", "last_load_date")
    ) == row_multiset(
        [(2, None, date(2024, 6, 1)), (3, "Road", None), (4, "Road", date(2024, 3, 1))]
    )
