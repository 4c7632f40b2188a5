"""Tests for the gold star schema: views, materialized tables and refresh jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from spokehouse.dashboard.jobs import dashboard_from_gold, dashboard_refresh
from spokehouse.gold import build, history, jobs, marts, star, views, yearly
from spokehouse.gold.incremental import IncrementalFact
from spokehouse.gold.upserts import CustomerDimension
from spokehouse.quality.integrity import reconcile_tables
from spokehouse.session import session_settings
from spokehouse.silver.build import append_silver, silver_from_feeds
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import CALENDAR, CUSTOMERS, PRODUCTS, RETURNS, SALES
from spokehouse.sources.feeds import FeedReader
from tests.support import (
    row_multiset,
    feed,
    file_states,
    partition_sizes,
    get_physical_plan,
    count_rows_read,
    write_feeds,
    write_texts,
)


def sale(order_date, quantity=1, product=1, **extra_fields):
    return {
        "order_date": order_date,
        "product_key": product,
        "order_quantity": quantity,
        **extra_fields,
    }


@pytest.fixture
def silver(spark, awkward_feeds, tmp_path):
    silver_dir = str(tmp_path / "silver layer")
    silver_from_feeds(FeedReader(spark, awkward_feeds), silver_dir)
    return silver_dir


def test_returns_are_netted_once_in_fact_and_once_per_sale_in_product_join(spark):
    sales_df = feed(spark, SALES, sale("1/1/2023", 5))
    returns_df = feed(
        spark, RETURNS, *(("1/2/2023", 1, 1, quantity, date.max) for quantity in (1, 2))
    )

    fact_df = star.sales_fact(sales_df, returns_df).select(
        "sales_fact_id", "net_quantity"
    )
    joined_df = marts.net_sales_by_product_join(sales_df, returns_df).select(
        "net_quantity", "copies"
    )

    assert row_multiset(fact_df) == row_multiset([(1, 5), (2, -1), (3, -2)])
    assert row_multiset(joined_df) == row_multiset([(4, 1), (3, 1)])


def test_calendar_dim_handles_date_skipped_by_session_time_zone(spark):
    calendar_df = refine(
        feed(spark, CALENDAR, ("1/4/2015",), ("12/30/2011",), ("never",)), CALENDAR
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert row_multiset(star.calendar_dim(calendar_df)) == row_multiset(
            [
                (date(2015, 1, 4), 1, "Sunday", 1, "January", 2015),
                (date(2011, 12, 30), 6, "Friday", 12, "December", 2011),
                (None,) * 6,
            ]
        )


def test_views_reflect_silver_appends_without_republishing(spark, silver):
    views.publish_views(spark, silver, "following")
    views.publish_views(spark, silver, "following")
    counts_before = dict(views.count_view_rows(spark, "following").collect())

    append_silver(feed(spark, SALES, sale("1/1/2023")), SALES, silver)

    counts_after = dict(views.count_view_rows(spark, "following").collect())
    assert counts_after == {
        **counts_before,
        "vw_sales_fact": counts_before["vw_sales_fact"] + 1,
    }
    plan_without_ids = get_physical_plan(
        spark.sql("SELECT sum(net_quantity) FROM following.vw_sales_fact")
    )
    assert "Window" not in plan_without_ids and "Join" not in plan_without_ids


def test_gold_tables_are_external_and_match_views_including_ids(
    spark, silver, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    build.build_gold(spark, silver, gold_dir, "built")

    for base_name in views.VIEW_SQL:
        qualified_name = f"built.{build.table_name(base_name)}"
        assert spark.catalog.getTable(qualified_name).tableType == "EXTERNAL"
        view_df = views.read_view(spark, base_name, "built")
        assert row_multiset(
            spark.table(qualified_name).select(view_df.columns)
        ) == row_multiset(view_df)

    states_before_rerun = file_states(gold_dir)
    build.build_gold(spark, silver, gold_dir, "built")
    assert file_states(gold_dir) == states_before_rerun


def test_stale_tables_fail_validation_until_rebuilt(spark, silver, tmp_path):
    gold_dir = str(tmp_path / "gold")
    build.build_gold(spark, silver, gold_dir, "stale")
    append_silver(feed(spark, SALES, sale("1/1/2023")), SALES, silver)

    def count_mismatches():
        view_df = views.read_view(spark, "sales_fact", "stale").drop(star.FACT_ID)
        report = reconcile_tables(
            {"fact": (view_df, spark.table("stale.extsales_fact"))}
        ).first()
        return report.missing_rows, report.extra_rows

    with pytest.raises(build.GoldMismatchError, match="extsales_fact"):
        build.build_gold(spark, silver, gold_dir, "stale")
    assert count_mismatches() == (1, 0)

    build.build_gold(spark, silver, gold_dir, "stale", "overwrite")
    assert count_mismatches() == (0, 0)


@pytest.mark.parametrize("swapped", [(1, 2), (10, 11)])
def test_fact_with_swapped_ids_fails_validation(spark, tmp_path, monkeypatch, swapped):
    monkeypatch.setattr(build, "_IDS_PER_RANGE", 10)
    sales = [sale("1/1/2023", product=key) for key in [None, *range(20)]]
    data_dir = write_feeds(tmp_path / "feeds", {SALES.feed: sales})
    fact_df = jobs.gold_sales_fact(spark, data_dir, str(tmp_path))
    invalid_df = fact_df.replace(dict([swapped, swapped[::-1]]), subset=[star.FACT_ID])
    build.write_gold(invalid_df, str(tmp_path / "gold"), "sales_fact")

    with pytest.raises(build.GoldMismatchError, match="extsales_fact"):
        jobs.gold_build(spark, data_dir, str(tmp_path), "swapped")


@pytest.mark.parametrize("changed", [{1: 0}, {10: 11}, {11: 10}, {21: 31}, {21: None}])
def test_fact_with_duplicate_skipped_or_null_id_fails_validation(
    spark, tmp_path, monkeypatch, changed
):
    monkeypatch.setattr(build, "_IDS_PER_RANGE", 10)
    data_dir = write_feeds(tmp_path / "feeds", {SALES.feed: [sale("1/1/2023")] * 21})
    fact_df = jobs.gold_sales_fact(spark, data_dir, str(tmp_path))
    invalid_df = fact_df.replace(changed, subset=[star.FACT_ID])
    build.write_gold(invalid_df, str(tmp_path / "gold"), "sales_fact")

    with pytest.raises(build.GoldMismatchError, match="extsales_fact"):
        jobs.gold_build(spark, data_dir, str(tmp_path), "misnumbered")


def test_build_scans_written_fact_once_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(build, "_IDS_PER_RANGE", 10)
    sales = [sale("1/1/2023"), sale("never", None, None)] * 50
    silver_dir = str(tmp_path / "silver")
    gold_dir = str(tmp_path / "gold")
    silver_from_feeds(
        FeedReader(spark, write_feeds(tmp_path / "feeds", {SALES.feed: sales})),
        silver_dir,
    )
    table_stats = []

    rows_read = count_rows_read(
        spark,
        lambda: table_stats.extend(
            build.build_gold(spark, silver_dir, gold_dir, "once").collect()
        ),
    )

    # Silver is scanned three times: to count rows per day, write the fact table and validate it.
    assert rows_read == 3 * len(sales) + len(sales)
    assert table_stats == [
        ("extsales_fact", 100, 13, 50 * 6 + 50 * 10),
        ("extproducts_dim", 0, 5, 0),
        ("extcustomers_dim", 0, 14, 0),
        ("extterritories_dim", 0, 4, 0),
        ("extcalendar_dim", 0, 6, 0),
    ]


def test_existing_table_with_narrower_key_type_passes_validation(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "feeds", {"territories": [(1, "North", None, None)]}
    )
    territories_df = jobs.gold_territories_dim(spark, data_dir, str(tmp_path))
    int_key_df = territories_df.withColumn(
        "sales_territory_key", col("sales_territory_key").cast("int")
    )
    build.write_gold(int_key_df, str(tmp_path / "gold"), "territories_dim")

    table_stats_df = jobs.gold_build(spark, data_dir, str(tmp_path), "narrow")
    assert ("extterritories_dim", 1, 4, 2) in row_multiset(table_stats_df)


def test_fact_view_distributes_hot_product_date_key_across_partitions(spark, tmp_path):
    sales_df = feed(spark, SALES, sale("1/1/2023")).drop("order_number")
    sales_df = sales_df.join(
        spark.range(8000).select(format_string("SO%07d", "id").alias("order_number"))
    )
    append_silver(sales_df, SALES, str(tmp_path))
    append_silver(feed(spark, RETURNS), RETURNS, str(tmp_path))
    views.publish_views(
        spark, str(tmp_path), "busy", {"sales_fact": views.VIEW_SQL["sales_fact"]}
    )

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        view_df = views.read_view(spark, "sales_fact", "busy")
        has_expected_id = col("order_number") == format_string(
            "SO%07d", col(star.FACT_ID) - 1
        )
        sizes = partition_sizes(view_df.filter(has_expected_id))
    assert sum(sizes) == 8000 and max(sizes) < 8000 / 6


def test_catalog_query_with_year_filter_prunes_partitions(
    spark, awkward_feeds, tmp_path
):
    jobs.gold_self_service_sql(spark, awkward_feeds, str(tmp_path), "analysts")
    query = "SELECT count(*), sum(quantity) FROM analysts.extsales_fact WHERE {} = 2024"
    expected = spark.sql(query.format("year(transaction_date)")).first()
    for file in tmp_path.glob("gold/*/year=*/*.parquet"):
        if file.parent.name != "year=2024":
            file.write_text("made unreadable for this test")

    assert expected[0] > 0 and spark.sql(query.format("year")).first() == expected
    assert [path.name for path in (tmp_path / "gold").iterdir()] == ["extsales_fact"]


def test_late_arriving_products_update_only_inferred_members(spark, tmp_path):
    def make_product(key, name, subcategory_key=1, **extra_fields):
        return {
            "product_key": key,
            "product_name": name,
            "product_subcategory_key": subcategory_key,
            **extra_fields,
        }

    feeds = {
        SALES.feed: [sale("never", product=key) for key in (1, 2, 2, 3, None)],
        PRODUCTS.feed: [make_product(1, "Known"), make_product(9, "Unsold")],
        "product_subcategories": [(1, "Road", 1)],
        "product_categories": [(1, "Bikes")],
    }
    updates = [
        make_product(1, "Renamed"),
        make_product(2, "Late"),
        make_product(3, "Placed"),
        make_product(3, "Lost", 7),
    ]
    updates = [
        {**update, "update_id": update_id} for update_id, update in enumerate(updates)
    ]
    initial_dir = write_feeds(tmp_path / "early", feeds)
    updated_dir = write_feeds(tmp_path / "late", {**feeds, "product_updates": updates})

    def infer_members(data_dir):
        return row_multiset(
            jobs.gold_inferred_members(spark, data_dir, str(tmp_path), "whole").drop(
                "table_name"
            )
        )

    unchanged_rows = [
        ("1", "original", "Known", 1),
        ("9", "original", "Unsold", 0),
        ("3", "placeholder", None, 1),
    ]
    assert infer_members(initial_dir) == row_multiset(
        [*unchanged_rows, ("2", "placeholder", None, 2)]
    )
    fact_states = file_states(tmp_path / "gold" / "extsales_fact")
    assert infer_members(updated_dir) == row_multiset(
        [*unchanged_rows, ("2", "filled", "Late", 2)]
    )
    gold_states = file_states(tmp_path / "gold")
    infer_members(updated_dir)
    jobs.gold_build(spark, updated_dir, str(tmp_path), "whole")
    assert (
        file_states(tmp_path / "gold") == gold_states
        and fact_states.items() <= gold_states.items()
    )


@pytest.mark.parametrize("job", [dashboard_refresh, dashboard_from_gold])
def test_dashboard_reuses_existing_gold_tables_without_modifying_them(
    spark, tmp_path, job
):
    product_feeds = {PRODUCTS.feed: [{"product_key": 1, "product_price": Decimal(10)}]}
    data_dir = write_feeds(
        tmp_path / "sold", {SALES.feed: [sale("1/1/2023", 3)], **product_feeds}
    )
    initial_rows = row_multiset(job(spark, data_dir, str(tmp_path)))
    initial_states = [
        file_states(table_dir) for table_dir in sorted(tmp_path.glob("gold/ext*"))
    ]

    assert (
        row_multiset(
            job(spark, write_feeds(tmp_path / "unsold", product_feeds), str(tmp_path))
        )
        == initial_rows
    )
    assert any(30 in row for row in initial_rows)
    assert [
        file_states(table_dir) for table_dir in sorted(tmp_path.glob("gold/ext*"))
    ] == initial_states


def test_read_year_partition_skips_other_partitions(spark, tmp_path):
    sales_df = feed(spark, SALES, sale("1/1/2023"), sale("1/1/2024"), sale("never"))
    path = tmp_path / "fact"
    fact_df = yearly.write_partitioned_by_year(
        star.sales_fact(sales_df, feed(spark, RETURNS)), str(path)
    )
    for file in (path / "year=2023").glob("*.parquet"):
        file.write_text("made unreadable for this test")

    for year, expected_ids in ((2024, [3]), (None, [1]), (1999, [])):
        partition_df = yearly.read_year_partition(spark, str(path), year)
        assert partition_df.dtypes == fact_df.dtypes
        assert [row.sales_fact_id for row in partition_df.collect()] == expected_ids


def test_incremental_append_is_idempotent_and_keeps_ids_stable(spark, tmp_path):
    fact = IncrementalFact(spark, str(tmp_path))
    empty_returns_df = feed(spark, RETURNS)
    load_dates = [date(2024, 6, 30), date(2024, 7, 1)]
    june_sales_df = feed(
        spark,
        SALES,
        *(sale(f"6/{day}/2024", load_date=load_dates[0]) for day in (2, 1)),
    )
    late_sales_df = feed(spark, SALES, *[sale("1/1/2020", load_date=load_dates[1])] * 2)

    assert fact.append(june_sales_df, empty_returns_df)
    write_texts(
        tmp_path / "batch=000002",
        {"_STARTED": "{}", "part-0.parquet": "cut off by a stop"},
    )
    assert fact.read().count() == 2
    assert fact.append(late_sales_df, empty_returns_df)
    assert not fact.append(june_sales_df, empty_returns_df)

    assert [batch.load_dates for batch in fact.finished_batches()] == [
        {day} for day in load_dates
    ]
    assert row_multiset(
        fact.read().select("sales_fact_id", "transaction_date")
    ) == row_multiset(
        [
            (1, date(2024, 6, 1)),
            (2, date(2024, 6, 2)),
            (3, date(2020, 1, 1)),
            (4, date(2020, 1, 1)),
        ]
    )


def test_incremental_fact_loads_each_line_once_when_rows_or_cutoffs_are_added(
    spark, tmp_path
):
    load_dates = [date(2024, 11, 1), date(2024, 12, 1), date(2025, 2, 1)]
    sales = [
        sale("1/1/2024", quantity, load_date=day)
        for quantity, day in enumerate(load_dates, 1)
    ]

    def run_load(run_no, sales, *cutoffs):
        data_dir = write_feeds(tmp_path / f"feeds-{run_no}", {SALES.feed: sales})
        fact_df = jobs.gold_fact_incremental(spark, data_dir, str(tmp_path), cutoffs)
        return sorted(fact_df.select("sales_fact_id", "quantity").collect())

    assert run_load(1, sales[:2], date(2024, 10, 1)) == [(1, 1), (2, 2)]
    assert run_load(2, sales, date(2024, 10, 1)) == [(1, 1), (2, 2), (3, 3)]
    assert run_load(3, sales, date(2024, 10, 1), date(2024, 11, 15)) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert run_load(4, [*sales, sales[0]]) == [(1, 1), (2, 2), (3, 3), (4, 1)]


def test_customer_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    def make_update(update_id, key, month, name):
        load_metadata = {"update_id": update_id, "load_date": date(2024, month, 1)}
        return {"customer_key": key, "first_name": name, **load_metadata}

    newer_df = feed(
        spark,
        "customer_updates",
        make_update(1, 1, 5, "Bea"),
        make_update(2, 1, 5, None),
    )
    older_df = feed(
        spark,
        "customer_updates",
        make_update(3, 1, 2, "Old"),
        make_update(4, 3, 2, "New"),
    )
    accounts = [{"customer_key": key, "first_name": "Ana"} for key in (1, 2)]
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.create(feed(spark, CUSTOMERS, *accounts))

    for batch_df in (newer_df, older_df, older_df):
        dimension.merge(batch_df)
    dimension.create(feed(spark, CUSTOMERS))

    current_df = dimension.read().select(
        "customer_key", "fullname", F.month("last_load_date")
    )
    assert row_multiset(current_df) == row_multiset(
        [(1, "", 5), (2, "Ana", None), (3, "New", 2)]
    )


def test_price_history_skips_noop_updates_and_adds_version_for_reverted_price(spark):
    load_dates = [date(2024, month, 1) for month in range(1, 5)]
    prices = [
        (load_dates[0], 10),
        (load_dates[1], 99),
        (load_dates[1], None),
        (load_dates[2], None),
        (load_dates[3], 10),
    ]
    updates = [
        {
            "update_id": update_id,
            "product_key": 1,
            "load_date": day,
            "product_price": price,
        }
        for update_id, (day, price) in enumerate(prices)
    ]
    products_df = feed(
        spark, PRODUCTS, {"product_key": 1, "product_price": Decimal(10)}
    )

    history_df = history.build_price_history(
        products_df, feed(spark, "product_updates", *updates)
    )

    assert row_multiset(
        history_df.select("version_no", "valid_from", "valid_to", "product_price")
    ) == row_multiset(
        [
            (1, None, load_dates[1], 10),
            (2, load_dates[1], load_dates[3], None),
            (3, load_dates[3], None, 10),
        ]
    )
