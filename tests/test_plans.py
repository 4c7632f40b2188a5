"""Check physical plan properties that matter at scale but do not affect results on sample data."""

import re

import pytest

from spokehouse.cli import discover_jobs
from tests.support import get_physical_plan

JOBS = discover_jobs()


def find_sales_scan(plan):
    (scan,) = [node for node in plan.split("\n\n") if "order_lines.parquet" in node]
    return scan


def test_product_filter_is_pushed_down_to_scan(spark, sample_feeds):
    plan = get_physical_plan(JOBS["sales_for_product"](spark, sample_feeds))
    assert "EqualTo(product_key,397)" in find_sales_scan(plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_selling_products", ["product_key"]),
        ("yearly_quantity", ["order_date", "order_quantity"]),
        ("ytd_revenue", ["order_date", "product_key", "order_quantity"]),
        ("product_drilldown", ["product_key", "order_quantity"]),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(spark, sample_feeds, name, columns):
    read_schema = find_sales_scan(
        get_physical_plan(JOBS[name](spark, sample_feeds))
    ).partition("ReadSchema: ")[2]
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize("name", ["customer_churn", "cohort_retention", "yoy_growth"])
def test_date_is_parsed_once_even_when_used_in_filter(spark, sample_feeds, name):
    assert get_physical_plan(JOBS[name](spark, sample_feeds)).count("RLIKE") == 1


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_feeds):
    plan = get_physical_plan(JOBS["top_products_by_country"](spark, sample_feeds))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "adhoc_sql_reports",
        "category_revenue",
        "enriched_sales",
        "kpi_summary",
        "net_sales_product_join",
        "returns_last_sale",
        "revenue_at_historic_prices",
        "rolling_territory_revenue",
        "star_integrity_audit",
    ],
)
def test_tables_above_size_threshold_are_not_broadcast_or_cross_joined(
    spark, sample_feeds, name
):
    tree = get_physical_plan(JOBS[name](spark, sample_feeds)).partition("\n\n")[0]
    assert not re.search("NestedLoop|Cartesian|Python", tree)
    # The first leaf under a broadcast is its source; only the fixed calendar may be broadcast.
    assert set(re.findall(r"BroadcastExchange.*?(Range|Scan)", tree, re.DOTALL)) <= {
        "Range"
    }
