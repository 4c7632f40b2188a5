"""Check job outputs against hand-calculated results for a small synthetic dataset.

The order lines include a duplicate, a resent line, nulls, an invalid date, an unknown product and
ties. Product 1 costs 4 and sells for 10, product 2 costs 25 and sells for 20, and product 3 has a
null cost and price.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from spokehouse.analytics.baskets import frequent_subcategory_sets
from spokehouse.cli import discover_jobs
from spokehouse.sources.datasets import PRODUCTS, SALES
from tests.awkward_feeds import header
from tests.support import row_multiset, feed, write_feeds

JANUARY = date(2023, 1, 1)
JAN_5 = date(2023, 1, 5)
JAN_20 = date(2023, 1, 20)
APR_1 = date(2023, 4, 1)
NEXT_JAN = date(2024, 1, 9)
LATER = date(2024, 2, 1)


def product(key, name, subcategory_key, cost=None, price=None):
    return key, subcategory_key, None, name, *[None] * 5, cost, price


def make_customer(
    key, email, first_name=None, birth_date=None, income=None, **extra_fields
):
    personal_fields = {
        "first_name": first_name,
        "last_name": "Bo",
        "birth_date": birth_date,
    }
    return {
        "customer_key": key,
        "email_address": email,
        "annual_income": income,
        **personal_fields,
        **extra_fields,
    }


INPUT_FEEDS = {
    # Columns: order date, stock date, order number, product key, customer key, territory key,
    # line item, quantity, feed folder, load date.
    "order_lines": [
        ("1/5/2023", "1/1/2023", "A", 1, 1, 1, 1, 2, "Sales 2023", JAN_5),
        ("01/05/2023", "1/1/2023", "A", 1, 1, 1, 1, 2, "Sales 2023", JAN_5),
        ("1/5/2023", "1/7/2023", "A", 2, 1, 1, 2, 2, "Sales 2023", JAN_5),
        ("4/1/2023", "3/2/2023", "B", 1, 2, 2, 1, 3, "Sales 2023", APR_1),
        ("4/1/2023", None, "B", 2, 2, 2, 2, None, "Sales 2023", APR_1),
        ("1/9/2024", None, "C", 1, 1, 1, 1, 5, "Sales 2024", NEXT_JAN),
        ("1/9/2024", None, "C", 1, 1, 1, 1, 3, "Sales 2024", LATER),
        ("1/9/2024", None, "C", 2, 1, 1, 2, 2, "Sales 2024", NEXT_JAN),
        ("never", None, None, 1, None, None, 1, 1, "Sales 2024", LATER),
        ("4/1/2023", None, "D", 9, 3, 7, 1, 5, "Sales 2023", APR_1),
    ],
    # Columns: return date, territory key, product key, quantity, load date.
    "product_returns": [("1/20/2023", 1, 1, 1, JAN_20)] * 2
    + [("1/20/2023", 2, 2, 3, APR_1)],
    "products": [
        product(1, "Road", 1, Decimal(4), Decimal(10)),
        product(2, "Helmet", 2, Decimal(25), Decimal(20)),
        product(3, "Unsold", 1),
    ],
    "product_subcategories": [(1, "Bikes", 1), (2, None, 1)],
    "product_categories": [(1, "Cycling")],
    "customer_accounts": [
        make_customer(1, "a@shop.test", income="$70,000"),
        make_customer(2, " A@shop.test", "Ana", "3/7/1990", "$45k"),
        make_customer(3, "none", "Ana", "03/07/1990", "50000"),
        make_customer(4, "none"),
    ],
    "customer_updates": [
        make_customer(
            1, "new@shop.test", income="$70,000", update_id=1, load_date=JAN_5
        ),
        make_customer(1, None, income="$1", update_id=2, load_date=APR_1),
        make_customer(1, None, income=None, update_id=3, load_date=APR_1),
    ],
    "territories": [
        (1, "North", "Aland", "East"),
        (2, "South", "Boland", "East"),
        (3, "Far", None, None),
    ],
    "calendar_days": [("1/5/2023",), ("2/1/2023",), ("02/01/2023",), ("2/2/2023",)],
    "feed_manifest": [
        (1, "moved", "Sales 2023", "a"),
        (2, "moved", "Sales 2023", "a"),
        (3, "types", "Other", "a"),
        (4, "types", "Other", "b"),
        (5, "Types", "Other", "c"),
        (6, "aimless", None, "d"),
    ],
    "source_files": [
        (
            "moved",
            f"Note,{header(SALES)}\nx,1/5/2023,,A,1,2,3,4,5\nx,1/5/2023,,A,one,2,3,4,5\nx\n",
        ),
        ("types", "N,Price,Day,Blank\n1,2,1/5/2023,\n-3,2.5,2/30/2023,\nshort\n"),
        ("aimless", ""),
        ("forgotten", ""),
    ],
}

# Maps each job name to (row filter, select expressions, expected rows).
EXPECTED = {
    "kpi_summary": ("true", "*", [(240, 80, 160, 4, 3, 25, 5, 0.2)]),
    "quarterly_customer_churn": (
        "true",
        "*",
        [(2023, 1, 1, 1, 1.0), (2023, 2, 2, 2, 1.0)],
    ),
    "product_drilldown": (
        "true",
        "*",
        [
            ("total", None, None, None, 20, 5, 240, 160),
            ("category", "Cycling", None, None, 20, 5, 240, 160),
            ("subcategory", "Cycling", "Bikes", None, 16, 2, 160, 140),
            ("subcategory", "Cycling", None, None, 4, 3, 80, 20),
            ("product", "Cycling", "Bikes", 1, 16, 2, 160, 140),
            ("product", "Cycling", None, 2, 4, 3, 80, 20),
        ],
    ),
    "quarterly_sales_by_country": (
        "true",
        "*",
        [
            ("Aland", 2023, 1, 80, 60),
            ("Aland", 2024, 1, 120, 120),
            ("Boland", 2023, 1, 0, -60),
            ("Boland", 2023, 2, 30, 30),
            (None, 2023, 2, 0, 0),
        ],
    ),
    "yoy_growth": (
        "grain != 'quarter'",
        "*",
        [
            ("year", 2023, 1, 110, None, None),
            ("year", 2024, 1, 120, 110, 1 / 11),
            ("month", 2023, 1, 80, None, None),
            ("month", 2023, 4, 30, None, None),
            ("month", 2024, 1, 120, 80, 0.5),
        ],
    ),
    "ytd_revenue": (
        "true",
        "*",
        [(JAN_5, 80, 80), (APR_1, 30, 110), (NEXT_JAN, 120, 120)],
    ),
    "subcategory_weights": (
        "true",
        "*",
        [("Bikes", 5 / 8, 2 / 3), (None, 3 / 8, 1 / 3)],
    ),
    "dashboard_from_gold": (
        "measure IN ('churn_rate', 'return_rate') OR report = 'qoq_growth' AND measure = 'growth'",
        "report, year, period_no, value",
        [
            ("kpi_summary", None, None, 0.2),
            ("customer_churn", 2023, None, 2 / 3),
            ("qoq_growth", 2023, 1, None),
            ("qoq_growth", 2023, 2, -0.625),
            ("qoq_growth", 2024, 1, None),
        ],
    ),
    "gold_self_service_sql": (
        "true",
        "year, fiscal_period, category_name, fact_rows, net_quantity, "
        "int(mean_margin_multiplier * 10)",
        [
            (2023, "Q1-2023", "Cycling", 3, 6, 19),
            (2023, None, "Cycling", 5, -2, 16),
            (2023, None, None, 1, 5, None),
            (2024, None, "Cycling", 3, 10, 19),
            (None, None, "Cycling", 1, 1, 25),
        ],
    ),
    "customer_rfm": (
        "true",
        "*",
        [(1, 0, 2, 200, 4, 4, 4), (2, 283, 1, 30, 1, 1, 2), (3, 283, 1, 0, 1, 1, 1)],
    ),
    "cohort_retention": (
        "true",
        "*",
        [(JANUARY, 0, 1, 1, 1.0), (JANUARY, 12, 1, 1, 1.0), (APR_1, 0, 2, 2, 1.0)],
    ),
    "revenue_by_demographics": (
        "attribute IN ('gender', 'income_band')",
        "*",
        [
            ("gender", None, 4, 3, 230),
            ("income_band", "50000", 2, 2, 200),
            ("income_band", None, 2, 1, 30),
        ],
    ),
    "customer_identity_clusters": (
        "true",
        "*",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    ),
    "customer_history": (
        "customer_key = 1",
        "version_no, valid_from, valid_to, annual_income",
        [(1, None, APR_1, "$70,000"), (2, APR_1, None, None)],
    ),
    "product_return_rates": (
        "true",
        "*",
        [
            (1, "Road", 6, 16, 2, 14, 0.125),
            (2, "Helmet", 3, 4, 3, 1, 0.75),
            (3, "Unsold", 0, 0, 0, 0, None),
        ],
    ),
    "realized_margin": (
        "true",
        "*",
        [
            (2023, "Cycling", "Bikes", 5, 50, 20, 30, 0.6),
            (2023, "Cycling", None, -1, -20, -25, 5, -0.25),
            (2024, "Cycling", "Bikes", 8, 80, 32, 48, 0.6),
            (2024, "Cycling", None, 2, 40, 50, -10, -0.25),
        ],
    ),
    "top_products_by_country": (
        "year = 2023",
        "country, position, product_name, revenue",
        [
            ("Aland", 1, "Road", 40),
            ("Aland", 2, "Helmet", 40),
            ("Boland", 1, "Road", 30),
            ("Boland", 2, "Helmet", 0),
        ],
    ),
    "returns_last_sale": (
        "true",
        "*",
        [
            (JAN_20, 1, 1, 1, JAN_5, 15),
            (JAN_20, 1, 1, 1, JAN_5, 15),
            (JAN_20, 2, 2, 3, None, None),
        ],
    ),
    "stock_age": ("true", "*", [(1, 3, 0, 38 / 3, 4, 30), (2, 1, 1, -2.0, -2, -2)]),
    "territory_scorecard": (
        "true",
        "*",
        [
            (1, "North", "Aland", "East", 2, 1, 200, 180, 0.125, 20 / 23),
            (2, "South", "Boland", "East", 1, 1, 30, -30, 1.0, 3 / 23),
            (3, "Far", None, None, 0, 0, 0, 0, None, None),
        ],
    ),
    "rolling_territory_revenue": (
        "sales_territory_key = 1",
        "calendar_date, revenue, revenue_28d",
        [(JAN_5, 80, 80), (date(2023, 2, 1), 0, 80), (date(2023, 2, 2), 0, 0)],
    ),
    "basket_pairs": ("true", "*", [(1, 2, 3, 3, 3, 4 / 3)]),
    "manifest_audit": (
        "true",
        "*",
        [
            ("moved", True, 2, 1, "listed_twice"),
            ("types", True, 2, 2, "copied_twice"),
            ("Types", False, 1, 1, "missing"),
            ("aimless", True, 1, 0, "no_target"),
            ("forgotten", True, 0, 0, "unlisted"),
        ],
    ),
    "csv_schema_inference": (
        "p_sink_folder = 'Other'",
        "*",
        [
            ("Other", "n", 4, 4, 0, 0, "integer"),
            ("Other", "price", 4, 2, 2, 0, "decimal"),
            ("Other", "day", 4, 0, 0, 2, "string"),
            ("Other", "blank", 0, 0, 0, 0, "string"),
        ],
    ),
    "silver_sales_recovery": ("true", "*", [(JAN_5, None, "A", 1, 2, 3, 4, 5)]),
    "star_integrity_audit": (
        "null_keys + orphan_rows > 0",
        "*",
        [
            ("order_lines.product_key", 10, 0, 1, 1),
            ("order_lines.customer_key", 10, 1, 0, 0),
            ("order_lines.territory_key", 10, 1, 1, 1),
            ("order_lines.order_date", 10, 1, 6, 2),
            ("product_returns.return_date", 3, 0, 3, 1),
        ],
    ),
    "resent_order_lines": (
        "true",
        "*",
        [("A", 1, 2, 2, JAN_5, JAN_5, 2, 2), ("C", 1, 2, 2, NEXT_JAN, LATER, 3, 5)],
    ),
    "sales_without_resends": (
        "product_key = 1",
        "order_number, order_quantity",
        [("A", 2), ("B", 3), ("C", 3), (None, 1)],
    ),
    "late_arrivals": (
        "late_rows > 0",
        "*",
        [
            ("Purchase", date(2024, 1, 1), 3, 1, 3, 23 / 3, 23),
            ("Return", JANUARY, 3, 1, 3, 71 / 3, 71),
        ],
    ),
    "sales_profile": (
        "column_name LIKE 'order%'",
        "column_name, value_count, mean, min_value, max_value",
        [
            ("order_date", 9, None, "2023-01-05", "2024-01-09"),
            ("order_number", 9, None, "A", "D"),
            ("order_line_item", 10, 1.3, "1", "2"),
            ("order_quantity", 9, 25 / 9, "1", "5"),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = write_feeds(tmp_path_factory.mktemp("shop"), INPUT_FEEDS)
    jobs = discover_jobs()

    def run_job(name):
        condition, columns, _ = EXPECTED[name]
        return row_multiset(
            jobs[name](spark, data_dir)
            .filter(condition)
            .selectExpr(*columns.split(", "))
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_results(outcomes, name):
    assert outcomes[name].result() == row_multiset(EXPECTED[name][2])


def test_frequent_subcategory_sets_require_minimum_support_of_ten_baskets(spark):
    baskets = [[1, 3, 2]] * 10 + [[1, 4]] * 9 + [[1, 1, 9]] + [[9]]
    order_lines = (
        {"order_number": str(order_number), "product_key": product_key}
        for order_number, basket in enumerate(baskets)
        for product_key in basket
    )
    products_df = feed(
        spark, PRODUCTS, *INPUT_FEEDS["products"], product(4, "Bell", 10)
    )
    itemsets_df = frequent_subcategory_sets(
        feed(spark, SALES, *order_lines), products_df
    )
    assert row_multiset(itemsets_df) == row_multiset(
        [("1", 1, 20, 1.0), ("2", 1, 10, 0.5), ("1,2", 2, 10, 0.5)]
    )
