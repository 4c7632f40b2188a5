"""Check the most error-prone report semantics on small inputs."""

from decimal import Decimal

import pytest

from spokehouse.dashboard import kpis, trends
from spokehouse.gold.star import join_product_hierarchy
from spokehouse.reports import rankings
from spokehouse.silver.refine import refine
from spokehouse.sources.datasets import (
    CATEGORIES,
    CUSTOMERS,
    PRODUCTS,
    RETURNS,
    SALES,
    SUBCATEGORIES,
)
from tests.support import row_multiset, feed


def line(product=1, quantity=1, customer=1, day="1/1/2023", order="SO1"):
    return {
        "order_date": day,
        "order_number": order,
        "product_key": product,
        "customer_key": customer,
        "order_quantity": quantity,
    }


@pytest.fixture
def products(spark):
    catalogue = [
        (1, 1, "Road Red", "2.497"),
        (2, 2, "Road Blue", "1000"),
        (3, 9, "Lost", "5"),
    ]
    return feed(
        spark,
        PRODUCTS,
        *(
            {
                "product_key": key,
                "product_subcategory_key": subcategory_key,
                "product_name": name,
                "product_price": Decimal(price),
            }
            for key, subcategory_key, name, price in catalogue
        ),
    )


def test_unsold_categories_rank_last_and_large_revenue_does_not_overflow(
    spark, products
):
    categories = feed(spark, CATEGORIES, (1, "Small"), (2, "Large"), (3, "Unsold"))
    subcategories = feed(spark, SUBCATEGORIES, (1, "A", 1), (2, "B", 2), (3, "C", 3))
    hierarchy = join_product_hierarchy(products, subcategories, categories)
    sales = feed(spark, SALES, line(1), line(2, 2_000_000_000, order=None), line(3))

    assert rankings.category_revenue(sales, hierarchy, categories).collect() == [
        ("Large", 0, 2 * 10**12),
        ("Small", 1, 3),
        ("Unsold", 0, None),
    ]
    assert rankings.rank_subcategories_by_revenue(sales, hierarchy).collect() == [
        ("A", 1, 3, 1)
    ]


def test_product_variants_rank_separately_for_sales_but_are_grouped_for_returns(
    spark, products
):
    sales = feed(spark, SALES, line(2), line(1), line(3), line(404))
    returns = feed(
        spark, RETURNS, {"product_key": 1, "return_quantity": 9}, {"product_key": 2}
    )

    assert rankings.top_selling_products(sales, products, k=2).collect() == [
        (1, "Road", 1),
        (2, "Road", 1),
    ]
    assert rankings.top_returned_products(returns, products).collect() == [("Road", 2)]


def test_top_customers_ranks_by_line_count_and_keeps_null_and_unmatched_keys(
    spark, products
):
    customers = feed(
        spark, CUSTOMERS, {"customer_key": 1, "first_name": "Ana", "last_name": "Bo"}
    )
    lines = [line(2), line(customer=None), line(404, customer=7), line(404, customer=7)]
    sales = feed(spark, SALES, *lines, line(customer=8))

    assert rankings.top_customers(sales, customers, products, k=3).collect() == [
        (7, None, 2, None),
        (None, None, 1, 3),
        (1, "Ana Bo", 1, 1000),
    ]


@pytest.mark.parametrize("is_silver", [False, True])
def test_qoq_growth_is_null_after_quarter_without_sales(spark, products, is_silver):
    quantity_by_day = {"12/31/2022": 2, "1/1/2023": 3, "7/1/2023": 4, "never": 9}
    sales = feed(
        spark,
        SALES,
        *(line(2, quantity, day=day) for day, quantity in quantity_by_day.items()),
    )

    growth = trends.qoq_growth(refine(sales, SALES) if is_silver else sales, products)

    assert row_multiset(growth) == row_multiset(
        [
            (2022, 4, 2000, None, None),
            (2023, 1, 3000, 2000, 0.5),
            (2023, 3, 4000, None, None),
        ]
    )


def test_buyer_inactive_for_a_year_counts_as_churned_even_if_reactivated(spark):
    purchases = [(1, 2020), (1, 2022), (2, 2020), (2, 2021)]
    sales = feed(
        spark,
        SALES,
        *(line(customer=key, day=f"1/1/{year}") for key, year in purchases),
    )

    assert row_multiset(kpis.customer_churn(sales)) == row_multiset(
        [(2020, 2, 1, 0.5), (2021, 1, 1, 1.0)]
    )
