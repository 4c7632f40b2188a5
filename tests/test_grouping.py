"""Test that high-cardinality aggregations add partitions as input grows, bounding task size."""

from collections import Counter
from datetime import date

from spokehouse.gold import marts
from spokehouse.operators.grouping import preaggregate_hot_keys, sum_by
from spokehouse.sources.datasets import RETURNS, SALES
from tests.support import row_multiset, feed, make_dataframe, partition_sizes


def test_sum_by_is_exact_and_bounds_partition_size_with_hot_and_null_keys(
    spark, small_tasks
):
    unique_key_rows = [(key, None, 1) for key in range(20_000)] + [(None, 7, None)]
    df = make_dataframe(
        spark, "a int, b int, n int", [*unique_key_rows, *[(None, None, 2)] * 10_000]
    )
    sums_df = sum_by(df, ["a", "b"])
    assert row_multiset(sums_df) == row_multiset(
        [*unique_key_rows, (None, None, 20_000)]
    )
    assert max(partition_sizes(sums_df)) <= small_tasks
    assert preaggregate_hot_keys(df, ["a", "b"])[1].count() == len(unique_key_rows) + 1


def test_product_join_bounds_partition_size_with_skewed_keys(spark, small_tasks):
    order_lines = [
        ("1/2/2023", key, customer_key, 5)
        for key in (1, 2, None)
        for customer_key in range(3000)
    ]
    order_lines += [
        ("01/02/2023", 1, customer_key, 6) for customer_key in (None, None, *range(100))
    ]
    columns = ("order_date", "product_key", "customer_key", "order_quantity")
    sales_df = feed(spark, SALES, *(dict(zip(columns, line)) for line in order_lines))
    return_quantities = [1, *range(8)]
    returns = [
        {"product_key": key, "return_quantity": n}
        for key in (1, None)
        for n in return_quantities
    ]

    joined_df = marts.net_sales_by_product_join(
        sales_df, feed(spark, RETURNS, *returns)
    )

    expected_counts = Counter(
        (date(2023, 1, 2), key, customer_key, order_quantity - return_quantity)
        for _, key, customer_key, order_quantity in order_lines
        for return_quantity in (return_quantities if key == 1 else [0])
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, count) for row, count in expected_counts.items()
    )
    assert max(partition_sizes(joined_df)) < 2 * small_tasks
