"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from spokehouse.crosscheck import load_crosscheck_sql
from spokehouse.dashboard import jobs
from tests.support import run_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, samples, awkward_feeds, empty_feeds):
    data_dirs = {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_feeds,
        "empty": empty_feeds,
    }
    return data_dirs[request.param]


def get_exact_rows(query_name, data_dir):
    return [
        tuple(row.values())
        for row in run_duckdb(load_crosscheck_sql(query_name), data_dir).to_pylist()
    ]


def test_active_customer_estimates_are_within_five_percent_at_every_grain(
    spark, data_dir
):
    exact_counts = {
        row[:-1]: row[-1]
        for row in get_exact_rows("dashboard/active_customers", data_dir)
    }

    approx_rows = jobs.approx_active_customers(spark, data_dir).collect()

    assert len(approx_rows) == len(exact_counts)
    for row in approx_rows:
        assert row.approx_customers == pytest.approx(
            exact_counts[row[:-1]], rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_quarter = {
        row[:-1]: row[-1] for row in get_exact_rows("dashboard/order_values", data_dir)
    }

    approx_rows = jobs.approx_order_value_percentiles(spark, data_dir).collect()

    assert len(approx_rows) == len(values_by_quarter)
    for year, quarter, order_count, *estimates in approx_rows:
        values = values_by_quarter[year, quarter]
        assert order_count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) / order_count <= quantile + 0.002
            assert bisect_right(values, estimate) / order_count >= quantile - 0.002
