"""Jobs with row-level joins stay correct when a single key accounts for a third of the rows.

The edge-case feeds are too small to have hot keys, so these tests add skew to the sample feeds.
"""

import duckdb
import pytest

from spokehouse.cli import discover_jobs
from spokehouse.crosscheck import load_crosscheck_sql
from spokehouse.sources.feeds import FEED_SCHEMAS
from tests.support import assert_matches, run_duckdb

HOT_VALUES = {
    "order_lines": {
        "product_key": "388",
        "customer_key": "NULL",
        "order_date": "'6/16/2023'",
    },
    "product_returns": {"product_key": "388"},
}


@pytest.fixture(scope="module")
def skewed_feeds(samples, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for name in FEED_SCHEMAS:
        relation = duckdb.read_parquet(str(samples / "sf0.01" / f"{name}.parquet"))
        for column, value in HOT_VALUES.get(name, {}).items():
            is_hot = f"hash('{column}', row_number() OVER ()) % 3 = 0"
            relation = relation.select(
                f"* REPLACE (if({is_hot}, {value}, {column}) AS {column})"
            )
        relation.write_parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "statement",
    [
        "analytics/basket_pairs",
        "analytics/customer_rfm",
        "analytics/revenue_by_demographics",
        "dashboard/dashboard_refresh",
        "gold/enriched_sales",
        "gold/net_sales_product_join",
    ],
)
def test_job_matches_reference_with_hot_keys(spark, skewed_feeds, statement):
    job = discover_jobs()[statement.partition("/")[2]]
    expected = run_duckdb(load_crosscheck_sql(statement), skewed_feeds)
    assert_matches(job(spark, skewed_feeds).toArrow(), expected)
