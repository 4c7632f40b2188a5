"""Reconciliation of large tables is exact and keeps task sizes bounded."""

import pytest

from spokehouse.operators import sizing
from spokehouse.operators.comparison import reconcile
from spokehouse.sources.tables import materialize, write_and_reload
from tests.support import (
    make_dataframe,
    max_shuffle_partitions,
    get_physical_plan,
    count_rows_read,
)


def materialize_keys(spark, distinct, nulls=0):
    keys = spark.range(distinct + nulls).selectExpr(
        f"if(id < {distinct}, id, NULL) AS key"
    )
    return materialize(keys, "keys")


def test_reconcile_partitions_scale_with_row_count(spark, small_tasks):
    view = spark.range(20_000).selectExpr("if(id < 15000, id, NULL) AS key")
    table = spark.range(100, 18_000).selectExpr("if(id < 12000, id, NULL) AS key")
    diff = reconcile(view, table)
    assert max_shuffle_partitions(diff) >= 30_000 / small_tasks
    assert diff.collect() == [(20_000, 17_900, 3100, 1000)]


def test_view_is_read_once_and_included_in_partition_sizing(spark, small_tasks):
    view = materialize_keys(spark, 42_000)
    table = materialize_keys(spark, 30_000)
    assert (
        count_rows_read(spark, lambda: reconcile(view, table).collect())
        == 42_000 + 2 * 30_000
    )
    assert max_shuffle_partitions(reconcile(view, table)) >= 65_000 / small_tasks


@pytest.mark.parametrize(
    "distinct, nulls", [(19_000, 8000), (20_000, 12_000), (20_000, 0), (100, 0), (0, 0)]
)
def test_frequent_row_is_preaggregated_regardless_of_table_staleness(
    spark, small_tasks, distinct, nulls
):
    diff = reconcile(
        materialize_keys(spark, 20_000, 10_000),
        materialize_keys(spark, distinct, nulls),
    )

    missing = 20_000 - distinct + max(10_000 - nulls, 0)
    extra = max(nulls - 10_000, 0)
    assert "xxhash64" in get_physical_plan(diff)
    assert max_shuffle_partitions(diff) >= 25_000 / small_tasks
    assert diff.collect() == [(30_000, distinct + nulls, missing, extra)]


@pytest.mark.usefixtures("no_broadcasts")
def test_reconciles_materialized_tables_with_nulls_duplicates_or_no_rows(spark):
    def make_table(*records):
        return materialize(make_dataframe(spark, "a int, b string", records), "rows")

    view = make_table((1, "x"), (1, "x"), (1, "x"), (None, None), (2, ""))
    table = make_table((1, "x"), (None, None), (None, None), (2, None))

    assert reconcile(view, table).collect() == [(5, 4, 3, 2)]
    assert reconcile(make_table(), table).collect() == [(0, 4, 0, 4)]
    assert reconcile(make_table(), make_table()).collect() == [(0, 0, 0, 0)]


def test_estimates_row_count_from_footers_for_parquet_only(
    spark, tmp_path, monkeypatch
):
    df = spark.range(800, numPartitions=8)
    parquet_df = write_and_reload(df, str(tmp_path / "50% of a table"))
    df.write.csv(str(tmp_path / "text"))

    assert sizing.estimate_parquet_rows(parquet_df) == 800
    monkeypatch.setattr(sizing, "_MOST_FOOTERS", 3)
    assert sizing.estimate_parquet_rows(parquet_df) == 800
    assert sizing.estimate_parquet_rows(spark.read.csv(str(tmp_path / "text"))) == 0
    assert sizing.estimate_parquet_rows(df) == 0
