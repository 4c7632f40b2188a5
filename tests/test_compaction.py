"""Test that compaction preserves row order for compression and that control totals scale out."""

from pyarrow import parquet

from spokehouse.silver import compaction, control_totals
from spokehouse.sources import tables
from tests.support import max_shuffle_partitions


def test_compaction_writes_evenly_sized_files_of_contiguous_rows(spark, tmp_path):
    source_df = tables.write_and_reload(
        spark.range(3000, numPartitions=1), str(tmp_path / "before")
    )
    compaction.compact(source_df, str(tmp_path / "after"), files=3)
    ids_per_file = [
        parquet.read_table(file)["id"].to_pylist()
        for file in tmp_path.glob("after/part-*")
    ]
    assert sorted(ids_per_file) == [
        list(range(start, start + 1000)) for start in (0, 1000, 2000)
    ]


def test_control_totals_scale_shuffle_partitions_with_row_count(spark, small_tasks):
    sales_df = spark.range(30_000).selectExpr(
        "'Sales 2023' AS feed_folder",
        "least(id, 24999) AS order_number",
        "2 AS order_quantity",
        "date(NULL) AS order_date",
    )
    totals_df = control_totals.compute_sales_totals(sales_df)
    assert max_shuffle_partitions(totals_df) >= 20_000 / small_tasks
    assert totals_df.collect() == [("Sales 2023", 30_000, 25_000, 60_000, None, None)]
