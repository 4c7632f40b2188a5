"""Test that partitioned CSV writes stream rows using concurrent file writers."""

from spokehouse.sources.delimited import read_csv, write_delimited
from tests.support import row_multiset

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_write_uses_concurrent_writers_to_avoid_sorting(spark, tmp_path):
    spark.conf.unset(MAX_FILE_WRITERS_KEY)
    df = spark.range(300, numPartitions=1).selectExpr("id", "id % 100 AS day")

    write_delimited(df, str(tmp_path / "rows"), partition_by=["day"])

    # Having more partitions than concurrent writers also exercises the sort-based fallback.
    assert 0 < int(spark.conf.get(MAX_FILE_WRITERS_KEY)) < 100
    assert len(list(tmp_path.glob("rows/day=*/part-*"))) == 100
    assert row_multiset(read_csv(spark, str(tmp_path / "rows"))) == row_multiset(df)
