"""A task that writes many files holds only a small batch of them in memory at a time."""

from pyarrow import parquet

from spokehouse.sources.named_files import write_named_files

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_writer_limits_arrow_batch_size(spark, tmp_path):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    files = spark.range(30, numPartitions=1).selectExpr(
        "concat('files/', id) AS path", "repeat('x', 1000000) AS content"
    )

    write_named_files(files, str(tmp_path), journal="journal")

    # One journal file is written per batch.
    batch_sizes = [
        parquet.read_metadata(file).num_rows for file in tmp_path.glob("journal/*")
    ]
    assert sum(batch_sizes) == 30
    assert max(batch_sizes) <= 3
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
    assert [file.stat().st_size for file in tmp_path.glob("files/*")] == [
        1_000_000
    ] * 30
