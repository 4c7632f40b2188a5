"""Distributed listing of bronze files finds the same files as Spark's built-in readers."""

from spokehouse.bronze import files
from tests.support import row_multiset, write_texts


def test_lists_bronze_files_without_collecting_to_driver(spark, tmp_path):
    visible = [
        "A 1/x/part-00000",
        "A 1/x/part-00001",
        "A 1/y/k=v/part-2",
        "B/5% é.txt",
        "B/_k=v/z",
    ]
    hidden = [
        "_receipts/1/r",
        "B/_SUCCESS",
        "B/.x",
        "B/_aside/x",
        "B/x._COPYING_",
        "A 1/x/.y/z",
    ]
    contents = {
        name: "a\n" * size for size, name in enumerate(["B/empty", *visible, *hidden])
    }
    root = write_texts(tmp_path, contents)

    listing = files.list_stored_files(spark, root)

    assert row_multiset(listing.select("rel_url", "length")) == row_multiset(
        (n, len(contents[n])) for n in visible
    )
    spark_listing = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    assert row_multiset(listing.select("length")) == row_multiset(
        spark_listing.select("length")
    )
    assert listing.inputFiles() == []
    assert files.list_stored_files(spark, root, "C*").collect() == []
