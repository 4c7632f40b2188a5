"""Tests for table write modes and recovery from partial writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, sha2

from spokehouse.operators.upsert_table import UpsertTable
from spokehouse.sources import catalog, storage, tables
from spokehouse.sources.amendments import LoadTransaction, LoadLog
from spokehouse.sources.snapshots import SnapshotTable
from tests.support import row_multiset, file_states, make_dataframe, stopped_at_move_to


def ids(spark, path):
    return sorted(row.id for row in spark.read.parquet(str(path)).collect())


def make_failing_dataframe(spark):
    return spark.range(100).filter(assert_true(col("id") < 99).isNull())


def test_ignore_mode_leaves_complete_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "table")
    assert tables.write_table(spark.range(2), path)
    files_before = file_states(path)

    assert not tables.write_table(spark.range(5), path)
    assert file_states(path) == files_before


def test_tables_are_written_as_snappy_parquet(spark, tmp_path):
    tables.write_table(spark.range(2, numPartitions=1), str(tmp_path / "table"))
    (file,) = (tmp_path / "table").glob("*.parquet")
    assert parquet.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_partially_written_table_is_archived_and_rewritten(spark, tmp_path):
    path = tmp_path / "table"
    with pytest.raises(PySparkException):
        tables.write_table(make_failing_dataframe(spark), str(path))
    (path / "part-0.parquet").write_text("cut off")

    assert tables.write_table(spark.range(2), str(path))
    assert ids(spark, path) == [0, 1]
    assert [file.read_text() for file in tmp_path.glob("_replaced/*/part-*")] == [
        "cut off"
    ]


def test_ignore_mode_preserves_tables_written_by_streams_and_other_tools(
    spark, tmp_path
):
    pyarrow_path = tmp_path / "foreign"
    sink_path = tmp_path / "streamed"
    pyarrow_path.mkdir()
    parquet.write_table(spark.range(3).toArrow(), pyarrow_path / "data.parquet")
    writer = spark.readStream.schema("id long").parquet(str(pyarrow_path)).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    )
    writer.start(str(sink_path), "parquet").awaitTermination()
    files_before = file_states(tmp_path)

    assert not any(
        tables.write_table(spark.range(0), str(path))
        for path in (pyarrow_path, sink_path)
    )
    assert file_states(tmp_path) == files_before


def test_overwrite_interrupted_between_renames_is_recovered(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.write_table(spark.range(1), path)

    with stopped_at_move_to("/table"):
        tables.write_table(spark.range(2), path, "overwrite")

    assert not tables.write_table(spark.range(0), path)
    assert ids(spark, path) == [0, 1]


def test_transaction_rewrites_only_files_containing_deleted_rows(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path / "a root"))
    path = str(tmp_path / "a root" / "table")
    initial_load = LoadTransaction(log)
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        initial_load.add(
            path, make_dataframe(spark, "id int, source string", rows).coalesce(1)
        )
    initial_load.commit()
    files_before = file_states(path)

    def run_transaction():
        transaction = LoadTransaction(log)
        transaction.add(
            path, make_dataframe(spark, "id int, source string", [(4, "a")])
        )
        transaction.withdraw(
            path, make_dataframe(spark, "source string", [("a",), ("z",)])
        )
        transaction.commit()

    with stopped_at_move_to("committed.json"):
        run_transaction()
    assert file_states(path) == files_before
    with stopped_at_move_to(r"_replaced/.*\.parquet"):
        run_transaction()
    assert LoadTransaction(log).number == 3
    assert ids(spark, path) == [2, 3, 4]
    retained_files = [
        name
        for name in files_before.keys() & file_states(path).keys()
        if name.endswith(".parquet")
    ]
    assert [ids(spark, name) for name in retained_files] == [[3]]


def test_overwrite_can_read_its_target_and_archives_previous_version(spark, tmp_path):
    path = str(tmp_path / "table")
    existing_df = tables.write_and_reload(spark.range(3), path)

    tables.write_table(existing_df.filter("id > 0"), path, "overwrite")

    assert ids(spark, path) == [1, 2]
    assert [
        ids(spark, archive_path) for archive_path in tmp_path.glob("_replaced/*")
    ] == [[0, 1, 2]]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.write_table(spark.range(2), path)

    with pytest.raises(PySparkException):
        tables.write_table(make_failing_dataframe(spark), path, "overwrite")

    assert ids(spark, path) == [0, 1]


def test_unsupported_write_mode_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="append"):
        tables.write_table(spark.range(1), str(tmp_path / "table"), "append")


def test_failed_commit_preserves_previous_snapshot_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(1))

    with pytest.raises(PySparkException):
        table.commit(make_failing_dataframe(spark))
    assert (table.version(), table.read().count()) == (0, 1)

    table.commit(spark.range(2), version=1)
    table.commit(spark.range(9), version=1)
    assert (table.version(), table.read().count()) == (1, 2)


@pytest.mark.parametrize("buckets", [1, 16])
def test_upsert_results_are_independent_of_bucket_count_and_old_snapshots_expire(
    spark, tmp_path, buckets
):
    schema = "key bigint, version int, text string"
    table = UpsertTable(spark, str(tmp_path), "key", ["version"], buckets)
    padding = sha2(col("id").cast("string"), 256)
    table.create(
        spark.range(5_000).select("id", lit(0), padding).toDF("key", "version", "text")
    )
    updates_df = make_dataframe(
        spark, schema, [(1, 5, "new"), (1, 4, "stale"), (-1, 1, None)]
    )

    for batch_df in (
        updates_df,
        make_dataframe(spark, schema, [(1, 3, "late"), (2, 3, "other")]),
        updates_df,
    ):
        table.merge(batch_df)

    assert table.read().count() == 5_001
    changed_df = table.read().filter("version > 0")
    assert row_multiset(changed_df) == row_multiset(
        [(1, 5, "new"), (-1, 1, None), (2, 3, "other")]
    )
    assert len(list(tmp_path.glob("v*3/key_bucket=*"))) == min(buckets, 2)

    for _ in range(2):
        table.merge(table.read().filter("key > 2").withColumn("version", lit(9)))
    assert sorted(path.name[-1] for path in tmp_path.glob("v*")) == ["4", "5"]
    assert row_multiset(
        table.read().filter("version < 9").select("key", "version")
    ) == row_multiset([(-1, 1), (0, 0), (1, 5), (2, 3)])


def test_upsert_table_create_deduplicates_by_key(spark, tmp_path):
    df = make_dataframe(
        spark,
        "key int, version int, text string",
        [(1, 0, "b"), (1, 0, "a"), (None, 0, "c")],
    )
    table = UpsertTable(spark, str(tmp_path), "key", ["version"])
    table.create(df)
    assert row_multiset(table.read()) == row_multiset([(1, 0, "b")])


def test_register_external_does_not_replace_managed_table(spark, tmp_path):
    catalog.create_namespace(spark, "kept")
    spark.range(3).write.saveAsTable("kept.numbers")

    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external(
            spark, "kept", "numbers", str(tmp_path), spark.range(1).schema
        )

    assert spark.table("kept.numbers").count() == 3


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", "/shared/work")
    work_paths = {Path(storage.new_work_path(session, "job")) for _ in range(2)}
    assert [str(path.parent) for path in work_paths] == ["/shared/work"] * 2


def test_work_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_path(make_fake_session("yarn", None), "job")
