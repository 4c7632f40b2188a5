"""Tests for bronze ingestion: output files and behaviour on reruns."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from spokehouse.bronze import files, landing, provenance
from spokehouse.bronze.hosts import ArchiveHost, RemoteHost
from spokehouse.sources.manifest import ENTRY_FIELDS
from tests.support import (
    row_multiset,
    feed,
    file_states,
    make_dataframe,
    partition_sizes,
    get_physical_plan,
    write_texts,
)

LONG_FILE = "N\n" + "".join(f"{number}\n" for number in range(1, 101))


def make_manifest(spark, *entries):
    return feed(
        spark,
        "feed_manifest",
        *((entry_no, *entry) for entry_no, entry in enumerate(entries, 1)),
    )


def make_archive_host(spark, sources, **options):
    return ArchiveHost(feed(spark, "source_files", *sources.items()), **options)


def read_bronze_files(bronze_dir):
    paths = Path(bronze_dir).glob("[!_]*/*/*")
    return {
        str(path.relative_to(bronze_dir)): path.read_bytes().decode() for path in paths
    }


def test_ingest_writes_quoted_files_and_reports_status_per_entry(spark, tmp_path):
    sources = {
        "a.csv": '\ufeffA,B\r\n1,"x,\\"y"\r\n\r\nback\\,\nshort',
        "old.csv": "A\n0\n",
    }
    entries = [
        ("old.csv", "My Folder", "a.txt"),
        ("a.csv", "My Folder", "a.txt"),
        ("gone.csv", "My Folder", "a.txt"),
        ("a.csv", "..", "escaped.txt"),
        ("../manifest.json", "My Folder", "leak.txt"),
    ]
    manifest_json = json.dumps([dict(zip(ENTRY_FIELDS, entry)) for entry in entries])
    write_texts(tmp_path, {"manifest.json": manifest_json})
    base_url = Path(write_texts(tmp_path / "the host", sources)).as_uri()
    bronze_dir = tmp_path / "bronze layer"

    run = landing.ingest(
        spark, str(tmp_path / "manifest.json"), base_url, str(bronze_dir)
    )

    assert row_multiset(
        run.outcomes().select("entry_no", "status", "records")
    ) == row_multiset(
        [
            (1, "superseded", None),
            (2, "landed", 3),
            (3, "missing_source", None),
            (4, "invalid", None),
            (5, "missing_source", None),
        ]
    )
    expected_csv = '"A","B"\n"1","x,\\"y"\n"back\\\\",""\n"short"\n'
    assert read_bronze_files(bronze_dir) == {"My Folder/a.txt/part-00000": expected_csv}
    assert {path.name for path in tmp_path.iterdir()} == {
        "manifest.json",
        "the host",
        bronze_dir.name,
    }


def test_reruns_copy_only_new_and_reassigned_targets(spark, tmp_path):
    host = make_archive_host(spark, {"a": "A\n1\n", "b": "B\n2\n"})
    entries = [("a", "Kept", "a.txt"), ("a", "Moved", "x.txt")]
    extended_manifest_df = make_manifest(
        spark, *entries, ("b", "Moved", "x.txt"), ("b", "New", "b.txt")
    )
    landing.ingest_manifest(
        make_manifest(spark, *entries), host, str(tmp_path / "resumed")
    )
    initial_states = file_states(tmp_path / "resumed" / "Kept")

    landing.ingest_manifest(extended_manifest_df, host, str(tmp_path / "resumed"))
    assert file_states(tmp_path / "resumed" / "Kept") == initial_states
    landing.ingest_manifest(extended_manifest_df, host, str(tmp_path / "at once"))
    assert read_bronze_files(tmp_path / "resumed") == read_bronze_files(
        tmp_path / "at once"
    )

    states_before_rerun = file_states(tmp_path / "resumed")
    landing.ingest_manifest(extended_manifest_df, host, str(tmp_path / "resumed"))
    assert file_states(tmp_path / "resumed") == states_before_rerun


def test_empty_run_is_assigned_a_unique_run_number(spark, tmp_path):
    host = make_archive_host(spark, {"a": "A\n1\n2\n"})
    empty_run = landing.ingest_manifest(make_manifest(spark), host, str(tmp_path))
    landing.ingest_manifest(
        make_manifest(spark, ("a", "F", "a.txt")), host, str(tmp_path)
    )

    assert empty_run.copied().isEmpty()
    assert row_multiset(
        landing.get_ingestion_history(spark, str(tmp_path))
    ) == row_multiset([("F", 2, 1, 2)])


def test_fetch_records_deduplicates_urls_and_numbers_records_across_parts(
    spark, tmp_path
):
    host = RemoteHost(
        write_texts(tmp_path, {"a.csv": 'A,B\n1,"x,y"\n\n2\r\n,\n'}), part_bytes=4
    )
    urls_df = make_dataframe(
        spark, "rel_url string", [("a.csv",), ("a.csv",), ("gone.csv",)]
    )

    assert landing.fetch_records(urls_df, host).orderBy("record_no").collect() == [
        ("a.csv", 1, ["1", "x,y"], True),
        ("a.csv", 2, ["2"], False),
        ("a.csv", 3, ["", ""], True),
    ]


class FailingHost:
    """Host wrapper that simulates a partial download by dropping the second part of each file."""

    def __init__(self, host):
        self.find, self._host = host.find, host

    def fetch(self, sources_df, requests_df):
        return self._host.fetch(sources_df, requests_df).filter(col("part_no") != 1)


def test_partially_written_target_is_retried_on_next_run(spark, tmp_path):
    host = make_archive_host(
        spark, {"long": LONG_FILE, "short": "N\n1\n"}, part_records=40
    )
    manifest_df = make_manifest(
        spark, ("long", "F", "long.txt"), ("short", "F", "short.txt")
    )

    def collect_completed_targets():
        targets_df = files.get_completed_targets(spark, str(tmp_path))
        return row_multiset(targets_df.select("p_file_name", "run_no", "records"))

    landing.ingest_manifest(manifest_df, FailingHost(host), str(tmp_path))
    assert collect_completed_targets() == row_multiset([("short.txt", 1, 1)])

    landing.ingest_manifest(manifest_df, host, str(tmp_path))
    assert collect_completed_targets() == row_multiset(
        [("short.txt", 1, 1), ("long.txt", 2, 100)]
    )


def test_write_failure_raises_without_marking_target_completed(spark, tmp_path):
    (tmp_path / "Blocked").write_text("a file where the folder should be")
    manifest_df = make_manifest(spark, ("a", "Blocked", "a.txt"))

    with pytest.raises(PySparkException):
        landing.ingest_manifest(
            manifest_df, make_archive_host(spark, {"a": "A\n1\n"}), str(tmp_path)
        )

    assert files.get_completed_targets(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("kind", ["remote", "archive"])
def test_splitting_large_source_preserves_record_numbers(spark, tmp_path, kind):
    sources = {"long.csv": LONG_FILE, "short.csv": "N\n7\n"}
    hosts = {
        "remote": RemoteHost(write_texts(tmp_path / "host", sources), part_bytes=25),
        "archive": make_archive_host(spark, sources, part_records=9),
    }
    bronze_dir = str(tmp_path / "bronze")

    def collect_numbered_records():
        parts_df = files.read_bronze(spark, bronze_dir)
        records_df = files.explode_records(parts_df, "p_file_name")
        numbered_df = files.with_record_no(records_df, parts_df, ["p_file_name"])
        return row_multiset(numbered_df.select("record_no", "record"))

    landing.ingest_manifest(
        make_manifest(spark, ("long.csv", "F", "n.txt")), hosts[kind], bronze_dir
    )
    assert len(read_bronze_files(bronze_dir)) == 12
    assert all(
        text.startswith('"N"\n') for text in read_bronze_files(bronze_dir).values()
    )
    assert collect_numbered_records() == row_multiset(
        (number, f'"{number}"') for number in range(1, 101)
    )
    assert row_multiset(
        spark.read.csv(f"{bronze_dir}/F/n.txt", header=True)
    ) == row_multiset((str(n),) for n in range(1, 101))
    assert files.get_completed_targets(spark, bronze_dir).first().source_bytes == len(
        LONG_FILE
    )

    landing.ingest_manifest(
        make_manifest(spark, ("short.csv", "F", "n.txt")), hosts[kind], bronze_dir
    )
    assert collect_numbered_records() == row_multiset([(1, '"7"')])
    assert row_multiset(
        spark.read.csv(f"{bronze_dir}/F/n.txt", header=True)
    ) == row_multiset([("7",)])


def test_oversized_external_file_is_read_by_byte_range(spark, tmp_path):
    bronze_dir = write_texts(
        tmp_path, {"My Folder/long.txt": LONG_FILE, "My Folder/b.txt": "N\nb\n"}
    )

    parts_df = files.read_bronze(spark, bronze_dir, part_bytes=25)

    assert row_multiset(parts_df.select("p_file_name", "header")) == {
        ("long.txt", "N"): 12,
        ("b.txt", "N"): 1,
    }
    records_df = files.with_record_no(
        files.explode_records(parts_df, "p_file_name"), parts_df, ["p_file_name"]
    )
    assert row_multiset(records_df.select("record_no", "record")) == row_multiset(
        [(1, "b"), *((number, str(number)) for number in range(1, 101))]
    )


def test_source_with_many_targets_does_not_skew_partitions(spark):
    manifest_df = make_manifest(
        spark, *(("a", "F", f"{number}.txt") for number in range(400))
    )

    sizes = partition_sizes(
        landing.fetch_target_parts(
            manifest_df, make_archive_host(spark, {"a": LONG_FILE})
        )
    )

    assert sum(sizes) == 400
    assert max(sizes) <= 2 * 400 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("kind", ["remote", "archive"])
def test_target_metadata_is_fetched_without_shuffling_records(spark, tmp_path, kind):
    sources = {"long": LONG_FILE, "empty": ""}
    hosts = {
        "remote": RemoteHost(write_texts(tmp_path, sources), 25),
        "archive": make_archive_host(spark, sources),
    }
    manifest_df = make_manifest(
        spark, ("long", "F", "a"), ("long", "F", "b"), ("empty", "F", "c")
    )

    metadata_df = landing.fetch_target_metadata(manifest_df, hosts[kind])

    expected = [("a", "N", 100), ("b", "N", 100), ("c", None, 0)]
    assert row_multiset(
        metadata_df.select("p_file_name", "header", "record_count")
    ) == row_multiset(expected)
    assert "Exchange" not in get_physical_plan(
        hosts["archive"].outline(hosts["archive"].archive)
    )


def test_provenance_is_partitioned_by_load_date(spark, tmp_path):
    manifest_df = make_manifest(
        spark, ("a", "F", "a_20240105.txt"), ("a", "F", "undated.txt")
    )
    parts_df = landing.fetch_target_parts(
        manifest_df, make_archive_host(spark, {"a": "A\n1\n2\n"})
    )

    provenance_df = provenance.write_provenance(parts_df, str(tmp_path / "audit"))

    assert {path.name for path in (tmp_path / "audit").glob("load_date=*")} == {
        "load_date=2024-01-05",
        "load_date=__HIVE_DEFAULT_PARTITION__",
    }
    assert row_multiset(provenance_df.select("rel_url", "record")) == row_multiset(
        [("a", "1"), ("a", "2")] * 2
    )
