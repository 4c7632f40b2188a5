"""Tests for loading silver tables from bronze folders. All malformed records are synthetic."""

import logging
from datetime import date

import pytest

from spokehouse.silver import build, compaction, control_totals
from spokehouse.silver.refine import refine
from spokehouse.sources import tables
from spokehouse.sources.datasets import DATASETS, RETURNS, SALES
from spokehouse.sources.feeds import FeedReader
from tests.awkward_feeds import header
from tests.support import row_multiset, feed, file_states, write_texts

BRONZE_FILES = {
    "Sales 2023/a.txt": (
        f"{header(SALES)}\n1/2/2023,never,SO1,1,2,3,1,5\n,,SO2,one,2,3,x,5\nshort\n"
    ),
    "Sales 2024/b.txt": f"{header(SALES).lower()}\r\n1/2/2024,,,,,,,\r\n",
    "Sales 2024/swapped.txt": "StockDate,OrderDate\n1/1/2024,1/2/2024\n",
    "Salesroom/c.txt": f"{header(SALES)}\n1/2/2023,,SO9,1,2,3,1,5\n",
    "Returns/r.txt": f"{header(RETURNS)}\n1/3/2023,3,1,1\n",
}


@pytest.fixture
def roots(tmp_path):
    return write_texts(tmp_path / "bronze", BRONZE_FILES), str(tmp_path / "silver")


def test_every_record_is_loaded_or_quarantined_with_raw_text(spark, roots, caplog):
    bronze, silver = roots

    with caplog.at_level(logging.ERROR):
        build.load_dataset(spark, bronze, silver, SALES)

    assert row_multiset(build.read_silver(spark, silver, SALES)) == row_multiset(
        [
            (date(2023, 1, 2), None, "SO1", 1, 2, 3, 1, 5),
            (date(2024, 1, 2), *[None] * 7),
        ]
    )
    assert row_multiset(build.read_quarantine(spark, silver, [SALES])) == row_multiset(
        [
            ("Sales 2023", "a.txt", 2, "bad_number", "ProductKey", ",,SO2,one,2,3,x,5"),
            ("Sales 2023", "a.txt", 3, "field_count", None, "short"),
            ("Sales 2024", "swapped.txt", 1, "header", None, "1/1/2024,1/2/2024"),
        ]
    )
    assert "1 file(s) with an unexpected header" in caplog.text
    errors = spark.read.parquet(f"{silver}/_header_errors/sales")
    assert row_multiset(errors.select("p_file_name", "drift")) == row_multiset(
        [("swapped.txt", "changed")]
    )


def test_load_with_malformed_records_reads_each_bronze_file_once(
    spark, roots, monkeypatch
):
    parts_read = spark.sparkContext.accumulator(0)
    read_bronze = build.read_bronze

    def count_parts(batches):
        for batch in batches:
            parts_read.add(len(batch))
            yield batch

    def read_and_count(*args):
        parts = read_bronze(*args)
        return parts.mapInArrow(count_parts, parts.schema)

    monkeypatch.setattr(build, "read_bronze", read_and_count)
    build.load_dataset(spark, *roots, SALES)
    assert parts_read.value == 3


def test_warns_when_existing_table_differs_from_feed(
    spark, awkward_feeds, empty_feeds, tmp_path, caplog
):
    for folder, expected_warnings in (
        (awkward_feeds, 0),
        (awkward_feeds, 0),
        (empty_feeds, 1),
        (empty_feeds, 2),
    ):
        build.silver_from_feeds(FeedReader(spark, folder), str(tmp_path), [RETURNS])
        assert (
            caplog.text.count("silver returns differs from its feed")
            == expected_warnings
        )


@pytest.mark.parametrize("records, refused", [("", 0), ("1,2\n", 1)])
def test_logs_unexpected_header_even_if_no_rows_load(
    spark, tmp_path, caplog, records, refused
):
    bronze = write_texts(
        tmp_path / "bronze", {"Returns/r.txt": f"Some,Other\n{records}"}
    )
    silver = str(tmp_path / "silver")

    assert build.load_dataset(spark, bronze, silver, RETURNS)

    assert build.read_silver(spark, silver, RETURNS).isEmpty()
    assert build.read_quarantine(spark, silver, [RETURNS]).count() == refused
    assert "1 file(s) with an unexpected header" in caplog.text


def test_rerun_skips_completed_tables_except_in_overwrite_mode(spark, roots, tmp_path):
    bronze, silver = roots
    build.load_dataset(spark, bronze, silver, RETURNS)
    before = file_states(build.silver_path(silver, RETURNS))
    write_texts(
        tmp_path,
        {"silver/sales/_STARTED": "{}", "silver/sales/part-0.parquet": "cut off"},
    )
    write_texts(tmp_path, {"bronze/Returns/new.txt": BRONZE_FILES["Returns/r.txt"]})

    written = build.build_silver(spark, bronze, silver)

    assert written == [dataset.name for dataset in DATASETS if dataset != RETURNS]
    assert file_states(build.silver_path(silver, RETURNS)) == before
    assert build.read_silver(spark, silver, SALES).count() == 2
    assert build.build_silver(spark, bronze, silver) == []

    assert build.load_dataset(spark, bronze, silver, RETURNS, "overwrite")
    assert build.read_silver(spark, silver, RETURNS).count() == 2


def test_recovers_from_interruption_between_table_and_quarantine_writes(spark, roots):
    bronze, silver = roots
    build.write_silver(feed(spark, SALES, {"order_number": "SO7"}), SALES, silver)

    assert not build.load_dataset(spark, bronze, silver, SALES)
    assert build.read_silver(spark, silver, SALES).first().order_number == "SO7"
    assert build.read_quarantine(spark, silver, [SALES]).count() == 3


def test_write_silver_respects_ignore_and_overwrite_modes(spark, tmp_path):
    first_record = {"return_date": "1/3/2023", "return_quantity": None}
    two_row_df = feed(
        spark, RETURNS, first_record, {"return_date": "soon", "return_quantity": 2}
    )

    def write(df, mode):
        written = build.write_silver(df, RETURNS, str(tmp_path), mode)
        stored = build.read_silver(spark, str(tmp_path), RETURNS)
        return written, *control_totals.compute_returns_totals(stored).first()

    assert write(feed(spark, RETURNS, first_record), "ignore") == (
        True,
        1,
        0,
        date(2023, 1, 3),
    )
    assert write(two_row_df, "ignore") == (False, 1, 0, date(2023, 1, 3))
    assert write(two_row_df, "overwrite") == (True, 2, 2, date(2023, 1, 3))


@pytest.mark.parametrize("files, expected_files", [(None, 1), (3, 3)])
def test_in_place_compaction_preserves_rows(
    spark, awkward_feeds, tmp_path, files, expected_files
):
    path = str(tmp_path / "sales")
    sales = refine(
        FeedReader(spark, awkward_feeds).sales, SALES, "feed_folder", "load_date"
    )
    fragmented = tables.write_and_reload(sales.repartition(12), path)

    compacted = compaction.compact(fragmented, path, files)

    assert len(compacted.inputFiles()) == expected_files
    assert row_multiset(compacted) == row_multiset(sales)
    assert row_multiset(control_totals.compute_sales_totals(compacted)) == row_multiset(
        control_totals.compute_sales_totals(sales)
    )
