"""Tests for the daily load, which must be incremental, resumable and match a full build."""

import json
from datetime import date

import pytest
from spokehouse.gold.build import read_gold
from spokehouse.gold.star import FACT_ID
from spokehouse.silver.build import read_quarantine, read_silver, write_silver
from spokehouse.silver.incremental import load_new_files
from spokehouse.sources.datasets import RETURNS, SALES, TERRITORIES
from spokehouse.sources.manifest import ENTRY_FIELDS
from tests.awkward_feeds import header
from tests.support import row_multiset, feed, write_texts

# The short records are intentionally malformed. One sale is duplicated across two files.
SOURCES = {
    "2022.csv": (SALES, "6/1/2022,,SO1,1,1,1,1,5\nshort"),
    "other.csv": (SALES, "6/1/2023,,SO2,1,1,1,1,2"),
    "wrong.csv": (SALES, "6/1/2023,,SO2,1,1,1,1,2\n7/1/2023,,SO3,1,1,1,1,99\nbroken"),
    "mended.csv": (SALES, "1/1/2023,,SO3,1,1,1,1,9"),
    "returns.csv": (RETURNS, "never,1,1,1"),
    "regions.csv": (TERRITORIES, "1,North,Aland,East"),
}
FIRST_DAY_MANIFEST = [
    ("2022.csv", "Sales 2022", "a"),
    ("other.csv", "Sales 2023", "a"),
    ("wrong.csv", "Sales 2023", "b"),
]
SECOND_DAY_MANIFEST = [
    ("mended.csv", "Sales 2023", "b"),
    ("returns.csv", "Returns", "a"),
    ("regions.csv", "Territories", "a"),
]
EXPECTED_FACT_ROWS = [
    (1, date(2022, 6, 1), 5, "a", 1),
    (2, date(2023, 6, 1), 2, "a", 1),
    (5, None, -1, "a", 2),
    (6, date(2023, 1, 1), 9, "b", 2),
]


@pytest.fixture
def outside(tmp_path):
    """Write the source files and return (manifest path, base URL) for each of the two days."""
    file_contents = {
        name: f"{header(dataset)}\n{lines}\n"
        for name, (dataset, lines) in SOURCES.items()
    }
    for day, entries in enumerate(
        [FIRST_DAY_MANIFEST, FIRST_DAY_MANIFEST + SECOND_DAY_MANIFEST]
    ):
        file_contents[f"{day}.json"] = json.dumps(
            [dict(zip(ENTRY_FIELDS, entry)) for entry in entries]
        )
    base_url = write_texts(tmp_path / "host", file_contents)
    return [(f"{base_url}/{day}.json", base_url) for day in range(2)]


def read_fact_rows(spark):
    fact_df = spark.table("daily.extsales_fact")
    return row_multiset(
        fact_df.select(
            FACT_ID, "transaction_date", "net_quantity", "p_file_name", "run_no"
        )
    )


def test_rejects_append_to_table_without_file_lineage(spark, tmp_path):
    write_silver(feed(spark, SALES), SALES, str(tmp_path / "silver"))
    with pytest.raises(FileExistsError, match="not written by the daily load"):
        load_new_files(spark, str(tmp_path), str(tmp_path / "silver"))
