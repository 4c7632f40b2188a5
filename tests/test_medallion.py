"""End-to-end tests of the pipeline and CLI, from CSV files to the dashboard extract."""

import json
from datetime import date

import pytest

from spokehouse import cli
from spokehouse.sources import datasets
from spokehouse.sources.manifest import ENTRY_FIELDS
from tests.awkward_feeds import header
from tests.support import row_multiset, write_texts

# The product and territory are duplicated, and one sales record is deliberately malformed.
SOURCE_RECORDS = {
    datasets.SALES: "1/2/2023,,SO1,1,1,1,1,5\n1/3/2023,,SO2,9,9,9,1,1\nnever,,,,,,,\nbroken",
    datasets.RETURNS: "1/2/2023,1,1,2",
    datasets.PRODUCTS: "1,1,,Road Red,,,,,,4,10\n1,1,,Road Red,,,,,,4,10",
    datasets.SUBCATEGORIES: "1,Road,1",
    datasets.CATEGORIES: "1,Bikes",
    datasets.CUSTOMERS: "1,,Ana,Bo,,,,,,,,,",
    datasets.TERRITORIES: "1,North,Aland,East\n1,North,Aland,East",
    datasets.CALENDAR: "1/2/2023",
}
EXPECTED_SUMMARY = [
    (None, 1, 0, 0, 1, 1, 0, 0, 0, 0),
    (2023, 2, 1, 4, 2, 4, 2, 1, 2, 2),
]


def write_sources_and_manifest(folder, sources):
    """Write source files and their manifest; return the manifest path and the base URL."""
    entries = [
        dict(zip(ENTRY_FIELDS, (name, dataset.folder.replace("*", "2023"), name)))
        for name, (dataset, _) in sources.items()
    ]
    contents = {
        name: f"{header(dataset)}\n{lines}\n"
        for name, (dataset, lines) in sources.items()
    }
    write_texts(folder, {"manifest.json": json.dumps(entries), **contents})
    return str(folder / "manifest.json"), folder.as_uri()


@pytest.fixture
def sources():
    return {
        f"{dataset.name}.csv": (dataset, lines)
        for dataset, lines in SOURCE_RECORDS.items()
    }


def test_cli_runs_each_layer_in_sequence(spark, tmp_path, sources, capsys):
    manifest, base_url = write_sources_and_manifest(tmp_path / "host", sources)
    layers = ("bronze", "silver", "gold")
    bronze, silver, gold = (f"--{layer}={tmp_path / layer}" for layer in layers)
    source_args = [f"--manifest={manifest}", f"--base-url={base_url}"]

    cli.main(["ingest", *source_args, bronze])
    cli.main(["silver", bronze, silver])
    cli.main(["gold", silver, gold, "--namespace=commands"])
    cli.main(["load", *source_args, bronze, silver, gold, "--namespace=commands"])
    cli.main(["refresh", silver, gold, f"--output={tmp_path / 'extract'}"])
    cli.main(["measures", silver, gold])
    cli.main(["footprint", bronze, silver, gold, f"--output={tmp_path / 'footprint'}"])
    cli.main(["run", "yearly_quantity", f"--feeds={tmp_path / 'silver'}"])

    landed_bytes = (
        (tmp_path / "bronze" / "Sales 2023" / "sales.csv" / "part-00000").stat().st_size
    )
    footprint = row_multiset(spark.read.parquet(str(tmp_path / "footprint")))
    tables = [*tmp_path.glob("[bs]*/[!_]*"), *tmp_path.glob("gold/ext*")]
    assert row_multiset(row[:2] for row in footprint) == row_multiset(
        path.parts[-2:] for path in tables
    )
    sales_bytes, returns_bytes = (
        (tmp_path / "host" / name).stat().st_size
        for name in ("sales.csv", "returns.csv")
    )
    assert (
        "bronze",
        "Sales 2023",
        4,
        1,
        sales_bytes,
        1,
        landed_bytes,
        landed_bytes / sales_bytes,
    ) in footprint
    sizes = [
        path.stat().st_size for path in tmp_path.glob("gold/extsales_fact/*/*.parquet")
    ]
    fact_metrics = (
        4,
        2,
        sales_bytes + returns_bytes,
        len(sizes),
        sum(sizes),
        sum(sizes) / (sales_bytes + returns_bytes),
    )
    assert ("gold", "extsales_fact", *fact_metrics) in footprint
    stdout = capsys.readouterr().out
    assert "|2023|6 " in stdout
    for word in (
        "landed",
        "refused_records",
        "extsales_fact",
        "with_date",
        "kpi_summary",
    ):
        assert word in stdout
    assert row_multiset(spark.read.parquet(str(tmp_path / "extract"))) == row_multiset(
        [
            (date(2023, 1, 1), "Aland", "Bikes", 1, 1, 5, 2, 50, 30),
            (date(2023, 1, 1), None, None, 1, 1, 1, 0, 0, 0),
            (None, None, None, 0, 0, 0, 0, 0, 0),
        ]
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("silver --bronze={root}/typo --silver={root}/silver", "no bronze root"),
        (
            "ingest --manifest={root}/ok.json --base-url={root}/typo --bronze={root}/b",
            "no source",
        ),
        (
            "ingest --manifest={root}/bad.json --base-url={root} --bronze={root}/b",
            "not a JSON",
        ),
        ("run customer_count --feeds={root} --output={root}", "already exists"),
    ],
)
def test_cli_exits_before_writing_on_invalid_input(spark, tmp_path, command, complaint):
    write_texts(tmp_path, {"ok.json": "[]", "bad.json": "[,]"})

    with pytest.raises(SystemExit, match=complaint):
        cli.main(command.format(root=tmp_path).split())

    assert {path.name for path in tmp_path.iterdir()} == {"ok.json", "bad.json"}


def test_cli_lists_and_runs_named_jobs(spark, awkward_feeds, capsys):
    cli.main(["jobs"])
    assert "Count the customer accounts." in capsys.readouterr().out

    cli.main(["run", "customer_count", f"--feeds={awkward_feeds}"])
    assert "|41 " in capsys.readouterr().out
