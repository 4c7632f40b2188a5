"""Command-line interface for running a single layer, the full pipeline or a named job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from spokehouse.bronze.landing import ingest
from spokehouse.dashboard.extract import refresh_extract
from spokehouse.dashboard.serving import unpivot_reports, build_gold_reports
from spokehouse.gold.build import GoldMismatchError, build_gold
from spokehouse.gold.self_service import publish_analyst_views
from spokehouse.gold.views import DEFAULT_NAMESPACE
from spokehouse.plans.medallion import run_daily_load, run_load
from spokehouse.quality.footprint import storage_footprint
from spokehouse.session import build_session
from spokehouse.silver.build import build_silver, summarize_silver
from spokehouse.silver.incremental import load_new_files
from spokehouse.sources import storage, tables
from spokehouse.sources.lake import Lake
from spokehouse.sources.manifest import ManifestError

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = "bronze silver gold reports dashboard quality analytics models".split()
_OPTIONS = {
    "--manifest": {"required": True, "help": "JSON manifest, or a folder of its pages"},
    "--base-url": {
        "required": True,
        "help": "address under which the source files are served",
    },
    "--bronze": {"required": True, "help": "root of the bronze layer"},
    "--silver": {"required": True, "help": "root of the silver layer"},
    "--gold": {"required": True, "help": "root of the gold layer"},
    "--feeds": {"required": True, "help": "folder of Parquet feeds, or a silver root"},
    "--namespace": {
        "default": DEFAULT_NAMESPACE,
        "help": "catalog namespace of the gold layer",
    },
    "--mode": {
        "choices": get_args(tables.WriteMode),
        "default": "ignore",
        "help": "keep finished tables (the default) or replace them",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; otherwise it is printed"
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module, keyed by name."""
    modules = (import_module(f"spokehouse.{package}.jobs") for package in _JOB_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it to the output path."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        if args.output and storage.exists(spark, args.output):
            raise FileExistsError(f"{args.output} already exists")
        result = args.run(spark, args)
    except (
        FileExistsError,
        FileNotFoundError,
        GoldMismatchError,
        ManifestError,
    ) as error:
        raise SystemExit(f"spokehouse: {error}") from error
    if args.output:
        tables.write_table(result, args.output)
    else:
        result.show(50, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the files listed in a manifest and report each entry's status."""
    return (
        ingest(spark, args.manifest, args.base_url, args.bronze)
        .outcomes()
        .orderBy("entry_no")
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the eight silver tables from the bronze layer."""
    build_silver(spark, args.bronze, args.silver, args.mode)
    return summarize_silver(spark, args.bronze, args.silver)


def _silver_append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load new and replaced bronze files into silver."""
    return (
        load_new_files(spark, args.bronze, args.silver).summary().orderBy("table_name")
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the star schema over silver, then materialize and validate it."""
    publish_analyst_views(spark, args.silver, args.namespace)
    return build_gold(spark, args.silver, args.gold, args.namespace, args.mode)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the ingest, silver and gold stages in order, skipping completed work."""
    lake = Lake(args.bronze, args.silver, args.gold)
    summary = run_load(
        spark, args.manifest, args.base_url, lake, args.namespace, args.mode
    )
    return summary.orderBy("year")


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load a manifest's new and replaced files through all three layers."""
    lake = Lake(args.bronze, args.silver, args.gold)
    result = run_daily_load(spark, args.manifest, args.base_url, lake, args.namespace)
    print(f"gold lagged silver by {result.gold_lag} load(s) and is now up to date")
    return result.silver.summary().orderBy("table_name")


def _measures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute all dashboard measures from the gold tables."""
    return unpivot_reports(build_gold_reports(spark, args.silver, args.gold))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard extract from the gold tables."""
    return refresh_extract(spark, args.silver, args.gold)


def _footprint(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report file counts and sizes per table in all three layers, alongside their sources."""
    lake = Lake(args.bronze, args.silver, args.gold)
    return storage_footprint(spark, lake).orderBy("layer", "table_name")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named job over a folder of Parquet feeds or over the silver layer."""
    return discover_jobs()[args.job](spark, args.feeds)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for option in [*options.split(), "--output"]:
            command.add_argument(option, **_OPTIONS[option])
        return command

    add_command("ingest", _ingest, "--manifest --base-url --bronze")
    add_command("silver", _silver, "--bronze --silver --mode")
    add_command("silver-append", _silver_append, "--bronze --silver")
    add_command("gold", _gold, "--silver --gold --namespace --mode")
    add_command(
        "load",
        _load,
        "--manifest --base-url --bronze --silver --gold --namespace --mode",
    )
    add_command(
        "daily", _daily, "--manifest --base-url --bronze --silver --gold --namespace"
    )
    add_command("measures", _measures, "--silver --gold")
    add_command("refresh", _refresh, "--silver --gold")
    add_command("footprint", _footprint, "--bronze --silver --gold")
    add_command("run", _run, "--feeds").add_argument(
        "job", choices=discover_jobs(), metavar="job"
    )
    subparsers.add_parser("jobs", help="List the named jobs.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
