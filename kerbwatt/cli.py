"""Forecast public home-charging demand, and keep the tables and map layers around it up to date."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbwatt.assumptions import DEFAULT, Assumptions
from kerbwatt.plans.extracts import load_extracts
from kerbwatt.plans.forecast import run_forecast
from kerbwatt.plans.publish import MAP_YEARS, ReleaseStore, get_layer_builders
from kerbwatt.plans.refresh import RevisableForecast
from kerbwatt.queries import get_query_catalog
from kerbwatt.session import build_session
from kerbwatt.sources import csv_files
from kerbwatt.sources.ingest import ingest_registers
from kerbwatt.sources.inputs import Inputs
from kerbwatt.sources.schemas import POPULATION
from kerbwatt.sources.store import TableStore
from kerbwatt.streaming import jobs
from kerbwatt.streaming.deliveries import Deliveries

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

PLAIN_STREAMS = {
    "outlets": jobs.current_outlets,
    "registrations": jobs.monthly_registrations,
}
ROAD_STREAMS = {"grid-traffic": jobs.grid_traffic, "road-load": jobs.electric_road_load}


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the five register extracts and store them as clean tables."""
    return ingest_registers(
        Inputs(spark, args.input, args.column_names), TableStore(spark, args.output)
    )


def load_fleet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest the extracts, and store the household fleet beside the registers."""
    return load_extracts(
        spark, args.input, args.column_names, args.output, args.assumptions
    )


def import_lookups(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the four lookups from a folder of CSV files."""
    return csv_files.import_lookups(args.input, TableStore(spark, args.output))


def export_lookups(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four lookups as CSV files for editing."""
    csv_files.export_lookups(Inputs(spark, args.input), args.output)


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the forecast, store it and export it as CSV."""
    return run_forecast(
        Inputs(spark, args.input), TableStore(spark, args.output), args.assumptions
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the map's layers as one release."""
    layers = get_layer_builders(
        Inputs(spark, args.input), args.assumptions, tuple(args.years)
    )
    return ReleaseStore(spark, args.output).publish(layers)


def start_revisions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a forecast that can follow revisions of the population."""
    stored = RevisableForecast(spark, args.output, args.assumptions)
    stored.start(Inputs(spark, args.input))
    return stored.forecast.read()


def revise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a CSV file of revised population figures into such a forecast."""
    stored = RevisableForecast(spark, args.output, args.assumptions)
    stored.revise(csv_files.read_csv(spark, args.input, POPULATION))
    return stored.forecast.read().filter("revised = 1")


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a streamed table up to date with a folder of deliveries."""
    deliveries = Deliveries(
        spark, args.input, args.files_per_batch, args.state_partitions
    )
    if args.table in PLAIN_STREAMS:
        return PLAIN_STREAMS[args.table](deliveries, args.output)
    road_links = Inputs(spark, args.network)["road_links"]
    return ROAD_STREAMS[args.table](
        deliveries, road_links, args.output, args.assumptions.roads
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query and store its rows as results/NAME.parquet."""
    run = get_query_catalog()[args.name]
    accepted = list(inspect.signature(run).parameters)[2:]
    common = {"output_dir": args.output, "assumptions": args.assumptions}
    if unknown := [
        name for name, _ in args.option if name not in accepted or name in common
    ]:
        raise ValueError(f"{args.name} has no option named {', '.join(unknown)}")
    options = {
        name: value for name, value in common.items() if name in accepted
    } | dict(args.option)
    return TableStore(spark, f"{args.output}/results").replace(
        args.name, run(spark, args.input, **options)
    )


def option(text: str) -> tuple[str, object]:
    """``NAME=VALUE``, where the value is JSON or an ISO date."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, date.fromisoformat(value)


def read_assumptions(path: str) -> Assumptions:
    """The default assumptions with the changes that a JSON file holds."""
    try:
        return DEFAULT.changed(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def read_column_names(path: str) -> dict[str, dict[str, str]]:
    """For each register in a JSON file, the map from the extract's column names to the table's."""
    try:
        return {
            table: dict(names)
            for table, names in dict(
                json.loads(Path(path).read_text(encoding="utf-8"))
            ).items()
        }
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def describe_queries() -> str:
    """Each query's name and purpose."""
    return "\n".join(
        f"{name:34}{inspect.getdoc(run).splitlines()[0]}"
        for name, run in get_query_catalog().items()
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line."""
    parser = argparse.ArgumentParser(prog="kerbwatt", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, reads: str, **first: dict) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name, details in first.items():
            command.add_argument(name, **details)
        command.add_argument("input", help=reads)
        command.add_argument("output", help="folder to write to")
        command.add_argument(
            "--master", help="Spark master, when not run by spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=10, metavar="ROWS", help="result rows to print"
        )
        command.set_defaults(run=run)
        return command

    tables = "folder of input tables"
    ingesting = add(ingest, "folder of register extracts")
    loading = add(load_fleet, "folder of register extracts")
    add(import_lookups, "folder of CSV files")
    add(export_lookups, tables)
    forecasting = add(forecast, tables)
    publishing = add(publish, tables)
    starting = add(start_revisions, tables)
    revising = add(revise, "CSV file of revised population rows")
    streaming = add(
        stream,
        "folder of delivered files",
        table={"choices": [*PLAIN_STREAMS, *ROAD_STREAMS]},
    )
    querying = add(
        query, tables, name={"choices": list(get_query_catalog()), "metavar": "NAME"}
    )

    for command in (ingesting, loading):
        command.add_argument(
            "--column-names",
            type=read_column_names,
            metavar="FILE",
            help='JSON: {"vehicles": {"theirs": "ours"}}',
        )
    for command in (
        loading,
        forecasting,
        publishing,
        starting,
        revising,
        streaming,
        querying,
    ):
        command.add_argument(
            "--assumptions",
            type=read_assumptions,
            default=DEFAULT,
            metavar="FILE",
            help="JSON file of changes",
        )
    querying.add_argument(
        "--option",
        type=option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as year=2040",
    )
    publishing.add_argument(
        "--years", type=int, nargs=2, default=MAP_YEARS, help="the two years to compare"
    )
    streaming.add_argument(
        "--network",
        metavar="FOLDER",
        help="folder with road_links, for the road tables",
    )
    streaming.add_argument(
        "--files-per-batch", type=int, default=Deliveries.files_per_batch
    )
    streaming.add_argument(
        "--state-partitions",
        type=int,
        help="fixed by the first run; about one per core",
    )

    commands.add_parser("queries", help="List the queries.").set_defaults(
        text=describe_queries()
    )
    defaults = json.dumps(asdict(DEFAULT), indent=2, default=str)
    commands.add_parser(
        "assumptions", help="Print the default assumptions as JSON."
    ).set_defaults(text=defaults)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "text" in args:
        print(args.text)
        return 0
    if args.run is stream and args.table in ROAD_STREAMS and not args.network:
        parser.error(f"{args.table} needs --network")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kerbwatt").setLevel(logging.INFO)
    try:
        rows = args.run(spark or build_session(args.master), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"kerbwatt: {error}", file=sys.stderr)
        return 1
    if rows is not None and args.show:
        rows.show(args.show, truncate=100)
    return 0
