"""Command-line interface for running routine jobs against a warehouse."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxgap.analytics.dashboard import ALL, Filters
from rxgap.plans import publish, reports, sharing, staging
from rxgap.plans.database import load_database
from rxgap.plans.monitoring import run_monitoring, standard_checks
from rxgap.plans.refresh import refresh_from_archives
from rxgap.schemas import BASE_TABLES, PRODUCT_DATASET, SHORTAGE_DATASET, STAGED_SCHEMAS
from rxgap.session import build_session
from rxgap.sources.archives import read_archive_files
from rxgap.sources.csv_files import write_csv
from rxgap.sources.jdbc import Database
from rxgap.sources.warehouse import Warehouse

# Credentials come from the environment, so that they stay out of process lists and shell histories.
CREDENTIAL_VARIABLES = {"user": "RXGAP_DB_USER", "password": "RXGAP_DB_PASSWORD"}

SHOWN_ROWS = 100

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Exceptions from a failed job propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxgap").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    return args.run(Warehouse(spark, args.warehouse), args) or 0


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild all tables and views from zipped exports. Both datasets must have a readable archive."""
    refresh_from_archives(
        warehouse, _list_export_files(warehouse, args), args.run_id, strict=args.strict
    )


def _stage_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clean zipped exports and write the four staging CSV datasets to a folder that load-csv can read."""
    staging.stage_archives(
        warehouse, _list_export_files(warehouse, args), _staging_paths(args)
    )


def _load_csv(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the base tables with the four staging CSV files in a folder, and enrich them."""
    staging.load_csv_files(warehouse, _staging_paths(args))
    publish.publish_enriched(warehouse)


def _load_database(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Copy the base tables into a relational database."""
    snapshot = warehouse.snapshot()
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    load_database(
        {name: snapshot.read(name) for name in BASE_TABLES},
        Database(args.url, credentials),
    )


def _enrich(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the enriched table and its views. Run this after a merge into the base tables."""
    publish.publish_enriched(warehouse)


def _share(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Register the tables and views in the Spark catalog so that other sessions can query them."""
    sharing.publish_to_catalog(warehouse, args.database)


def _analyze(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the ten standard analyses and save the results."""
    _show(reports.analysis_report(warehouse, args.as_of))


def _monitor(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run all checks and write the monitoring report. Exits with 1 if a check fails."""
    report = run_monitoring(warehouse, standard_checks(args.as_of))
    print(report.page)
    return 0 if report.passed else 1


def _overview(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Save the overview dashboard's panels and its CSV download."""
    _show(reports.overview_dashboard(warehouse, args.as_of))


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Save the filterable dashboard's panels for the given filters."""
    filters = Filters(
        **{field.name: getattr(args, field.name) for field in fields(Filters)}
    )
    _show(reports.filter_dashboard(warehouse, filters, args.as_of))


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL over the published tables and views."""
    result = publish.run_query(
        warehouse.snapshot(), args.statement, dict(args.param), args.collation
    )
    if args.csv:
        write_csv(result, args.csv)
    else:
        _show(result)


def _list_export_files(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    product_files = read_archive_files(warehouse.spark, args.products, PRODUCT_DATASET)
    return product_files.unionByName(
        read_archive_files(warehouse.spark, args.shortages, SHORTAGE_DATASET)
    )


def _staging_paths(args: argparse.Namespace) -> dict[str, str]:
    return {dataset: f"{args.folder}/{dataset}.csv" for dataset in STAGED_SCHEMAS}


def _show(result: DataFrame) -> None:
    result.show(SHOWN_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rxgap", description="Medicine shortage analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("warehouse", help="the folder of the warehouse")
        if with_as_of:
            command.add_argument(
                "--as-of",
                type=date.fromisoformat,
                help="the reporting day; today by default",
            )
        return command

    refresh = add_command("refresh", _refresh)
    stage = add_command("stage-csv", _stage_csv)
    for command in (refresh, stage):
        command.add_argument(
            "--products",
            required=True,
            help="zipped product exports: a file, folder or glob",
        )
        command.add_argument(
            "--shortages",
            required=True,
            help="zipped shortage exports: a file, folder or glob",
        )
    stage.add_argument(
        "folder", help="where to write; it must not hold staged data yet"
    )
    refresh.add_argument(
        "--run-id",
        help="a name under which a failed run on the same files can be resumed",
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable archive instead of listing it",
    )
    add_command("load-csv", _load_csv).add_argument(
        "folder", help=f"holds {'.csv, '.join(STAGED_SCHEMAS)}.csv"
    )
    url_help = f"the JDBC URL; credentials are read from {' and '.join(CREDENTIAL_VARIABLES.values())}"
    add_command("load-database", _load_database).add_argument("url", help=url_help)
    add_command("enrich", _enrich)
    add_command("share", _share).add_argument(
        "database", help="the catalog database to name them in"
    )
    add_command("analyze", _analyze, with_as_of=True)
    add_command("monitor", _monitor, with_as_of=True)
    add_command("overview", _overview, with_as_of=True)
    dashboard = add_command("dashboard", _dashboard, with_as_of=True)
    dashboard.add_argument("--all-statuses", dest="only_current", action="store_false")
    for name in ("--company", "--route", "--dosage-form", "--category"):
        dashboard.add_argument(name, default=ALL)
    sql = add_command("sql", _sql)
    sql.add_argument(
        "statement", help="the SQL text, with :name markers for parameters"
    )
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    sql.add_argument(
        "--collation", help="how texts compare, such as UTF8_LCASE; exactly by default"
    )
    sql.add_argument(
        "--csv",
        metavar="FOLDER",
        help="write all rows to this new folder instead of showing them",
    )
    return parser
