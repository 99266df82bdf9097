"""Run the lake's jobs and queries from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlake.catalog import QUERIES
from orderlake.periods import to_naive_utc
from orderlake.plans import audit, maintenance
from orderlake.plans.erasure import erase_expired_customers
from orderlake.plans.increment import run_increment
from orderlake.plans.layout import Lake
from orderlake.plans.run import run_lake
from orderlake.session import create_session
from orderlake.sources.writers import write_parquet
from orderlake.streaming.run import stream_lake
from orderlake.streaming.runner import StreamRun


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session; any failure exits the process with an error."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    with create_session() as spark:
        arguments.action(spark, arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for action in (_run, _stream, _audit, _maintain, _erase):
        command = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        command.add_argument("root", help="the lake's root folder")
        command.set_defaults(action=action)
    run, stream, erase = (commands.choices[name] for name in ("run", "stream", "erase"))
    for command in (run, stream, erase):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, help="UTC; by default now"
        )
    erase.add_argument(
        "--retention-days", type=int, required=True, help="since the last order"
    )
    run.add_argument(
        "--incremental", action="store_true", help="load only newly landed files"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when all landed files are loaded"
    )

    commands.add_parser("list", help="List the packaged queries.")
    query = commands.add_parser("query", help=_query.__doc__)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder that holds the archived tables")
    query.add_argument(
        "--output", help="a new Parquet folder; by default the top rows are shown"
    )
    query.set_defaults(action=_query)
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load the landing files through bronze and silver into the golden tables."""
    run_pipeline = run_increment if arguments.incremental else run_lake
    run_pipeline(
        spark, arguments.root, arguments.run_time or datetime.now(timezone.utc)
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream landing files through all layers as they arrive."""
    stream_run = StreamRun(f"{arguments.root}/checkpoint", arguments.once)
    stream_lake(
        spark, arguments.root, stream_run, arguments.run_time
    ).awaitTermination()


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Delete customers past the retention period, and their orders, from all tables."""
    run_date = to_naive_utc(arguments.run_time or datetime.now(timezone.utc)).date()
    erase_expired_customers(
        Lake.at(spark, arguments.root), run_date, arguments.retention_days
    )


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show row counts, column types and null counts for every layer."""
    audit_df = audit.column_audit(Lake.at(spark, arguments.root))
    audit_df.orderBy("table_name", "column_name").show(audit_df.count(), truncate=False)


def _maintain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Remove duplicate order headers from golden sales and compact its small files."""
    golden = Lake.at(spark, arguments.root).golden_sales
    removed = (
        maintenance.repair_repeated_headers(golden).agg(F.sum("removed")).first()[0]
    )
    files_before = maintenance.compact(golden).agg(F.sum("files")).first()[0]
    files_after = maintenance.file_inventory(golden).agg(F.sum("files")).first()[0]
    print(
        f"removed {removed or 0} repeated rows; merged {files_before} files into {files_after}"
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a packaged query on a folder of archived tables."""
    result = QUERIES[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        write_parquet(result, arguments.output)
    else:
        result.show()
