"""The two scheduled commands: ``monitor`` and ``send-report``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from keelwatch.jobs.monitor import EmptyViewPolicy, run_cycle
from keelwatch.jobs.report import send_report
from keelwatch.jobs.state import LOG, SNAPSHOT
from keelwatch.plans.gates import GatePolicy
from keelwatch.plans.report import REPORT_TITLE
from keelwatch.plans.view import shipment_view
from keelwatch.session import get_or_create_session
from keelwatch.sources.archive import archive_polls
from keelwatch.sources.locations import CATALOG, open_sources, open_store


def add_state_argument(parser: argparse.ArgumentParser) -> None:
    """Add ``--state``."""
    parser.add_argument(
        "--state", required=True, help="folder or JDBC URL of the monitor's state"
    )


def add_sources_argument(parser: argparse.ArgumentParser) -> None:
    """Add ``--sources``."""
    help_text = f"folder or JDBC URL of the source tables, or {CATALOG}"
    parser.add_argument("--sources", required=True, help=help_text)


def add_cycle_arguments(parser: argparse.ArgumentParser) -> None:
    """Add ``--sources``, ``--mapping`` and ``--policy``."""
    add_sources_argument(parser)
    parser.add_argument(
        "--mapping",
        type=lambda path: json.loads(Path(path).read_text("utf-8")),
        help="JSON file with the sources' own table and column names",
    )
    parser.add_argument(
        "--policy",
        type=GatePolicy,
        choices=list(GatePolicy),
        default=GatePolicy.AS_WRITTEN,
        help="which changes reach the log (default: %(default)s)",
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, start Spark and run the chosen command."""
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keelwatch").setLevel(logging.INFO)
    arguments.run(get_or_create_session(), arguments)


def _cmd_monitor(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sources = open_sources(spark, arguments.sources, arguments.mapping)
    store = open_store(spark, arguments.state)
    run_cycle(
        store,
        shipment_view(sources),
        sources.movements,
        arguments.at,
        cycle_id=arguments.cycle_id,
        policy=arguments.policy,
        on_empty=arguments.on_empty,
        documents_dir=arguments.documents,
    )
    if arguments.archive:
        archive_polls(store.read(SNAPSHOT), arguments.archive)


def _cmd_send_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = open_store(spark, arguments.state)
    export = send_report(
        store.read(LOG),
        store,
        arguments.exports,
        arguments.at,
        title=arguments.title,
        recipients=arguments.to,
        file_format=arguments.format,
        formatted=arguments.formatted,
    )
    print(export.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    monitor_parser = subparsers.add_parser(
        "monitor", help="compare open shipments with the last snapshot"
    )
    monitor_parser.set_defaults(run=_cmd_monitor)
    add_cycle_arguments(monitor_parser)
    monitor_parser.add_argument(
        "--cycle-id", type=int, help="default: the last cycle's id plus 1"
    )
    monitor_parser.add_argument(
        "--documents", help="folder that receives the change sets as JSON"
    )
    monitor_parser.add_argument(
        "--archive", help="folder that keeps every poll, each in a partition"
    )
    monitor_parser.add_argument(
        "--on-empty",
        type=EmptyViewPolicy,
        choices=list(EmptyViewPolicy),
        default=EmptyViewPolicy.SKIP,
        help="what a view without rows does to the log (default: %(default)s)",
    )

    report_parser = subparsers.add_parser(
        "send-report", help="export the report and mark it as sent"
    )
    report_parser.set_defaults(run=_cmd_send_report)
    report_parser.add_argument(
        "--exports", required=True, help="folder that receives the exports"
    )
    report_parser.add_argument("--title", default=REPORT_TITLE)
    report_parser.add_argument(
        "--to", nargs="+", default=[], help="recipients to name in the label"
    )
    report_parser.add_argument("--format", choices=["csv", "parquet"], default="csv")
    report_parser.add_argument(
        "--formatted",
        action="store_true",
        help="export the sheet with widths, colours and folds",
    )

    for subparser in (monitor_parser, report_parser):
        add_state_argument(subparser)
        subparser.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now().replace(microsecond=0),
            help="office time of this run; a retry passes the same one (default: now)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``monitor`` or ``send-report``. Any other command is rejected."""
    run_command(_build_parser(), argv)
