"""Administration and maintenance commands for the monitor: ``python -m keelwatch.admin``."""

import argparse
import json
import os
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from importlib import import_module
from itertools import islice

from pyspark.sql import SparkSession

from keelwatch.cli import (
    add_cycle_arguments,
    add_sources_argument,
    add_state_argument,
    run_command,
)
from keelwatch.jobs import compaction, replay, state
from keelwatch.jobs.lookup import look_up_values
from keelwatch.jobs.monitor import POLLS_PER_COMMIT, catch_up
from keelwatch.jobs.statement import run_statement
from keelwatch.operators.frames import small_frame
from keelwatch.sources.archive import PollArchive, archive_polls
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.locations import open_sources, open_store
from keelwatch.sources.tables import read_table
from keelwatch.streaming.aggregates import CHANGE_WINDOWS, LATEST_STATE
from keelwatch.streaming.bursts import BURSTS
from keelwatch.streaming.severity import SEVERITY

# The DSN may contain a password, so it is never passed on the command line.
_DSN_ENV_VAR = "KEELWATCH_DB_DSN"

# Tables that accumulate obsolete rows through deletes or upserts.
_COMPACTABLE_TABLES = {
    t.name: t for t in (state.LOG, SEVERITY, BURSTS, CHANGE_WINDOWS, LATEST_STATE)
}


def _cmd_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    archive = PollArchive(spark, arguments.archive)
    poll = archive.first_poll() if arguments.poll == "first" else archive.last_poll()
    change_log = read_table(spark, arguments.archive, "change_log")
    state.import_state(open_store(spark, arguments.state), poll, change_log)


def _cmd_catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    catch_up(
        open_store(spark, arguments.state),
        PollArchive(spark, arguments.archive).rows,
        open_sources(spark, arguments.sources, arguments.mapping).movements,
        through=arguments.through,
        policy=arguments.policy,
        polls_per_commit=arguments.polls_per_commit,
    )


def _cmd_partition(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        json.dumps(
            archive_polls(PollArchive(spark, arguments.archive).rows, arguments.output)
        )
    )


def _cmd_late(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for poll in replay.late_polls(open_store(spark, arguments.state).notes()):
        print(json.dumps(asdict(poll)))


def _cmd_replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    replayed = replay.replay_late_polls(
        open_store(spark, arguments.state),
        PollArchive(spark, arguments.archive),
        spark.read.parquet(arguments.announced),
        open_sources(spark, arguments.sources, arguments.mapping).movements,
        arguments.policy,
    )
    print(json.dumps(replayed))


def _cmd_reset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    state.clear_snapshot(open_store(spark, arguments.state))


def _cmd_cycles(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for record in islice(
        state.iter_finished_cycles(open_store(spark, arguments.state)), arguments.last
    ):
        print(json.dumps(asdict(record)))


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = FileStore(spark, arguments.folder)
    partition_bytes = arguments.partition_mb << 20
    table = _COMPACTABLE_TABLES[arguments.table]
    remaining = compaction.compact(store, table, arguments.limit, partition_bytes)
    if remaining:
        print(f"{remaining} partitions remain to be compacted")


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    key_rows = [{"process_code": code} for code in arguments.codes]
    keys = small_frame(spark, key_rows, state.LOG.key_schema)
    entries = compaction.read_by_keys(
        FileStore(spark, arguments.folder), state.LOG, keys
    )
    entries.write.parquet(arguments.output)


def _cmd_unused(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in FileStore(spark, arguments.folder).unused_folders(
        arguments.keep_commits
    ):
        print(path)


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    run_statement(spark, arguments.sources, arguments.statement).write.parquet(
        arguments.output
    )


def _cmd_lookup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    connect = partial(import_module(arguments.module).connect, os.environ[_DSN_ENV_VAR])
    values = spark.read.parquet(arguments.values)
    results = look_up_values(connect, arguments.statement, values, arguments.answer)
    results.write.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keelwatch.admin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(run=handler)
        return command_parser

    import_parser = add_command(
        "import", _cmd_import, "start the state from an archived poll and log"
    )
    import_parser.add_argument("--poll", choices=["first", "last"], default="last")
    catch_up_parser = add_command(
        "catch-up", _cmd_catch_up, "run the cycles of archived polls"
    )
    add_cycle_arguments(catch_up_parser)
    catch_up_parser.add_argument("--through", type=int, help="stop after this cycle")
    catch_up_parser.add_argument(
        "--polls-per-commit", type=int, default=POLLS_PER_COMMIT
    )
    partition_parser = add_command(
        "partition", _cmd_partition, "copy polls into an archive with a folder each"
    )
    partition_parser.add_argument(
        "--output", required=True, help="folder of that archive"
    )
    late_parser = add_command(
        "late", _cmd_late, "print the polls whose rows came late as JSON lines"
    )
    replay_parser = add_command(
        "replay", _cmd_replay, "correct the log for the rows that came late"
    )
    add_cycle_arguments(replay_parser)
    replay_parser.add_argument(
        "--announced", required=True, help="Parquet with cycle_id and row_count"
    )
    reset_parser = add_command(
        "reset", _cmd_reset, "clear the snapshot, so that the next cycle reseeds it"
    )
    cycles_parser = add_command(
        "cycles", _cmd_cycles, "print the latest cycles' records as JSON lines"
    )
    cycles_parser.add_argument("--last", type=int, default=20)
    compact_parser = add_command(
        "compact", _cmd_compact, "rewrite a table without its purged or replaced rows"
    )
    compact_parser.add_argument(
        "--table", choices=_COMPACTABLE_TABLES, default=state.LOG.name
    )
    compact_parser.add_argument(
        "--limit", type=int, help="stop after this many partitions"
    )
    compact_parser.add_argument(
        "--partition-mb", type=int, default=compaction.PARTITION_BYTES >> 20
    )
    history_parser = add_command(
        "history", _history, "fetch the logged changes of some shipments"
    )
    history_parser.add_argument("codes", nargs="+")
    unused_parser = add_command(
        "unused", _cmd_unused, "print the folders that can be removed"
    )
    unused_parser.add_argument("--keep-commits", type=int, default=1000)
    sql_parser = add_command("sql", _cmd_sql, "run a query over the source tables")
    add_sources_argument(sql_parser)
    sql_parser.add_argument("statement", nargs="?", help="default: the shipment view")
    lookup_parser = add_command(
        "lookup", _cmd_lookup, "have a database answer a query for a table of values"
    )
    lookup_parser.add_argument(
        "--module", required=True, help=f"Python driver for ${_DSN_ENV_VAR}"
    )
    lookup_parser.add_argument(
        "--values", required=True, help="Parquet with a column per placeholder"
    )
    lookup_parser.add_argument(
        "--answer", required=True, help='its columns, such as "id long, at date"'
    )
    lookup_parser.add_argument("statement")

    for subparser in (history_parser, sql_parser, lookup_parser):
        subparser.add_argument(
            "--output", required=True, help="new folder for the rows, as Parquet"
        )
    for subparser in (import_parser, catch_up_parser, partition_parser, replay_parser):
        subparser.add_argument(
            "--archive", required=True, help="folder of the archived polls and log"
        )
    for subparser in (
        import_parser,
        catch_up_parser,
        late_parser,
        replay_parser,
        reset_parser,
        cycles_parser,
    ):
        add_state_argument(subparser)
    for subparser in (compact_parser, history_parser, unused_parser):
        subparser.add_argument("--folder", required=True, help="folder of a file store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run an admin command."""
    run_command(_build_parser(), argv)


if __name__ == "__main__":
    main()
