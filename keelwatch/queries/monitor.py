"""Queries that build the shipment view and run the monitor on it or on archived polls."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import state
from keelwatch.jobs.compaction import compact
from keelwatch.jobs.monitor import EmptyViewPolicy, catch_up, run_cycle, run_next_polls
from keelwatch.jobs.statement import run_statement
from keelwatch.operators.frames import empty_frame
from keelwatch.operators.history import align_history, first_poll, last_poll
from keelwatch.plans import view
from keelwatch.plans.findings import last_removals
from keelwatch.plans.gates import GatePolicy
from keelwatch.queries.settings import POLLED_AT
from keelwatch.schemas import MOVEMENTS
from keelwatch.session import run_concurrently
from keelwatch.sources.archive import PollArchive
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import new_scratch_path
from keelwatch.sources.store import Store
from keelwatch.sources.tables import read_sources, read_table, read_tables

CONFIRMATIONS_BY_CODE = """
    SELECT process_code,
           count(*) AS movement_count,
           count(confirmed_at) AS confirmed_count,
           max(confirmed_at) AS confirmed_at
    FROM movements
    WHERE process_code IS NOT NULL
    GROUP BY process_code
"""


def open_state_store(spark: SparkSession, work_dir: str | None) -> FileStore:
    """Open the store in the ``state`` subdirectory of ``work_dir`` or a new scratch directory."""
    return FileStore(spark, f"{work_dir or new_scratch_path(spark, 'monitor')}/state")


def import_archive(store: Store, data_dir: str) -> None:
    """Initialize the store from the last archived poll and change log, if not yet initialized."""
    if not store.has(state.LOG):
        poll, change_log = run_concurrently(
            store.spark,
            lambda: PollArchive(store.spark, data_dir).last_poll(),
            lambda: read_table(store.spark, data_dir, "change_log"),
        )
        state.import_state(store, poll, change_log)


def import_archive_and_run_cycle(
    store: FileStore, data_dir: str, policy: GatePolicy, polled_at: datetime = POLLED_AT
) -> state.CycleRecord:
    """Import the archive into a store and run one cycle over the source tables.

    The tables are a validated extract, so an empty view is treated as valid and purges the log.
    """

    def build_cycle_inputs() -> tuple[DataFrame, DataFrame]:
        sources = read_sources(store.spark, data_dir)
        return view.shipment_view(sources), sources.movements

    inputs, _ = run_concurrently(
        store.spark, build_cycle_inputs, lambda: import_archive(store, data_dir)
    )
    return run_cycle(
        store, *inputs, polled_at, policy=policy, on_empty=EmptyViewPolicy.PURGE
    )


def shipment_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open ocean exports enriched with names, legs and containers."""
    return view.shipment_view(read_sources(spark, data_dir))


def source_query(
    spark: SparkSession, data_dir: str, statement: str | None = CONFIRMATIONS_BY_CODE
) -> DataFrame:
    """Run a SQL statement on the source tables. Defaults to confirmations per process code."""
    return run_statement(spark, data_dir, statement)


def monitor_cycle(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare the current view with the last archived poll and return the updated change log."""
    store = open_state_store(spark, work_dir)
    import_archive_and_run_cycle(store, data_dir, GatePolicy.AS_WRITTEN)
    return store.read(state.LOG)


def monitor_cycle_reason_aware(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a cycle allowing date changes with a transfer reason and return the new log entries."""
    store = open_state_store(spark, work_dir)
    import_archive_and_run_cycle(store, data_dir, GatePolicy.REASON_AWARE)
    return store.read_last_written(state.LOG)


def monitor_first_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Seed and return the initial snapshot without reporting every shipment as new."""
    store = open_state_store(spark, work_dir)
    sources = read_sources(spark, data_dir)
    run_cycle(store, view.shipment_view(sources), sources.movements, POLLED_AT)
    return state.read_snapshot(store)


def monitor_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, stop_after: int = 8
) -> DataFrame:
    """Backfill the log from all archived polls, stopping and resuming after ``stop_after``."""
    work_dir = work_dir or new_scratch_path(spark, "monitor")
    polls, change_log, movements = read_tables(
        spark, data_dir, "shipment_snapshots", "change_log", "movements"
    )
    store = open_state_store(spark, work_dir)
    if not store.has(state.LOG):
        state.import_state(store, first_poll(polls), change_log)
    run_next_polls(store, polls, movements, limit=stop_after)

    reopened_store = open_state_store(spark, work_dir)
    catch_up(reopened_store, polls, movements)
    return reopened_store.read(state.LOG)


def snapshot_reset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure the state size before and after clearing the snapshot, and after the next cycle."""
    store = open_state_store(spark, work_dir)
    polls, change_log = read_tables(spark, data_dir, "shipment_snapshots", "change_log")

    def get_state_size(stage: str) -> DataFrame:
        return state.state_size(store).selectExpr(f"'{stage}' AS stage", "*")

    state.import_state(store, first_poll(polls), change_log)
    state_sizes = [get_state_size("before")]
    state.clear_snapshot(store)
    state_sizes.append(get_state_size("cleared"))
    run_cycle(store, last_poll(polls), empty_frame(spark, MOVEMENTS), POLLED_AT)
    return reduce(DataFrame.union, [*state_sizes, get_state_size("reseeded")])


def change_log_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Purge the history of shipments ever removed from the view and return the compacted log."""
    store = open_state_store(spark, work_dir)
    polls, change_log = read_tables(spark, data_dir, "shipment_snapshots", "change_log")
    if not store.has(state.LOG):
        with store.transaction() as txn:
            txn.replace(state.LOG, change_log)
    state.purge_log(store, last_removals(align_history(polls, ["process_code"])))
    compact(store, state.LOG)
    return store.read(state.LOG)
