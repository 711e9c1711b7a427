"""Queries that inspect the state store after each operation, starting from the imported archive."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import state
from keelwatch.jobs.report import send_report
from keelwatch.plans.gates import GatePolicy
from keelwatch.queries.monitor import (
    import_archive_and_run_cycle,
    import_archive,
    open_state_store,
)
from keelwatch.queries.settings import REPORTED_AT
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import new_scratch_path
from keelwatch.sources.tables import read_table


def _init_state_store(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> FileStore:
    store = open_state_store(spark, work_dir)
    import_archive(store, data_dir)
    return store


def stored_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the stored snapshot that the next cycle will read."""
    return state.read_snapshot(_init_state_store(spark, data_dir, work_dir))


def stored_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the stored change log that the next report will read."""
    return _init_state_store(spark, data_dir, work_dir).read(state.LOG)


def replaced_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the snapshot after a cycle overwrites the last poll with the current view."""
    store = open_state_store(spark, work_dir)
    import_archive_and_run_cycle(store, data_dir, GatePolicy.AS_WRITTEN)
    return state.read_snapshot(store)


def ungated_entries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a cycle with both gates disabled and return the new log entries."""
    store = open_state_store(spark, work_dir)
    import_archive_and_run_cycle(store, data_dir, GatePolicy.UNGATED)
    return store.read_last_written(state.LOG)


def state_after_clearing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clear the snapshot and count stored rows per process code. Only log rows remain."""
    store = _init_state_store(spark, data_dir, work_dir)
    state.clear_snapshot(store)
    return state.count_rows_per_shipment(store)


def parquet_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the report as Parquet and read it back."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    change_log = read_table(spark, data_dir, "change_log")
    store = open_state_store(spark, work_dir)
    return send_report(
        change_log, store, f"{work_dir}/exports", REPORTED_AT, file_format="parquet"
    ).rows


def sent_marker(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the report and return the sent marker with the exported row count."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    row_count = (
        parquet_report(spark, data_dir, work_dir).selectExpr("count(*)").scalar()
    )
    return state.read_marker(open_state_store(spark, work_dir)).withColumn(
        "exported_rows", row_count
    )
