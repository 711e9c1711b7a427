"""Audit queries for the source tables, polls, gate policies and change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelwatch.operators.history import first_poll
from keelwatch.plans import (
    cadence,
    coverage,
    gates,
    log_history,
    master_data,
    quality,
    references,
)
from keelwatch.sources.scratch import new_scratch_path, write_table
from keelwatch.sources.tables import read_sources, read_table, read_tables


def view_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unmonitored movement is excluded from the view."""
    return coverage.view_exclusions(
        *read_tables(spark, data_dir, "movements", "movement_services")
    )


def shipment_exit_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why shipments left the view and how much history purging them deletes."""
    table_names = "shipment_snapshots", "change_log", "movements", "movement_services"
    return coverage.exit_causes(*read_tables(spark, data_dir, *table_names))


def dangling_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarize null and orphaned ids per foreign key, and write orphans to a quarantine table."""
    sources = read_sources(spark, data_dir)
    path = f"{work_dir or new_scratch_path(spark, 'references')}/quarantine"
    quarantine = write_table(references.dangling_rows(sources), path)
    return references.summarize_references(sources, quarantine)


def master_data_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels, ports and parties duplicated under multiple ids, with each canonical id."""
    return master_data.find_duplicate_entries(read_sources(spark, data_dir))


def conflicting_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with conflicting duplicates, where row order could cause a spurious change."""
    return quality.conflicting_codes(read_table(spark, data_dir, "shipment_snapshots"))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every poll and flag incomplete ones."""
    return quality.profile_polls(read_table(spark, data_dir, "shipment_snapshots"))


def gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actual changes logged under each gate policy and those dropped by each gate."""
    return gates.gate_audit(
        *read_tables(spark, data_dir, "shipment_snapshots", "movements")
    )


def lost_changes(
    spark: SparkSession,
    data_dir: str,
    policy: gates.GatePolicy = gates.GatePolicy.AS_WRITTEN,
) -> DataFrame:
    """List actual changes that the gates filtered out of the log, for manual follow-up."""
    polls, movements = read_tables(spark, data_dir, "shipment_snapshots", "movements")
    return gates.lost_changes(polls, movements, policy)


def polling_cadence(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[int] = cadence.INTERVAL_MINUTES,
) -> DataFrame:
    """Estimate missed changes, gate-filtered changes and latency at longer polling intervals."""
    return cadence.polling_cadence(read_table(spark, data_dir, "change_log"), intervals)


def log_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the change log where a change was not recorded."""
    return log_history.chain_breaks(read_table(spark, data_dir, "change_log"))


def log_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest logged values with the next poll to find stale report rows."""
    log, polls = read_tables(spark, data_dir, "change_log", "shipment_snapshots")
    return quality.reconcile_log(log, first_poll(polls))
