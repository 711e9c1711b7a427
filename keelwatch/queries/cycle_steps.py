"""Step-by-step dry run of the next cycle, for debugging why a change is or isn't logged.

Compares the last archived poll (old) with the current view (new) without modifying state.
"""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.text import is_non_blank, value_to_text
from keelwatch.functions.times import time_literal
from keelwatch.jobs import snapshots
from keelwatch.jobs.monitor import view_to_poll
from keelwatch.operators import diff, digests
from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.history import last_poll
from keelwatch.plans import findings, gates
from keelwatch.plans.gates import GatePolicy
from keelwatch.plans.view import watched_movements
from keelwatch.queries.settings import POLLED_AT
from keelwatch.queries.view_steps import next_snapshot
from keelwatch.schemas import SHIPMENT, TRACKED_FIELDS
from keelwatch.sources.bucketed import choose_bucket_count
from keelwatch.sources.scratch import materialize, temporary_folder
from keelwatch.sources.tables import read_table, read_tables

_KEY_COLUMNS = ["process_code"]


def _detect_changes(
    spark: SparkSession, data_dir: str, policy: GatePolicy
) -> DataFrame:
    polls = read_table(spark, data_dir, "shipment_snapshots")
    current = next_snapshot(spark, data_dir).selectExpr(
        f"{time_literal(POLLED_AT)} AS polled_at", "*"
    )
    aligned = diff.align(
        last_poll(polls), current, _KEY_COLUMNS, findings.COLUMNS_FOR_LOGGING
    )
    next_cycle_id = polls.selectExpr("max(cycle_id) + 1").scalar()
    return findings.detect_changes(
        aligned.withColumn("cycle_id", next_cycle_id), policy
    )


def _build_snapshots(spark: SparkSession, data_dir: str) -> list[snapshots.Snapshot]:
    """Build the old and new snapshots in temporary storage, in the format a cycle uses."""
    old = last_poll(read_table(spark, data_dir, "shipment_snapshots"))
    new = materialize(
        view_to_poll(next_snapshot(spark, data_dir), 0, POLLED_AT), "view"
    )
    temp_dir = temporary_folder(spark, "digests")
    num_buckets = choose_bucket_count(new.count())
    sides = {"old": old, "new": new}
    return [
        snapshots.write_digests(df, f"{temp_dir}/{side}", num_buckets)
        for side, df in sides.items()
    ]


def _get_key_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, movements, services = read_tables(
        spark, data_dir, "shipment_snapshots", "movements", "movement_services"
    )
    return diff.key_membership(
        last_poll(polls), watched_movements(movements, services), _KEY_COLUMNS
    )


def current_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current view to one row per process code."""
    return greatest_per_key(next_snapshot(spark, data_dir), _KEY_COLUMNS)


def current_values_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each shipment's tracked fields as they would appear in the change log."""
    text_exprs = (
        f"{value_to_text(name, SHIPMENT[name].dataType)} AS {name}"
        for name in TRACKED_FIELDS
    )
    return current_shipments(spark, data_dir).selectExpr(*_KEY_COLUMNS, *text_exprs)


def current_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shipments that have the non-blank transfer reason required to log a date change."""
    has_reason_expr = f"{is_non_blank('transfer_reason')} AS has_reason"
    return current_shipments(spark, data_dir).selectExpr(
        *_KEY_COLUMNS, "transfer_reason", has_reason_expr
    )


def all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process codes present in either snapshot."""
    return _get_key_membership(spark, data_dir).select(*_KEY_COLUMNS)


def added_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process codes added to the view. These are counted but not logged."""
    return (
        _get_key_membership(spark, data_dir)
        .filter("membership = 'added'")
        .select(*_KEY_COLUMNS)
    )


def removed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process codes removed from the view, whose history would be purged."""
    return (
        _get_key_membership(spark, data_dir)
        .filter("membership = 'removed'")
        .select(*_KEY_COLUMNS)
    )


def common_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return process codes present in both snapshots. Only these are compared."""
    return (
        _get_key_membership(spark, data_dir)
        .filter("membership = 'common'")
        .select(*_KEY_COLUMNS)
    )


def classified_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each process code as added, removed, changed or unchanged, before gating."""
    old, new = _build_snapshots(spark, data_dir)
    matched = digests.match_digests(old.digests, new.digests)
    key_filter = digests.build_changed_key_filter(matched)
    aligned = diff.align(
        key_filter.join(old.rows),
        key_filter.join(new.rows),
        _KEY_COLUMNS,
        TRACKED_FIELDS,
    )
    unchanged = matched.filter("_same").selectExpr(
        *_KEY_COLUMNS, "'unchanged' AS change_type"
    )
    return unchanged.union(
        diff.compare(aligned, TRACKED_FIELDS).select(*unchanged.columns)
    )


def differing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked fields that differ for each changed shipment."""
    aligned = snapshots.align_changes(*_build_snapshots(spark, data_dir))
    changed = diff.compare(aligned, TRACKED_FIELDS).filter("change_type = 'changed'")
    return changed.selectExpr(*_KEY_COLUMNS, "array_join(changes.field, '+') AS fields")


def detected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each changed field."""
    detected = _detect_changes(spark, data_dir, GatePolicy.UNGATED)
    return detected.selectExpr(*_KEY_COLUMNS, "inline(changes)")


def changes_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each changed field with the shipment's attributes after the change."""
    return findings.changes_in_context(
        _detect_changes(spark, data_dir, GatePolicy.UNGATED)
    )


def change_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest confirmed departure, if any, for each changed shipment's process code."""
    changed_keys = differing_fields(spark, data_dir).select(*_KEY_COLUMNS)
    return gates.with_confirmation(
        changed_keys, read_table(spark, data_dir, "movements")
    )


def past_reason_gate(
    spark: SparkSession, data_dir: str, policy: GatePolicy = GatePolicy.AS_WRITTEN
) -> DataFrame:
    """Return the changes that remain after applying only the reason gate."""
    return findings.changes_in_context(_detect_changes(spark, data_dir, policy))


def changes_passing_confirmation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that remain after applying only the confirmation gate."""
    changes = changes_in_context(spark, data_dir)
    movements = read_table(spark, data_dir, "movements")
    return gates.apply_confirmation_gate(changes, movements, GatePolicy.AS_WRITTEN)


def pending_change_summary(
    spark: SparkSession, data_dir: str, policy: GatePolicy = GatePolicy.AS_WRITTEN
) -> DataFrame:
    """Summarize whether the next cycle would detect changes, and how many."""
    return findings.summarize(_detect_changes(spark, data_dir, policy))


def pending_change_documents(
    spark: SparkSession, data_dir: str, policy: GatePolicy = GatePolicy.AS_WRITTEN
) -> DataFrame:
    """Serialize the next cycle's change sets as JSON documents."""
    return findings.change_documents(_detect_changes(spark, data_dir, policy))
