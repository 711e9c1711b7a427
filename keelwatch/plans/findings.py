"""Change detection on aligned polls, producing findings, summary counts and change log entries.

A finding is an aligned row with a ``cycle_id`` and a ``change_type``: added, removed, changed,
suppressed (changed, but dropped by the reason gate) or unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs
from keelwatch.operators.diff import compare, with_diff_json
from keelwatch.operators.history import align_history, align_changed_history
from keelwatch.operators.joins import join_on
from keelwatch.plans.gates import GatePolicy, apply_confirmation_gate, apply_reason_gate
from keelwatch.schemas import CHANGE_LOG, TRACKED_FIELDS
from keelwatch.sources.scratch import Keep

# Descriptive columns copied into each log entry from the updated shipment record.
CONTEXT_COLUMNS = (
    "carrier",
    "client",
    "owner_email",
    "booking_email",
    "cs_email",
    "transfer_reason",
    "booking",
    "containers",
    "origin_port",
)
COLUMNS_FOR_LOGGING = ("polled_at", *TRACKED_FIELDS, *CONTEXT_COLUMNS)
CHANGE_TYPES = ("added", "removed", "changed", "suppressed", "unchanged")


def align_for_logging(
    polls: DataFrame, calendar: DataFrame, materialize: Keep
) -> DataFrame:
    """Align each poll's added, removed and possibly changed shipments, the latter with context."""
    keys = ["process_code"]
    return align_changed_history(
        polls, keys, COLUMNS_FOR_LOGGING, TRACKED_FIELDS, calendar, materialize
    )


def detect_changes(aligned: DataFrame, policy: GatePolicy) -> DataFrame:
    """Compare the tracked fields of aligned shipments and apply the reason gate."""
    return apply_reason_gate(compare(aligned, TRACKED_FIELDS), policy)


def detect_history_changes(
    polls: DataFrame,
    calendar: DataFrame | None = None,
    policy: GatePolicy = GatePolicy.AS_WRITTEN,
) -> DataFrame:
    """Return the findings for every poll. The first poll is the baseline and yields no changes."""
    aligned = align_history(
        polls, ["process_code"], [*TRACKED_FIELDS, "transfer_reason"], calendar
    )
    with_baseline = aligned.withColumn(
        "old", expr("IF(previous_cycle IS NULL, new, old)")
    )
    return detect_changes(with_baseline, policy)


def summarize(found: DataFrame) -> DataFrame:
    """Count shipments per cycle and change type, and flag cycles with actionable changes."""
    count_exprs = (
        f"count_if(change_type = '{change_type}') AS {change_type}"
        for change_type in CHANGE_TYPES
    )
    cycle_counts = found.groupBy("cycle_id").agg(*exprs(*count_exprs))
    return cycle_counts.selectExpr("*", "added + removed + changed > 0 AS has_changes")


def changes_in_context(found: DataFrame) -> DataFrame:
    """Return one row per changed field in the change log schema, before the confirmation gate."""
    return (
        found.filter("change_type = 'changed'")
        .selectExpr(
            "cycle_id",
            "new.polled_at AS logged_at",
            "process_code",
            "inline(changes)",
            *(f"new.{name}" for name in CONTEXT_COLUMNS),
        )
        .select(*CHANGE_LOG.names)
    )


def log_entries(
    found: DataFrame, movements: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Convert findings into the rows to append to the change log."""
    return apply_confirmation_gate(changes_in_context(found), movements, policy)


def last_removals(found: DataFrame) -> DataFrame:
    """Return the latest removal cycle (``removed_in``) for each removed process code."""
    removed = found.filter("new IS NULL")
    return removed.groupBy("process_code").agg(expr("max(cycle_id) AS removed_in"))


def drop_purged_entries(entries: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop entries that predate their shipment's latest removal (see :func:`last_removals`)."""
    return join_on(
        entries, removals, ["process_code"], "left_anti", "cycle_id < removed_in"
    )


def change_documents(found: DataFrame) -> DataFrame:
    """Build one JSON document for each change set that passes the reason gate."""
    json_diffs = with_diff_json(found.filter("change_type = 'changed'"), "process_code")
    return json_diffs.selectExpr(
        "cycle_id",
        "process_code",
        "CAST(size(changes) AS BIGINT) AS field_count",
        "document",
    )
