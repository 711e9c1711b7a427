"""The two business rules that determine which detected changes are logged.

The reason gate applies to a shipment's entire change set: if a departure date changed without an
accepted reason, the accompanying vessel and voyage changes are dropped too. The confirmation gate
applies per field: a transshipment change is logged only once the first departure is confirmed.
"""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs, is_one_of
from keelwatch.functions.text import is_non_blank
from keelwatch.operators.diff import compare, any_column_differs
from keelwatch.operators.history import steps
from keelwatch.operators.joins import broadcast_if_small
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import DATE_FIELDS, TRACKED_FIELDS, TRANSSHIP_FIELDS


class GatePolicy(StrEnum):
    """Controls how strictly changes are filtered.

    ``as_written`` rejects every reason, so a change set with a date change is never logged.
    ``reason_aware`` accepts any non-blank transfer reason. ``ungated`` logs everything.
    """

    AS_WRITTEN = "as_written"
    REASON_AWARE = "reason_aware"
    UNGATED = "ungated"


def fails_reason_gate(policy: GatePolicy) -> str:
    """Return a SQL predicate matching aligned rows whose change set fails the reason gate."""
    date_changed = any_column_differs(*DATE_FIELDS)
    return {
        GatePolicy.AS_WRITTEN: date_changed,
        GatePolicy.REASON_AWARE: f"({date_changed} AND NOT {is_non_blank('new.transfer_reason')})",
        GatePolicy.UNGATED: "false",
    }[GatePolicy(policy)]


def fails_confirmation_gate(policy: GatePolicy) -> str:
    """Return a SQL predicate on ``field`` and ``confirmed_at`` matching the rows to drop."""
    if policy == GatePolicy.UNGATED:
        return "false"
    return f"({is_one_of('field', TRANSSHIP_FIELDS)} AND confirmed_at IS NULL)"


def apply_reason_gate(diffs: DataFrame, policy: GatePolicy) -> DataFrame:
    """Mark change sets that fail the reason gate as suppressed instead of changed."""
    is_suppressed = f"change_type = 'changed' AND {fails_reason_gate(policy)}"
    return diffs.withColumn(
        "change_type", expr(f"IF({is_suppressed}, 'suppressed', change_type)")
    )


def with_confirmation(
    changes: DataFrame, movements: DataFrame, process_codes: DataFrame | None = None
) -> DataFrame:
    """Add the latest ``confirmed_at`` per process code across all movements, open or not.

    If given, ``process_codes`` approximately pre-filters the movements before aggregation, so rows
    with other codes may get null.
    """
    confirmed = movements.filter("confirmed_at IS NOT NULL")
    if process_codes is not None:
        confirmed = SemiJoinFilter(process_codes).candidates(confirmed)
    latest = confirmed.groupBy("process_code").agg(
        expr("max(confirmed_at) AS confirmed_at")
    )
    return changes.join(latest, "process_code", "left")


def apply_confirmation_gate(
    changes: DataFrame, movements: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Drop transshipment changes for shipments without a confirmed departure."""
    if policy == GatePolicy.UNGATED:
        return changes
    process_codes = (
        changes.filter(is_one_of("field", TRANSSHIP_FIELDS))
        .select("process_code")
        .distinct()
    )
    enriched = with_confirmation(changes, movements, broadcast_if_small(process_codes))
    return enriched.filter(f"NOT {fails_confirmation_gate(policy)}").select(
        *changes.columns
    )


def classify_gate_outcomes(polls: DataFrame, movements: DataFrame) -> DataFrame:
    """Classify every change between consecutive polls under each ``policy``.

    The ``fate`` column holds the outcome: logged, lost_to_reason or lost_to_confirmation.
    """
    transitions = steps(polls, ["process_code"], [*TRACKED_FIELDS, "transfer_reason"])
    changes = (
        compare(transitions, TRACKED_FIELDS)
        .filter("change_type = 'changed'")
        .selectExpr(
            "cycle_id",
            "process_code",
            "inline(changes)",
            *(
                f"{fails_reason_gate(policy)} AS no_reason_{policy}"
                for policy in GatePolicy
            ),
        )
    )
    outcome_exprs = (
        f"struct('{policy}' AS policy, CASE WHEN no_reason_{policy} THEN 'lost_to_reason'"
        f" WHEN {fails_confirmation_gate(policy)} THEN 'lost_to_confirmation'"
        " ELSE 'logged' END AS fate)"
        for policy in GatePolicy
    )
    change_cols = "cycle_id", "process_code", "field", "old_value", "new_value"
    enriched = with_confirmation(changes, movements)
    return enriched.selectExpr(
        *change_cols, f"inline(array({', '.join(outcome_exprs)}))"
    )


def lost_changes(
    polls: DataFrame, movements: DataFrame, policy: GatePolicy
) -> DataFrame:
    """Return the changes that a policy excludes from the log. Later cycles never re-detect them."""
    outcomes = classify_gate_outcomes(polls, movements)
    return outcomes.filter(
        f"policy = '{GatePolicy(policy)}' AND fate != 'logged'"
    ).drop("policy")


def gate_audit(polls: DataFrame, movements: DataFrame) -> DataFrame:
    """Count the changes detected, dropped by each gate and logged, per policy and field."""
    # Add a null-outcome row per (policy, field) so combinations with no changes still appear.
    pairs = ", ".join(
        f"('{policy}', '{name}')" for policy in GatePolicy for name in TRACKED_FIELDS
    )
    combinations = polls.sparkSession.sql(
        f"VALUES {pairs} AS combinations (policy, field)"
    )
    count_exprs = (
        f"count_if(fate = '{outcome}') AS {outcome}"
        for outcome in ("lost_to_reason", "lost_to_confirmation", "logged")
    )
    return (
        classify_gate_outcomes(polls, movements)
        .unionByName(combinations, allowMissingColumns=True)
        .groupBy("policy", "field")
        .agg(*exprs("count(fate) AS detected", *count_exprs))
    )
