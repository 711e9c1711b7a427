"""Explain why shipments are excluded from, or have left, the monitored view."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs
from keelwatch.plans.report import change_counts
from keelwatch.plans.view import IS_EXPORT, filter_freight_services


def _with_exclusion_cause(movements: DataFrame, services: DataFrame) -> DataFrame:
    """Add ``exclusion``: the first matching exclusion cause, or null for movements in the view."""
    freight = (
        filter_freight_services(services)
        .selectExpr("movement_id", "true AS has_freight")
        .distinct()
    )
    return movements.join(freight, "movement_id", "left").selectExpr(
        "*",
        f"CASE WHEN {IS_EXPORT} IS NOT TRUE THEN 'not_export'"
        " WHEN etd IS NULL THEN 'no_etd'"
        " WHEN confirmed_at IS NOT NULL THEN 'departed'"
        " WHEN closed_at IS NOT NULL THEN 'closed'"
        " WHEN has_freight IS NULL THEN 'no_freight_service' END AS exclusion",
    )


def view_exclusions(movements: DataFrame, services: DataFrame) -> DataFrame:
    """Return the movements excluded from the view, each with its ``cause``."""
    excluded = _with_exclusion_cause(movements, services).filter(
        "exclusion IS NOT NULL"
    )
    return excluded.selectExpr("movement_id", "process_code", "exclusion AS cause")


def exit_causes(
    polls: DataFrame, log: DataFrame, movements: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the exit cause and log row count for each polled shipment that has left the view."""
    cause_expr = (
        "CASE WHEN count(confirmed_at) > 0 THEN 'departed'"
        " WHEN count(closed_at) > 0 THEN 'closed'"
        " WHEN count(etd) < count(*) THEN 'no_etd' ELSE 'other' END"
    )
    current_status = (
        _with_exclusion_cause(movements, services)
        .groupBy("process_code")
        .agg(*exprs("bool_or(exclusion IS NULL) AS watched", f"{cause_expr} AS cause"))
    )
    return (
        polls.groupBy("process_code")
        .agg(expr("max(cycle_id) AS last_cycle"))
        .join(current_status, "process_code", "left")
        .filter("watched IS NOT TRUE")
        .join(change_counts(log), "process_code", "left")
        .selectExpr(
            "process_code",
            "last_cycle",
            "coalesce(cause, 'deleted') AS cause",
            "coalesce(change_count, 0) AS log_rows",
        )
    )
