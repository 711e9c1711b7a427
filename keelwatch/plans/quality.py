"""Data quality checks on polls and the change log to detect spurious, missing or stale changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs, is_one_of, text_literal
from keelwatch.functions.text import value_to_text
from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.joins import join_on
from keelwatch.schemas import SHIPMENT, TRACKED_FIELDS

# A poll below this percentage of the previous poll's row count is probably incomplete.
MIN_COMPLETENESS_PERCENT = 90


def _as_text(column: str) -> str:
    return value_to_text(column, SHIPMENT[column].dataType)


def conflicting_codes(polls: DataFrame) -> DataFrame:
    """Return tracked fields with conflicting values across a shipment's duplicate rows in a poll."""
    keys = ("cycle_id", "process_code")
    # Nearly all keys are unique, so filter to the duplicates before unpivoting the fields.
    duplicate_keys = polls.groupBy(*keys).count().filter("count > 1")
    variants = polls.groupBy(*keys, *TRACKED_FIELDS).agg(expr("count(*) AS copies"))
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in TRACKED_FIELDS
    )
    return (
        join_on(variants, duplicate_keys, keys, "left_semi")
        .selectExpr(
            *keys,
            "copies",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field, value)",
        )
        .groupBy(*keys, "field")
        .agg(
            *exprs(
                "count(DISTINCT struct(value)) AS value_count",
                "sum(copies) AS row_count",
            )
        )
        .filter("value_count > 1")
    )


def profile_polls(polls: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts per poll and column, and flag row count drops."""
    columns = SHIPMENT.names
    stack_args = ", ".join(
        f"{index}, CAST({name} AS STRING)" for index, name in enumerate(columns)
    )
    prev_row_count = "lag(row_count) OVER (PARTITION BY column_index ORDER BY cycle_id)"
    return (
        polls.selectExpr(
            "cycle_id", f"stack({len(columns)}, {stack_args}) AS (column_index, value)"
        )
        .groupBy("cycle_id", "column_index")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(value IS NULL) AS null_rows",
                "count(DISTINCT value) AS distinct_values",
            )
        )
        .selectExpr(
            "cycle_id",
            f"array({', '.join(map(text_literal, columns))})[column_index] AS column_name",
            "row_count",
            "null_rows",
            "distinct_values",
            f"(row_count * 100 < {prev_row_count} * {MIN_COMPLETENESS_PERCENT}) IS TRUE AS shrunk",
        )
    )


def reconcile_log(log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare each tracked field's last logged value with a snapshot as of the end of the log."""
    tracked_changes = log.filter(is_one_of("field", TRACKED_FIELDS))
    latest_logged = tracked_changes.groupBy("process_code", "field").agg(
        expr("max(struct(cycle_id, new_value)).new_value AS logged_value")
    )
    shipments = greatest_per_key(
        snapshot, ["process_code"], TRACKED_FIELDS, count_as="polled_rows"
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {_as_text(name)}" for name in TRACKED_FIELDS
    )
    return (
        latest_logged.join(shipments, "process_code", "left")
        .selectExpr("*", f"CASE field {when_clauses} END AS snapshot_value")
        .selectExpr(
            *latest_logged.columns,
            "snapshot_value",
            "CASE WHEN polled_rows IS NULL THEN 'not_in_snapshot'"
            " WHEN logged_value <=> snapshot_value THEN 'match' ELSE 'outdated' END AS status",
        )
    )
