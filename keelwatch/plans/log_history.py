"""Analyze change log history for net changes, reversals, gaps and incidents."""

from pyspark.sql import DataFrame

from keelwatch.functions.labels import join_matching_names
from keelwatch.functions.sql import exprs, is_one_of, struct_of
from keelwatch.functions.text import normalize_name
from keelwatch.operators.running import with_previous
from keelwatch.plans.report import VALUE_COLUMNS
from keelwatch.schemas import DATE_FIELDS, TRACKED_FIELDS

MIN_MASS_SWAP_SHIPMENTS = 3

_CHAIN_KEYS = ("process_code", "field")
_ENTRY_ORDER = ("cycle_id", "old_value", "new_value")


def _entries(log: DataFrame) -> DataFrame:
    """Drop the descriptive columns and deduplicate changes repeated by retries."""
    return log.select(*_CHAIN_KEYS, *_ENTRY_ORDER).distinct()


def net_changes(log: DataFrame) -> DataFrame:
    """Return the original and latest value of each changed field per shipment."""
    entry_expr = struct_of(_ENTRY_ORDER)
    first_and_last = (
        _entries(log)
        .groupBy(*_CHAIN_KEYS)
        .agg(
            *exprs(
                f"min({entry_expr}) AS oldest",
                f"max({entry_expr}) AS newest",
                "count(*) AS entries",
            )
        )
    )
    return first_and_last.selectExpr(
        *_CHAIN_KEYS,
        "oldest.old_value AS original_value",
        "newest.new_value AS latest_value",
        "oldest.cycle_id AS first_cycle",
        "newest.cycle_id AS last_cycle",
        "entries",
        "NOT (oldest.old_value <=> newest.new_value) AS is_net_change",
    )


def reverted_changes(log: DataFrame) -> DataFrame:
    """Return changes that exactly revert the immediately preceding change."""
    reversals = with_previous(_entries(log), _CHAIN_KEYS, _ENTRY_ORDER).filter(
        "NOT (old_value <=> new_value)"
        " AND new_value <=> previous.old_value AND old_value <=> previous.new_value"
    )
    return reversals.selectExpr(
        *_CHAIN_KEYS,
        "cycle_id",
        "previous.cycle_id AS undone_cycle",
        "new_value AS restored_value",
        "old_value AS interim_value",
    )


def chain_breaks(log: DataFrame) -> DataFrame:
    """Return changes whose old value differs from the last logged value, indicating a gap."""
    gaps = with_previous(_entries(log), _CHAIN_KEYS, _ENTRY_ORDER).filter(
        "previous IS NOT NULL AND NOT (old_value <=> previous.new_value)"
    )
    return gaps.selectExpr(
        *_CHAIN_KEYS,
        *_ENTRY_ORDER,
        "previous.cycle_id AS previous_cycle",
        "previous.new_value AS expected_value",
    )


def change_sets(log: DataFrame) -> DataFrame:
    """Pivot tracked field changes into one row per shipment and cycle."""
    pivot_exprs = (
        f"max(IF(field = '{name}', struct(old_value AS old, new_value AS new), NULL)) AS {name}"
        for name in TRACKED_FIELDS
    )
    tracked_changes = log.filter(is_one_of("field", TRACKED_FIELDS))
    changed_fields = join_matching_names(
        {name: f"{name} IS NOT NULL" for name in TRACKED_FIELDS}
    )
    value_exprs = (
        f"{'.'.join(column.rsplit('_', 1))} AS {column}" for column in VALUE_COLUMNS
    )
    return (
        tracked_changes.groupBy("process_code", "cycle_id")
        .agg(*exprs(*pivot_exprs))
        .selectExpr(
            "process_code", "cycle_id", f"{changed_fields} AS fields", *value_exprs
        )
    )


def cosmetic_changes(log: DataFrame) -> DataFrame:
    """Summarize logged changes that affect only the case or whitespace of a name."""
    is_name_field = is_one_of(
        "field", (name for name in TRACKED_FIELDS if name not in DATE_FIELDS)
    )
    is_same_name = f"{normalize_name('old_value')} = {normalize_name('new_value')}"
    return (
        log.filter(f"{is_name_field} AND old_value != new_value AND {is_same_name}")
        .groupBy("field", "old_value", "new_value")
        .agg(
            *exprs("count(*) AS log_rows", "count(DISTINCT process_code) AS shipments")
        )
    )


def mass_vessel_swaps(
    log: DataFrame, min_shipments: int = MIN_MASS_SWAP_SHIPMENTS
) -> DataFrame:
    """Return identical vessel changes affecting at least ``min_shipments`` shipments in a cycle."""
    return (
        log.filter("field = 'vessel'")
        .groupBy(
            "cycle_id", *exprs("old_value AS old_vessel", "new_value AS new_vessel")
        )
        .agg(
            *exprs(
                "min(logged_at) AS logged_at",
                "count(DISTINCT process_code) AS shipments",
                "count(DISTINCT client) AS client_count",
            )
        )
        .filter(f"shipments >= {min_shipments:d}")
    )
