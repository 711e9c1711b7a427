"""SQL expressions for display labels: severity tiers, name lists and container counts."""

from collections.abc import Mapping

from keelwatch.functions.sql import text_literal

# Minimum number of logged changes for a shipment to be classified as medium or high severity.
MEDIUM_THRESHOLD = 3
HIGH_THRESHOLD = 4

# The separators in a list such as "2 X 20DC / 1 X 40HC".
LIST_SEPARATOR = " / "
QUANTITY_SEPARATOR = " X "


def severity(change_count: str) -> str:
    """Classify a change count as low, medium or high severity; null if the count is null."""
    return (
        f"CASE WHEN {change_count} >= {HIGH_THRESHOLD} THEN 'high'"
        f" WHEN {change_count} >= {MEDIUM_THRESHOLD} THEN 'medium'"
        f" WHEN {change_count} IS NOT NULL THEN 'low' END"
    )


def quantity_label(count: str, name: str) -> str:
    """Format a label such as ``2 X 20DC``; null if the name is null."""
    return f"concat(CAST({count} AS STRING), '{QUANTITY_SEPARATOR}', {name})"


def join_sorted(names: str) -> str:
    """Join an array of names in code point order; null if it is empty."""
    return f"IF(size({names}) > 0, array_join(sort_array({names}), '{LIST_SEPARATOR}'), NULL)"


def sum_container_quantities(containers: str) -> str:
    """Sum the quantities in a container list. Items without a quantity count as zero."""
    quantity = f"regexp_extract(item, '^([0-9]{{1,9}}){QUANTITY_SEPARATOR}', 1)"
    return (
        f"aggregate(split(coalesce({containers}, ''), '{LIST_SEPARATOR}'), 0L,"
        f" (total, item) -> total + coalesce(try_cast({quantity} AS BIGINT), 0L))"
    )


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Join the names whose condition is true with ``+``, in the order given."""
    names = (
        f"IF({cond}, {text_literal(name)}, NULL)" for name, cond in conditions.items()
    )
    return f"concat_ws('+', {', '.join(names)})"
