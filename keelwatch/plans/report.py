"""The change report and its variants, all derived from the change log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from keelwatch.functions.labels import join_matching_names, severity
from keelwatch.functions.sql import (
    exprs,
    quote_identifier,
    quote_identifiers,
    text_literal,
)
from keelwatch.functions.times import next_report_time
from keelwatch.operators.joins import broadcast_if_small, join_on
from keelwatch.operators.running import with_running_aggregate
from keelwatch.schemas import CHANGE_LOG, TRACKED_FIELDS

# Report columns in display order.
VALUE_COLUMNS = (
    "vessel_old",
    "voyage_old",
    "vessel_new",
    "voyage_new",
    "etd_old",
    "etd_new",
    "transship_vessels_old",
    "transship_vessels_new",
    "transship_etd_old",
    "transship_etd_new",
)
REPORT_COLUMNS = (
    "process_code",
    "carrier",
    "client",
    "change_count",
    "field",
    *VALUE_COLUMNS,
    "booking",
    "containers",
    "origin_port",
    "owner_email",
    "booking_email",
    "cs_email",
    "transfer_reason",
)

REPORT_TITLE = "Shipment change report"
CONTACT_ROLES = ("owner", "booking", "cs")

# Column width is the maximum text length plus padding, clamped to these limits.
WIDTH_PADDING = 2
MIN_WIDTH = 10
MAX_WIDTH = 50

# Row fill colour by shipment severity.
SEVERITY_FILL_COLORS = {"high": "FDE2E2", "medium": "FFF9E5", "low": "E8F1FA"}

_ROWS_PER_SLICE = 50_000


def pivot_changes(log: DataFrame) -> DataFrame:
    """Add old and new columns per tracked field, populated only for the row's own field."""
    value_exprs = (
        f"IF(field = '{name}', {side}_value, NULL) AS {name}_{side}"
        for name in TRACKED_FIELDS
        for side in ("old", "new")
    )
    return log.selectExpr("*", *value_exprs)


def change_counts(log: DataFrame) -> DataFrame:
    """Count log rows per shipment as ``change_count``."""
    return log.groupBy("process_code").agg(expr("count(*) AS change_count"))


def with_change_count(log: DataFrame) -> DataFrame:
    """Add the shipment's ``change_count`` to each of its log rows."""
    return join_on(log, change_counts(log), ["process_code"])


def with_outline(log: DataFrame, rows_per_slice: int = _ROWS_PER_SLICE) -> DataFrame:
    """Add ``change_count``, ``row_in_group`` and ``is_detail`` to each log row, in one shuffle.

    A shipment's rows are numbered by cycle and then by field, so its oldest change is the group
    header. Row numbers use per-cycle offsets computed from narrow counts, which spreads a skewed
    shipment over many tasks.
    """
    field_order = (
        f"array_position(array({', '.join(map(text_literal, TRACKED_FIELDS))}), field)"
    )
    numbered = with_running_aggregate(
        _salt_skewed_shipments(log.select(*CHANGE_LOG.names), rows_per_slice),
        ["process_code"],
        slice_by="struct(cycle_id, lane)",
        order_by=", ".join([f"nullif({field_order}, 0) NULLS LAST", *CHANGE_LOG.names]),
        combine="sum",
        value="copies",
    )
    return numbered.selectExpr(
        *CHANGE_LOG.names,
        "overall AS change_count",
        "explode(sequence(coalesce(before, 0) + 1, coalesce(before, 0) + copies)) AS row_in_group",
    ).selectExpr("*", "row_in_group > 1 AS is_detail")


def _salt_skewed_shipments(log: DataFrame, rows_per_slice: int) -> DataFrame:
    """Add a salt column, ``lane``, to split shipments with too many rows in one cycle for a task.

    The monitor never logs that many, but an imported log may. Hashing cannot separate identical
    rows, so duplicates in skewed groups are collapsed into rows with a ``copies`` count.
    """
    keys = ["process_code", "cycle_id"]
    bucket_counts = log.groupBy(*keys).agg(
        expr(f"ceil(count(*) / {rows_per_slice}) AS lanes")
    )
    skewed_keys = broadcast_if_small(bucket_counts.filter("lanes > 1"))
    salted = (
        log.join(skewed_keys, keys)
        .groupBy(*CHANGE_LOG.names, "lanes")
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {rows_per_slice}L)) AS skipped"
        )
        .selectExpr(
            *CHANGE_LOG.names,
            f"least(copies - skipped, {rows_per_slice}) AS copies",
            "pmod(xxhash64(*), lanes) AS lane",
        )
    )
    unsalted = log.join(skewed_keys, keys, "left_anti").selectExpr(
        "*", "1L AS copies", "0L AS lane"
    )
    return unsalted.unionByName(salted)


def report_rows(log: DataFrame) -> DataFrame:
    """Return the visible report columns, one row per log row."""
    return pivot_changes(with_change_count(log)).select(*REPORT_COLUMNS)


def change_report(log: DataFrame) -> DataFrame:
    """Build the report with severity and outline columns, sorted by shipment, header rows first."""
    report = pivot_changes(with_outline(log)).selectExpr(
        *REPORT_COLUMNS,
        f"{severity('change_count')} AS severity",
        "row_in_group",
        "is_detail",
    )
    return report.orderBy("process_code", "row_in_group")


def with_title(
    report: DataFrame, generated_at: datetime, title: str = REPORT_TITLE
) -> DataFrame:
    """Label every row with the report's title and generation time."""
    return report.withColumn(
        "report_title", lit(f"{title} {generated_at:%Y-%m-%d %H:%M:%S}")
    )


def max_length_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build a maximum string length aggregate for each column, aliased to the column name."""
    return exprs(
        *(
            f"max(length(CAST({name} AS STRING))) AS {name}"
            for name in quote_identifiers(columns)
        )
    )


def column_widths(max_lengths: DataFrame) -> DataFrame:
    """Size each column to fit its header and values, given a :func:`max_length_aggregates` row."""
    length_structs = (
        f"struct({text_literal(name)} AS column_name, {position}L AS position,"
        f" greatest({quote_identifier(name)}, {len(name)}L) AS longest)"
        for position, name in enumerate(max_lengths.columns, start=1)
    )
    column_lengths = max_lengths.selectExpr(
        f"inline(array({', '.join(length_structs)}))"
    )
    width = f"least(greatest(longest + {WIDTH_PADDING}, {MIN_WIDTH}), {MAX_WIDTH})"
    return column_lengths.selectExpr("*", f"{width} AS width")


def report_column_widths(log: DataFrame) -> DataFrame:
    """Compute the report's column widths.

    Columns are measured independently, so the counts are unioned with the rows instead of joined
    to them. This avoids shuffling the log's text columns.
    """
    cells = pivot_changes(log).unionByName(change_counts(log), allowMissingColumns=True)
    return column_widths(cells.agg(*max_length_aggregates(REPORT_COLUMNS)))


def sheet_layout(max_lengths: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one layout row per sheet column and one per shipment's row range below the header.

    ``max_lengths`` is the sheet's :func:`max_length_aggregates` row. ``counts`` has each shipment's
    ``change_count`` and a ``part`` that must be non-decreasing in ``process_code`` order.
    """
    column_layout = column_widths(max_lengths).selectExpr(
        "'column' AS kind",
        "column_name AS name",
        "position AS first_position",
        "position AS last_position",
        "width",
    )
    running_counts = with_running_aggregate(
        counts,
        [],
        slice_by="part",
        order_by="process_code",
        combine="sum",
        value="change_count",
    )
    fill_entries = ", ".join(
        f"'{tier}', '{fill}'" for tier, fill in SEVERITY_FILL_COLORS.items()
    )
    shipment_layout = running_counts.selectExpr(
        "'shipment' AS kind",
        "process_code AS name",
        "coalesce(before, 0) + 2 AS first_position",
        "coalesce(before, 0) + 1 + change_count AS last_position",
        f"map({fill_entries})[{severity('change_count')}] AS fill",
        "change_count - 1 AS hidden_rows",
    )
    return column_layout.unionByName(shipment_layout, allowMissingColumns=True)


def editions(log: DataFrame) -> DataFrame:
    """Count new changes per shipment and scheduled report, and flag severity escalations."""
    per_edition = log.groupBy(
        expr(f"{next_report_time('logged_at')} AS edition_at"), "process_code"
    ).agg(expr("count(*) AS new_changes"))
    # Pre-aggregation limits the window input to one row per shipment and working day.
    running_total = (
        "sum(new_changes) OVER (PARTITION BY process_code ORDER BY edition_at)"
    )
    new_severity = severity("change_count")
    old_severity = severity("(change_count - new_changes)")
    return per_edition.selectExpr("*", f"{running_total} AS change_count").selectExpr(
        "*",
        f"{new_severity} AS severity",
        f"{new_severity} != {old_severity} AS escalated",
    )


def staff_digest(log: DataFrame) -> DataFrame:
    """Return a row per changed shipment and current contact, with a null email if it has none."""
    shipments = log.groupBy("process_code").agg(
        *exprs("max(cycle_id) AS last_cycle", "count(*) AS change_count")
    )
    email_entries = (f"'{role}', lower(trim({role}_email))" for role in CONTACT_ROLES)
    contacts = (
        log.selectExpr(
            "*", f"explode(map({', '.join(email_entries)})) AS (role, email)"
        )
        .filter("email != ''")
        .groupBy("process_code", "email")
        .agg(
            expr("max(cycle_id) AS last_cycle"),
            *exprs(
                *(
                    f"max(IF(role = '{r}', cycle_id, NULL)) AS {r}_in"
                    for r in CONTACT_ROLES
                )
            ),
        )
    )
    roles = join_matching_names(
        {role: f"{role}_in = last_cycle" for role in CONTACT_ROLES}
    )
    return shipments.join(contacts, ["process_code", "last_cycle"], "left").selectExpr(
        "email",
        "process_code",
        f"nullif({roles}, '') AS roles",
        "change_count",
        f"{severity('change_count')} AS severity",
    )
