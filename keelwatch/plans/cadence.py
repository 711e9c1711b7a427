"""Simulate the impact of longer polling intervals using the change log.

A slower monitor detects only the net change between consecutive polls. A change reverted before the
next poll is missed, and one that lands in the same poll as a date change fails the reason gate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs, is_one_of
from keelwatch.schemas import DATE_FIELDS, TRACKED_FIELDS

INTERVAL_MINUTES = (10, 30, 60, 360, 1440)

_MINUTES_PER_DAY = 1440
_MICROS_PER_MINUTE = 60_000_000


def polling_cadence(
    log: DataFrame, intervals: Sequence[int] = INTERVAL_MINUTES
) -> DataFrame:
    """Return detected, missed and gated counts and mean latency per interval and tracked field.

    Polls are aligned to midnight, so each interval must divide a day evenly.
    """
    poll_window = "OVER (PARTITION BY interval_minutes, process_code, poll)"
    date_changed = f"bool_or(is_seen AND {is_one_of('field', DATE_FIELDS)}) {poll_window} AS date_moved"
    # Each window partition holds at most one row per tracked field.
    net_changes = net_changes_per_poll(log, intervals).selectExpr("*", date_changed)
    return net_changes.groupBy("interval_minutes", "field").agg(
        *exprs(
            "sum(entries) AS entries",
            "count_if(is_seen) AS seen",
            "sum(IF(is_seen, 0, entries)) AS unseen_entries",
            "count_if(is_seen AND date_moved) AS gated",
            "avg(wait_minutes) FILTER (WHERE is_seen) AS mean_wait_minutes",
        )
    )


def net_changes_per_poll(log: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Collapse distinct log entries into one net change per process code, field and simulated poll.

    ``is_seen`` is true if the final value differs from the initial value. ``wait_minutes`` is the
    detection latency, measured from the earliest entry to the poll.
    """
    if not intervals or any(
        minutes < 1 or _MINUTES_PER_DAY % minutes for minutes in intervals
    ):
        raise ValueError(
            f"Intervals must divide the {_MINUTES_PER_DAY} minutes of a day"
        )
    epoch_micros = "(logged_at - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
    entry_expr = f"struct({epoch_micros} AS time, old_value, new_value) AS entry"
    interval_literals = ", ".join(f"{minutes:d}L" for minutes in sorted(set(intervals)))
    poll_expr = f"entry.time + pmod(-entry.time, interval_minutes * {_MICROS_PER_MINUTE}) AS poll"
    keys = "interval_minutes", "process_code", "poll", "field"
    return (
        log.filter(is_one_of("field", TRACKED_FIELDS))
        .selectExpr("process_code", "field", entry_expr)
        .distinct()
        .selectExpr("*", f"explode(array({interval_literals})) AS interval_minutes")
        .selectExpr("*", poll_expr)
        .groupBy(*keys)
        .agg(
            *exprs(
                "count(*) AS entries", "min(entry) AS earliest", "max(entry) AS latest"
            )
        )
        .selectExpr(
            *keys,
            "entries",
            "NOT (earliest.old_value <=> latest.new_value) AS is_seen",
            f"(poll - earliest.time) / {_MICROS_PER_MINUTE} AS wait_minutes",
        )
    )
