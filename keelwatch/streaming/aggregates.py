"""Streaming aggregations that Spark keeps in its state store and upserts into a table.

Both use partial aggregation before the shuffle, so a skewed carrier or process code shuffles only
one row per task. The state has one row per result row, which is why the recommended session keeps
it in RocksDB rather than on the heap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.sql import exprs, is_one_of, struct_of
from keelwatch.functions.times import hours_between
from keelwatch.operators.dedup import get_ordering_columns
from keelwatch.schemas import (
    DATE_FIELDS,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from keelwatch.sources.store import Table
from keelwatch.streaming.runner import start_upserts

CHANGE_WINDOWS = Table(
    "change_windows",
    build_schema(
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        carrier=STRING,
        log_rows=LONG,
        vessel_changes=LONG,
        date_changes=LONG,
    ),
    keys=("window_start", "carrier"),
)

LATEST_STATE = Table(
    "latest_state",
    build_schema(
        process_code=STRING,
        first_cycle=LONG,
        first_etd=TIMESTAMP_NTZ,
        last_cycle=LONG,
        vessel=STRING,
        voyage=STRING,
        etd=TIMESTAMP_NTZ,
        drift_hours=DOUBLE,
    ),
    keys=("process_code",),
)


def start_change_windows(
    changes: DataFrame,
    folder: str,
    window_duration: str = "1 hour",
    slide_duration: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts sliding-window counts per carrier into :data:`CHANGE_WINDOWS`."""
    counts = changes.groupBy(
        window("logged_at", window_duration, slide_duration), "carrier"
    ).agg(
        *exprs(
            "count(*) AS log_rows",
            "count_if(field = 'vessel') AS vessel_changes",
            f"count_if({is_one_of('field', DATE_FIELDS)}) AS date_changes",
        )
    )
    result_df = counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "*"
    )
    return start_upserts(result_df, folder, CHANGE_WINDOWS, every)


def start_latest_state(
    polls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each shipment's first and latest schedule into :data:`LATEST_STATE`.

    Both are computed with ``max``, so the result does not depend on arrival order.
    """
    latest = struct_of(
        get_ordering_columns(polls, ["process_code"], ["vessel", "voyage", "etd"])
    )
    # Bitwise NOT reverses only the cycle_id ordering, so max picks the greatest row of the first cycle.
    earliest = "struct(~cycle_id AS reversed_cycle, polled_at, etd)"
    aggregated_df = polls.groupBy("process_code").agg(
        *exprs(f"max({earliest}) AS earliest", f"max({latest}) AS latest")
    )
    result_df = aggregated_df.selectExpr(
        "process_code",
        "~earliest.reversed_cycle AS first_cycle",
        "earliest.etd AS first_etd",
        "latest.cycle_id AS last_cycle",
        "latest.vessel",
        "latest.voyage",
        "latest.etd",
        f"{hours_between('earliest.etd', 'latest.etd')} AS drift_hours",
    )
    return start_upserts(result_df, folder, LATEST_STATE, every)
