"""Sessionize each shipment's changes into bursts, so that each burst triggers one notification.

Spark's ``session_window`` needs a watermark to emit updates, and would drop late rows. Instead, each
micro-batch is merged with the stored bursts, so an arbitrarily late row can still extend a burst or
merge two. Only bursts within the session gap of the batch's rows are read and rewritten, so the
cost of a batch does not grow with a shipment's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import time_literal
from keelwatch.operators.joins import join_on
from keelwatch.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.sources.file_store import FileTransaction
from keelwatch.sources.scratch import workspace
from keelwatch.sources.store import Table
from keelwatch.streaming.runner import start_updates

BURSTS = Table(
    "bursts",
    build_schema(
        process_code=STRING,
        first_at=TIMESTAMP_NTZ,
        last_at=TIMESTAMP_NTZ,
        log_rows=LONG,
    ),
    keys=("process_code", "first_at"),
)

GAP_MINUTES = 60

# A batch is split into this many time ranges, whose bounds let the scan skip all other bursts.
_MAX_TIME_RANGES = 32
_SPAN_AGGREGATES = (
    "min(first_at) AS first_at",
    "max(last_at) AS last_at",
    "sum(log_rows) AS log_rows",
)


def start_bursts(
    changes: DataFrame,
    folder: str,
    gap_minutes: int = GAP_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that groups changes at most ``gap_minutes`` apart into :data:`BURSTS`."""

    def process_batch(batch: DataFrame, txn: FileTransaction) -> None:
        with workspace(batch.sparkSession, "bursts") as materialize:
            spans = materialize(aggregate_change_spans(batch, gap_minutes))
            affected_bursts = materialize(
                find_nearby_bursts(txn.read(BURSTS), spans, gap_minutes)
            )
            merged = merge_spans(spans.unionByName(affected_bursts), gap_minutes)
            txn.append(BURSTS, merged.sortWithinPartitions("first_at"))
            txn.delete(BURSTS, affected_bursts)

    return start_updates(
        changes.select("process_code", "logged_at"), folder, process_batch, every
    )


def aggregate_change_spans(changes: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate changes into one span per shipment and tumbling window of ``gap_minutes``.

    Changes in one window always share a burst, so skewed keys can be pre-aggregated before the shuffle.
    """
    return (
        changes.selectExpr(
            "*", "logged_at AS first_at", "logged_at AS last_at", "1L AS log_rows"
        )
        .groupBy("process_code", window("logged_at", f"{gap_minutes:d} minutes"))
        .agg(*exprs(*_SPAN_AGGREGATES))
        .drop("window")
    )


def find_nearby_bursts(
    bursts: DataFrame, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the bursts within ``gap_minutes`` of any span of the same shipment.

    The join key includes the day to avoid a Cartesian product of bursts and spans for skewed keys.
    """
    gap = f"INTERVAL {gap_minutes:d} MINUTES"
    padded_spans = spans.selectExpr(
        "process_code", f"first_at - {gap} AS since", f"last_at + {gap} AS to"
    )

    def explode_days(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(date({start_col}), date({end_col}))) AS day"
        )

    nearby_bursts = join_on(
        explode_days(
            bursts.filter(_build_time_range_predicate(padded_spans)),
            "first_at",
            "last_at",
        ),
        explode_days(padded_spans, "since", "to"),
        ["process_code", "day"],
        "left_semi",
        "last_at >= since AND first_at <= to",
    )
    return nearby_bursts.drop("day").distinct()


def _build_time_range_predicate(padded_spans: DataFrame) -> str:
    """Build a SQL predicate for bursts that may overlap the spans, using literals for Parquet pushdown."""
    days = padded_spans.selectExpr("since", "to", "unix_date(date(since)) AS day")
    days_per_range = (
        days.selectExpr(f"(max(day) - min(day)) DIV {_MAX_TIME_RANGES} + 1").first()[0]
        or 1
    )
    time_ranges = days.groupBy(expr(f"day DIV {days_per_range}")).agg(
        *exprs("min(since)", "max(to)")
    )
    predicates = [
        f"last_at >= {time_literal(start)} AND first_at <= {time_literal(end)}"
        for _, start, end in time_ranges.collect()
    ]
    return " OR ".join(predicates or ["false"])


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each shipment's spans into bursts when they are at most ``gap_minutes`` apart."""
    window_spec = "PARTITION BY process_code ORDER BY first_at, last_at"
    prev_max_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    after_gap = (
        f"first_at > {prev_max_end} + INTERVAL {gap_minutes:d} MINUTES AS after_gap"
    )
    return (
        spans.selectExpr("*", after_gap)
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS burst")
        .groupBy("process_code", "burst")
        .agg(*exprs(*_SPAN_AGGREGATES))
        .drop("burst")
    )
