"""Departure outcomes for previously polled shipments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import hours_between
from keelwatch.operators.dedup import get_ordering_columns

_SCHEDULE_COLUMNS = ("etd", "vessel", "voyage")


def outcomes(polls: DataFrame, movements: DataFrame, log: DataFrame) -> DataFrame:
    """Return each departed shipment's first and last polled schedule and its delay against both.

    A shipment has departed once all its movements are confirmed. Each input is aggregated once to
    one row per process code, and the joins reuse that partitioning.
    """
    order_cols = ", ".join(
        get_ordering_columns(polls, ["process_code", "cycle_id"], _SCHEDULE_COLUMNS)
    )
    schedules = polls.groupBy("process_code").agg(
        *exprs(
            f"max(struct(~cycle_id, {order_cols})) AS first",
            f"max(struct(cycle_id, {order_cols})) AS last",
        )
    )
    departures = movements.groupBy("process_code").agg(
        expr(
            "IF(count(confirmed_at) = count(*), max(confirmed_at), NULL) AS departed_at"
        )
    )
    log_counts = log.groupBy("process_code").agg(expr("count(*) AS log_rows"))
    joined = schedules.join(
        departures.filter("departed_at IS NOT NULL"), "process_code"
    )
    return joined.join(log_counts, "process_code", "left").selectExpr(
        "process_code",
        "last.carrier",
        "last.client",
        *(
            f"{prefix}.{name} AS {prefix}_{name}"
            for prefix in ("first", "last")
            for name in _SCHEDULE_COLUMNS
        ),
        "departed_at",
        f"{hours_between('first.etd', 'departed_at')} AS delay_hours",
        f"{hours_between('last.etd', 'departed_at')} AS unannounced_hours",
        "coalesce(log_rows, 0) AS log_rows",
    )
