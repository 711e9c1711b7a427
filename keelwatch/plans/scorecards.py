"""Metrics on carrier schedule changes and their impact on clients and shipping lanes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.labels import sum_container_quantities, severity
from keelwatch.functions.sql import exprs
from keelwatch.functions.text import strip_white_space
from keelwatch.functions.times import hours_between, parse_log_timestamp
from keelwatch.operators.diff import any_column_differs
from keelwatch.operators.history import steps
from keelwatch.operators.joins import join_on, join_lookup
from keelwatch.operators.ranking import describe_distribution, with_rank
from keelwatch.plans.report import change_counts

# A spike day has at least this many changed shipments and exceeds this factor of the trailing mean.
MIN_SPIKE_SHIPMENTS = 5
SPIKE_FACTOR = 2
TREND_DAYS = 7

# Hours between a log row's old and new values; null unless both parse as timestamps.
SLIP_HOURS = hours_between(
    parse_log_timestamp("old_value"), parse_log_timestamp("new_value")
)


def carrier_roll_rates(polls: DataFrame) -> DataFrame:
    """Compute the share of each carrier's shipments rolled to a different, later sailing."""
    is_roll = f"{any_column_differs('vessel', 'voyage')} AND new.etd > old.etd"
    return (
        steps(polls, ["process_code"], ["etd", "vessel", "carrier", "voyage"])
        .groupBy("process_code", expr("old.carrier AS carrier"))
        .agg(expr(f"count_if({is_roll}) AS rolls"))
        .groupBy("carrier")
        .agg(
            *exprs(
                "count(*) AS shipments",
                "count_if(rolls > 0) AS rolled_shipments",
                "sum(rolls) AS rolls",
            )
        )
        .selectExpr("*", "rolled_shipments / shipments AS roll_rate")
    )


def etd_slip_by_carrier(log: DataFrame) -> DataFrame:
    """Compute exact summary statistics of ETD slip, in hours, per carrier."""
    slips = (
        log.filter("field = 'etd'")
        .distinct()
        .selectExpr("carrier", f"{SLIP_HOURS} AS slip")
    )
    stats = describe_distribution(
        slips, ["carrier"], "slip", {"median_hours": 50, "p90_hours": 90}
    )
    return stats.selectExpr(
        "carrier",
        "present AS readable",
        "missing AS unreadable",
        "mean AS mean_hours",
        "median_hours",
        "p90_hours",
        "max AS max_hours",
    )


def daily_change_trend(log: DataFrame) -> DataFrame:
    """Count changed shipments per carrier and log date, and compare with the prior week's mean."""
    changes = log.selectExpr(
        "carrier", "CAST(logged_at AS DATE) AS log_date", "process_code"
    )
    daily_counts = changes.groupBy("carrier", "log_date").agg(
        expr("count(DISTINCT process_code) AS shipments")
    )
    # Each carrier's map and the date list are bounded at one entry per day, regardless of log size.
    series = daily_counts.groupBy("carrier").agg(
        expr("map_from_entries(collect_list(struct(log_date, shipments))) AS by_date")
    )
    dates = (
        changes.select("log_date")
        .distinct()
        .selectExpr("collect_list(log_date)")
        .scalar()
    )
    trailing_sum = (
        "sum(shipments) OVER (PARTITION BY carrier ORDER BY unix_date(log_date)"
        f" RANGE BETWEEN {TREND_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    return (
        series.select("carrier", "by_date", dates.alias("dates"))
        .selectExpr("carrier", "by_date", "explode(dates) AS log_date")
        .selectExpr(
            "carrier", "log_date", "coalesce(by_date[log_date], 0) AS shipments"
        )
        .selectExpr("*", f"coalesce({trailing_sum}, 0) / {TREND_DAYS} AS previous_mean")
        .selectExpr(
            "*",
            f"shipments >= {MIN_SPIKE_SHIPMENTS} AND shipments > {SPIKE_FACTOR} * previous_mean"
            " AS is_spike",
        )
    )


def reason_breakdown(log: DataFrame) -> DataFrame:
    """Compute exact counts by carrier and transfer reason, with subtotals and a grand total.

    Distinct counts use multi-stage aggregation, which avoids expanding every row once per
    distinct aggregate.
    """
    normalized_reason = f"nullif({strip_white_space('lower(transfer_reason)')}, '')"
    grouping_sets = (
        "struct('carrier_reason' AS level, carrier, reason)",
        "struct('carrier' AS level, carrier, NULL AS reason)",
        "struct('reason' AS level, NULL AS carrier, reason)",
        "struct('total' AS level, NULL AS carrier, NULL AS reason)",
    )
    group_keys = ("level", "carrier", "reason")
    shipments = (
        log.groupBy("process_code", "cycle_id", "carrier", "transfer_reason")
        .count()
        .selectExpr("*", f"{normalized_reason} AS reason")
        .selectExpr(
            "process_code",
            "cycle_id",
            "count",
            f"inline(array({', '.join(grouping_sets)}))",
        )
        .groupBy(*group_keys, "process_code")
        .agg(
            *exprs("sum(count) AS log_rows", "count(DISTINCT cycle_id) AS change_sets")
        )
    )
    total_placeholder = log.sparkSession.sql("SELECT 'total' AS level")
    return (
        shipments.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "coalesce(sum(log_rows), 0) AS log_rows",
                "coalesce(sum(change_sets), 0) AS change_sets",
                "count(log_rows) AS shipments",
            )
        )
    )


def client_totals(log: DataFrame) -> DataFrame:
    """Count log rows, changed shipments and their containers per client."""
    return (
        log.groupBy("client", "process_code")
        .agg(
            *exprs(
                "count(*) AS log_rows",
                f"max({sum_container_quantities('containers')}) AS containers",
            )
        )
        .groupBy("client")
        .agg(
            *exprs(
                "sum(log_rows) AS log_rows",
                "count(*) AS shipments",
                "sum(containers) AS container_count",
            )
        )
    )


def client_impact(totals: DataFrame) -> DataFrame:
    """Rank :func:`client_totals` by the number of containers affected by changes."""
    return with_rank(totals, "container_count", "impact_rank")


def lane_severity(watched: DataFrame, ports: DataFrame, log: DataFrame) -> DataFrame:
    """Count open shipments by severity for each origin and destination port pair."""
    lanes = join_lookup(watched, "origin_id", ports, "origin_port")
    lanes = join_lookup(lanes, "destination_id", ports, "destination_port")
    shipments = lanes.select(
        "origin_port", "destination_port", "process_code"
    ).distinct()
    tier_counts = (
        f"count_if({severity('change_count')} = '{tier}') AS {tier}"
        for tier in ("low", "medium", "high")
    )
    return (
        join_on(shipments, change_counts(log), ["process_code"], "left")
        .groupBy("origin_port", "destination_port")
        .agg(
            *exprs(
                "count(*) AS shipments",
                "count_if(change_count IS NULL) AS unchanged",
                *tier_counts,
            )
        )
    )
