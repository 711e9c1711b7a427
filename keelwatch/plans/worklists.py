"""Worklists of currently open shipments for the operations teams.

``watched`` is the result of :func:`keelwatch.plans.view.watched_movements`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import hour_number, hours_between, time_literal
from keelwatch.operators.joins import join_on, join_lookup
from keelwatch.operators.running import with_running_aggregate
from keelwatch.plans.view import get_code_lookup

# A port call is one sailing's stop at one port of loading.
_PORT_CALL_KEYS = ("vessel_id", "voyage_id", "origin_id")
_LANE_KEYS = ("origin_id", "destination_id")


def overdue_departures(
    watched: DataFrame, movements: DataFrame, staff: DataFrame, now: datetime
) -> DataFrame:
    """Find open shipments past their ETD, with the earliest confirmation on the same port call."""
    confirmed = movements.dropna(subset=[*_PORT_CALL_KEYS, "confirmed_at"])
    departures = confirmed.groupBy(*_PORT_CALL_KEYS).agg(
        F.expr("min(confirmed_at) AS sailed_at")
    )
    overdue = join_on(
        watched.filter(f"etd < {time_literal(now)}"),
        departures,
        _PORT_CALL_KEYS,
        "left",
    )
    return join_lookup(overdue, "owner_id", staff, "owner_email").selectExpr(
        "movement_id",
        "process_code",
        "etd",
        f"({time_literal(now)} - etd) DIV INTERVAL 1 DAY AS days_overdue",
        "owner_email",
        "sailed_at",
    )


def missed_connections(
    watched: DataFrame, legs: DataFrame, ports: DataFrame
) -> DataFrame:
    """Find open shipments with a transshipment leg whose ETD is at or before the origin ETD."""
    dated_legs = (
        legs.filter("etd IS NOT NULL").distinct().withColumnRenamed("etd", "leg_etd")
    )
    shipments = watched.select("movement_id", "process_code", "etd")
    earliest_leg = "min(struct(leg_etd, location_id IS NULL AS nowhere, location_id))"
    missed = (
        join_on(dated_legs, shipments, ["movement_id"], condition="leg_etd <= etd")
        .groupBy(*shipments.columns)
        .agg(*exprs("count(*) AS missed_legs", f"{earliest_leg} AS leg"))
        .select(*shipments.columns, "missed_legs", "leg.leg_etd", "leg.location_id")
    )
    return join_lookup(missed, "location_id", ports, "leg_port").drop("location_id")


def sailing_load(
    watched: DataFrame, equipment: DataFrame, code_lists: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Count open movements, clients and containers per vessel and voyage."""
    container_counts = equipment.groupBy("movement_id").agg(
        F.expr("count(*) AS containers")
    )
    aggregates = {
        "movement_count": "count(*)",
        "client_count": "count(DISTINCT client_id)",
        "container_count": "coalesce(sum(containers), 0)",
        "first_etd": "min(etd)",
        "last_etd": "max(etd)",
    }
    sailings = (
        watched.join(container_counts, "movement_id", "left")
        .groupBy("vessel_id", "voyage_id")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in aggregates.items())))
    )
    enriched = join_lookup(sailings, "voyage_id", voyages, "voyage")
    enriched = join_lookup(
        enriched, "vessel_id", get_code_lookup(code_lists, "vessel"), "vessel"
    )
    return enriched.select("vessel_id", "voyage_id", "vessel", "voyage", *aggregates)


def etd_mismatches(watched: DataFrame) -> DataFrame:
    """Find open shipments whose ETD date differs from the strict majority on their port call."""
    shipments = watched.dropna(subset=_PORT_CALL_KEYS).withColumn(
        "day", F.expr("CAST(etd AS DATE)")
    )
    port_calls = (
        shipments.groupBy(*_PORT_CALL_KEYS, "day").count().groupBy(*_PORT_CALL_KEYS)
    )
    port_calls = port_calls.agg(
        *exprs(
            "max_by(day, count) usual_date",
            "sum(count) call_movements",
            "max(count) agreeing",
        )
    )
    conflicts = port_calls.filter(
        "2 * agreeing > call_movements AND agreeing < call_movements"
    )
    return join_on(
        shipments, conflicts, _PORT_CALL_KEYS, condition="day != usual_date"
    ).selectExpr(
        "movement_id",
        "process_code",
        *_PORT_CALL_KEYS,
        "etd",
        "usual_date",
        "CAST(datediff(day, usual_date) AS BIGINT) AS days_off",
        "call_movements",
        "agreeing",
    )


def rebooking_options(
    watched: DataFrame, movements: DataFrame, now: datetime
) -> DataFrame:
    """Find each open shipment's next alternative sailing on its lane and the wait in hours.

    This as-of join uses running aggregates to avoid a pairwise join. Each departure on a lane is
    first assigned a ``fallback``: the next departure of a different sailing. A shipment is then
    matched to the first departure after its own, or to that departure's fallback if the shipment
    is already booked on that sailing.
    """

    def with_next_value(
        df: DataFrame, value_expr: str, output_column: str
    ) -> DataFrame:
        # Sort by descending ETD, shipments first on ties, so they match strictly later departures.
        running = with_running_aggregate(
            df,
            _LANE_KEYS,
            slice_by=f"-{hour_number('etd')}",
            order_by="etd DESC, departure DESC NULLS FIRST",
            combine="min",
            value=value_expr,
        )
        return running.withColumnRenamed("before", output_column).drop("overall")

    def is_same_sailing(departure: str) -> str:
        return (
            f"{departure}.vessel_id = vessel_id AND {departure}.voyage_id = voyage_id"
        )

    is_pending = (
        f"confirmed_at IS NULL AND closed_at IS NULL AND etd > {time_literal(now)}"
    )
    options = (
        movements.filter(is_pending)
        .select(*_LANE_KEYS, "etd", "vessel_id", "voyage_id")
        .dropna()
    )
    options = options.distinct().selectExpr(
        "*", "struct(etd, vessel_id, voyage_id) AS departure"
    )
    options = with_next_value(options, "departure", "following")
    alternative_expr = f"IF({is_same_sailing('following')}, NULL, following)"
    options = with_next_value(options, alternative_expr, "later_switch").selectExpr(
        *_LANE_KEYS,
        "etd",
        "departure",
        f"coalesce({alternative_expr}, later_switch) AS fallback",
    )

    shipments = watched.select(
        "movement_id", "process_code", "etd", *_LANE_KEYS, "vessel_id", "voyage_id"
    )
    timeline = shipments.unionByName(options, allowMissingColumns=True)
    candidate_expr = "IF(departure IS NULL, NULL, struct(departure, fallback))"
    chosen_expr = f"IF({is_same_sailing('offer.departure')}, offer.fallback, offer.departure) AS chosen"
    matched = with_next_value(timeline, candidate_expr, "offer").filter(
        "departure IS NULL"
    )
    return matched.selectExpr("*", chosen_expr).selectExpr(
        "movement_id",
        "process_code",
        "etd",
        *(
            f"chosen.{name} AS next_{name}"
            for name in ("etd", "vessel_id", "voyage_id")
        ),
        f"{hours_between('etd', 'chosen.etd')} AS wait_hours",
    )
