"""Reconcile each port's planned weekly departures between consecutive polls."""

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs, is_one_of
from keelwatch.operators.history import align_history

INFLOWS = ("added", "rolled_in", "other_in")
OUTFLOWS = ("removed", "rolled_out", "other_out")


def departure_week_bridge(
    polls: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Count opening and closing shipments and flows per slot for each poll after the first.

    A slot is a nullable ``origin_port`` paired with the Monday of a departure week. A roll is a
    move to a later week at the same port. ``opening`` + inflows - outflows equals ``closing``.
    """
    aligned = align_history(polls, ["process_code"], ["etd", "origin_port"], calendar)
    slots = aligned.filter("previous_cycle IS NOT NULL").selectExpr(
        "cycle_id", f"{_slot_expr('old')} AS left", f"{_slot_expr('new')} AS entered"
    )
    is_roll = "left.origin_port <=> entered.origin_port AND left.week_start < entered.week_start"

    def build_flow_expr(slot: str, other_slot: str, kinds: tuple[str, str, str]) -> str:
        template = "CASE WHEN {} IS NULL THEN '{}' WHEN {} THEN '{}' ELSE '{}' END"
        return f"struct({slot} AS slot, {template.format(other_slot, kinds[0], is_roll, *kinds[1:])} AS move)"

    outflow = build_flow_expr("left", "entered", OUTFLOWS)
    inflow = build_flow_expr("entered", "left", INFLOWS)
    unchanged = "struct(left AS slot, 'stayed' AS move)"
    flows = slots.selectExpr(
        "cycle_id",
        f"inline(IF(left <=> entered, array({unchanged}), array({outflow}, {inflow})))",
    )
    count_exprs = (
        f"count_if({is_one_of('move', ['stayed', *OUTFLOWS])}) AS opening",
        *(f"count_if(move = '{kind}') AS {kind}" for kind in (*INFLOWS, *OUTFLOWS)),
        f"count_if({is_one_of('move', ['stayed', *INFLOWS])}) AS closing",
    )
    slot_flows = flows.filter("slot IS NOT NULL").select("cycle_id", "slot.*", "move")
    return slot_flows.groupBy("cycle_id", "origin_port", "week_start").agg(
        *exprs(*count_exprs)
    )


def _slot_expr(side: str) -> str:
    week_start = f"trunc(CAST({side}.etd AS DATE), 'week') AS week_start"
    return f"IF({side} IS NULL, NULL, struct({side}.origin_port AS origin_port, {week_start}))"
