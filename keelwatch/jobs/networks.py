"""Graph analyses of bookings, routes and rolled cargo."""

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs
from keelwatch.operators.graph import (
    connected_components,
    longest_path_lengths,
    page_rank,
    shortest_path_lengths,
)
from keelwatch.operators.joins import join_on
from keelwatch.plans.links import (
    booking_edges,
    shipment_booking_pairs,
    port_edges,
    roll_edges,
    sailing_edges,
)
from keelwatch.sources.scratch import materialize


def booking_groups(*tables: DataFrame) -> DataFrame:
    """Group process codes into connected components linked by shared bookings in any table."""
    booking_pairs = materialize(shipment_booking_pairs(*tables), "ties")
    components = connected_components(booking_edges(booking_pairs)).toDF(
        "process_code", "component"
    )
    components = materialize(components, "components")
    groups = components.groupBy("component").agg(
        *exprs("min(process_code) AS group_code", "count(*) AS group_size")
    )
    memberships = join_on(components, groups, ["component"])
    codes = booking_pairs.select("process_code").distinct()
    return codes.join(memberships, "process_code", "left").selectExpr(
        "process_code",
        "coalesce(group_code, process_code) AS group_code",
        "coalesce(group_size, 1) AS group_size",
    )


def port_reachability(
    movements: DataFrame, legs: DataFrame, ports: DataFrame
) -> DataFrame:
    """Compute the minimum number of sea legs between ports, over previously used routes."""
    hops = shortest_path_lengths(port_edges(movements, legs, ports))
    return hops.selectExpr("src AS from_id", "dst AS to_id", "hops")


def sailing_overflow_rank(polls: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score sailings with PageRank by the displaced cargo they receive, directly or indirectly."""
    edges = materialize(sailing_edges(polls), "moves")
    move_counts = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, entering, leaving)"
        )
        .groupBy("node")
        .agg(*exprs("sum(entering) AS moves_in", "sum(leaving) AS moves_out"))
    )
    scored = move_counts.join(page_rank(edges, damping).hint("merge"), "node")
    return scored.select("node.*", "moves_in", "moves_out", "score")


def roll_cascades(polls: DataFrame) -> DataFrame:
    """Return the longest roll chain length and the earliest upstream date for each departure."""
    path_lengths = longest_path_lengths(roll_edges(polls), label="node.etd_date")
    return path_lengths.selectExpr("node.*", "depth", "lowest AS first_date")
