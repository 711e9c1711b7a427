"""Build graph edge tables ``(src, dst)`` from bookings, routes and rolled cargo."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import exprs
from keelwatch.functions.times import hour_number
from keelwatch.operators.diff import any_column_differs
from keelwatch.operators.history import steps
from keelwatch.operators.joins import join_on
from keelwatch.operators.running import with_previous


def shipment_booking_pairs(*dfs: DataFrame) -> DataFrame:
    """Return distinct ``(process_code, booking)`` pairs, converting empty bookings to null."""
    pair_dfs = (
        df.selectExpr("process_code", "nullif(booking, '') AS booking") for df in dfs
    )
    return (
        reduce(DataFrame.union, pair_dfs).filter("process_code IS NOT NULL").distinct()
    )


def booking_edges(booking_pairs: DataFrame) -> DataFrame:
    """Build edges from each process code to the minimum code in each of its shared bookings.

    This gives the same connected components as all-pairs edges, with one edge per code and booking.
    """
    booked = booking_pairs.filter("booking IS NOT NULL")
    hubs = booked.groupBy("booking").agg(
        *exprs("min(process_code) AS dst", "count(*) AS codes")
    )
    shared_bookings = join_on(booked, hubs.filter("codes > 1"), ["booking"])
    return shared_bookings.selectExpr("process_code AS src", "dst")


def port_edges(movements: DataFrame, legs: DataFrame, ports: DataFrame) -> DataFrame:
    """Build edges between consecutive stops on each route, where both are known ports."""
    # Stop order: origin, legs with an ETD, legs without an ETD, destination.
    endpoints = movements.selectExpr(
        "movement_id",
        "stack(2, 0, origin_id, 3, destination_id) AS (stage, location_id)",
    )
    port_calls = legs.selectExpr(
        "movement_id", "IF(etd IS NULL, 2, 1) AS stage", "location_id", "etd"
    )
    port_calls = join_on(
        port_calls.distinct(),
        movements.select("movement_id"),
        ["movement_id"],
        "left_semi",
    )
    stops = endpoints.unionByName(port_calls, allowMissingColumns=True).selectExpr(
        "movement_id",
        f"struct(stage, {hour_number('etd')} AS hour) AS period",
        "etd",
        "location_id IS NULL AS nowhere",
        "location_id",
    )
    port_ids = ports.select("location_id")
    return (
        with_previous(
            stops, ["movement_id"], ["period", "etd", "nowhere", "location_id"]
        )
        .selectExpr("previous.location_id AS src", "location_id AS dst")
        .distinct()
        .join(port_ids.toDF("src"), "src", "left_semi")
        .join(port_ids.toDF("dst"), "dst", "left_semi")
    )


def _sailing_transitions(polls: DataFrame) -> DataFrame:
    """Return transitions between sailings where vessel and voyage are non-null on both sides."""
    not_null_checks = (
        f"{side}.vessel IS NOT NULL AND {side}.voyage IS NOT NULL"
        for side in ("old", "new")
    )
    transitions = steps(polls, ["process_code"], ["etd", "vessel", "voyage"])
    return transitions.filter(
        " AND ".join([*not_null_checks, any_column_differs("vessel", "voyage")])
    )


def sailing_edges(polls: DataFrame) -> DataFrame:
    """Build edges between sailings ``(vessel, voyage)``, with the transfer count as ``weight``."""
    vertex_exprs = exprs(
        "struct(old.vessel, old.voyage) AS src", "struct(new.vessel, new.voyage) AS dst"
    )
    return (
        _sailing_transitions(polls)
        .select(*vertex_exprs)
        .groupBy("src", "dst")
        .agg(expr("count(*) AS weight"))
    )


def roll_edges(polls: DataFrame) -> DataFrame:
    """Link each departure ``(vessel, voyage, etd_date)`` to the later ones its cargo rolled to."""
    vertex_exprs = (
        f"struct({side}.vessel, {side}.voyage, CAST({side}.etd AS DATE) AS etd_date) AS {alias}"
        for side, alias in (("old", "src"), ("new", "dst"))
    )
    return (
        _sailing_transitions(polls)
        .selectExpr(*vertex_exprs)
        .filter("dst.etd_date > src.etd_date")
    )
