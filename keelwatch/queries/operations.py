"""Operational worklists and graph analyses of bookings, routes and rolled cargo."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import networks
from keelwatch.plans import worklists
from keelwatch.plans.outcomes import outcomes
from keelwatch.plans.view import watched_movements
from keelwatch.queries.settings import POLLED_AT
from keelwatch.sources.scratch import new_scratch_path, write_table
from keelwatch.sources.tables import read_table, read_tables


def overdue_departures(
    spark: SparkSession, data_dir: str, now: datetime = POLLED_AT
) -> DataFrame:
    """Return open shipments past their ETD, with evidence that their vessel has departed."""
    movements, services, staff = read_tables(
        spark, data_dir, "movements", "movement_services", "staff"
    )
    monitored_movements = watched_movements(movements, services)
    return worklists.overdue_departures(monitored_movements, movements, staff, now)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open shipments whose connecting vessel's ETD is on or before the first vessel's."""
    movements, services, legs, ports = read_tables(
        spark, data_dir, "movements", "movement_services", "movement_legs", "ports"
    )
    return worklists.missed_connections(
        watched_movements(movements, services), legs, ports
    )


def sailing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open cargo per sailing to show the impact of a cancellation."""
    table_names = (
        "movements",
        "movement_services",
        "movement_equipment",
        "code_lists",
        "voyages",
    )
    movements, services, *other_tables = read_tables(spark, data_dir, *table_names)
    return worklists.sailing_load(watched_movements(movements, services), *other_tables)


def etd_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed updates: open shipments whose ETD differs from most on the same port call."""
    tables = read_tables(spark, data_dir, "movements", "movement_services")
    return worklists.etd_mismatches(watched_movements(*tables))


def rebooking_options(
    spark: SparkSession, data_dir: str, now: datetime = POLLED_AT
) -> DataFrame:
    """Return each open shipment's next alternative sailing between its ports and the wait time."""
    movements, services = read_tables(spark, data_dir, "movements", "movement_services")
    return worklists.rebooking_options(
        watched_movements(movements, services), movements, now
    )


def shipment_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each departed shipment's outcome so it is retained after its history is purged."""
    tables = read_tables(
        spark, data_dir, "shipment_snapshots", "movements", "change_log"
    )
    return write_table(
        outcomes(*tables), f"{work_dir or new_scratch_path(spark, 'outcomes')}/outcomes"
    )


def booking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipments connected by shared or replaced bookings."""
    tables = read_tables(
        spark, data_dir, "movements", "shipment_snapshots", "change_log"
    )
    return networks.booking_groups(*tables)


def port_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of sea legs between ports, for rerouting rolled cargo."""
    tables = read_tables(spark, data_dir, "movements", "movement_legs", "ports")
    return networks.port_reachability(*tables)


def sailing_overflow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sailings by how much rolled cargo they ultimately receive."""
    return networks.sailing_overflow_rank(
        read_table(spark, data_dir, "shipment_snapshots")
    )


def roll_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the chain of cargo rolls leading to each departure."""
    return networks.roll_cascades(read_table(spark, data_dir, "shipment_snapshots"))
