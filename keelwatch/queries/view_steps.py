"""Intermediate steps of the shipment view, for tracing the source of a row or missing value."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.labels import quantity_label
from keelwatch.jobs.statement import run_statement
from keelwatch.plans import view
from keelwatch.schemas import SHIPMENT
from keelwatch.sources.tables import read_sources, read_table, read_tables

DEPARTURES_BY_PORT = """
    SELECT ports.name AS origin_port, count(*) AS movement_count, count(confirmed_at) AS departed
    FROM movements LEFT JOIN ports ON ports.location_id = movements.origin_id
    GROUP BY ports.name
"""

_EQUIPMENT_TABLES = ("movement_equipment", "code_lists")
_LEG_TABLES = ("movement_legs", "ports", "code_lists")


def departures_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all movements (open or not) and confirmed departures per origin port using SQL."""
    return run_statement(spark, data_dir, DEPARTURES_BY_PORT)


def export_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements whose process code identifies them as ocean exports."""
    return read_table(spark, data_dir, "movements").filter(view.IS_EXPORT)


def open_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled movements in any trade that have not departed or been closed."""
    return read_table(spark, data_dir, "movements").filter(view.IS_OPEN)


def freight_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter movement services to ocean freight purchases."""
    return view.filter_freight_services(
        read_table(spark, data_dir, "movement_services")
    )


def movement_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier for each of a movement's freight services."""
    sources = read_sources(spark, data_dir)
    enriched = view.with_carriers(sources.movements, sources)
    return enriched.select("movement_id", "process_code", "carrier")


def movement_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vessel, voyage, client and transfer reason for each movement."""
    sources = read_sources(spark, data_dir)
    enriched = view.with_booking_names(sources.movements, sources)
    return enriched.select(
        "movement_id", "vessel", "voyage", "client", "transfer_reason"
    )


def movement_ports_and_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the origin port, destination port and contact emails for each movement."""
    sources = read_sources(spark, data_dir)
    return view.with_ports_and_contacts(sources.movements, sources).select(
        "movement_id",
        "origin_port",
        "destination_port",
        "owner_email",
        "booking_email",
        "cs_email",
    )


def movement_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movement's container list and leg summary, or null where no rows match."""
    sources = read_sources(spark, data_dir)
    return view.with_rollups(sources.movements, sources).select(
        "movement_id",
        "containers",
        "transship_etd",
        "transship_ports",
        "transship_vessels",
    )


def equipment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count containers by movement and equipment type."""
    return view.equipment_counts(*read_tables(spark, data_dir, *_EQUIPMENT_TABLES))


def equipment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a container list label to each equipment count, or null if the type is unknown."""
    label_expr = quantity_label("quantity", "equipment_type")
    return equipment_counts(spark, data_dir).selectExpr("*", f"{label_expr} AS label")


def container_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the container list for each movement with equipment."""
    return view.container_lists(*read_tables(spark, data_dir, *_EQUIPMENT_TABLES))


def legs_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transshipment leg with its port and vessel names."""
    legs = view.with_leg_names(*read_tables(spark, data_dir, *_LEG_TABLES))
    return legs.select("movement_id", "etd", "port", "vessel")


def leg_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct transshipment ports and vessels for each movement with legs."""
    return view.leg_summaries(*read_tables(spark, data_dir, *_LEG_TABLES)).drop(
        "transship_etd"
    )


def earliest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest transshipment ETD for each movement with legs."""
    summaries = view.leg_summaries(*read_tables(spark, data_dir, *_LEG_TABLES))
    return summaries.select("movement_id", "transship_etd")


def next_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shipment view columns that the next cycle would store."""
    return view.shipment_view(read_sources(spark, data_dir)).select(*SHIPMENT.names)
