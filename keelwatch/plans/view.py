"""The view of open ocean exports, which the monitor polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.labels import LIST_SEPARATOR, quantity_label, join_sorted
from keelwatch.functions.sql import exprs, text_literal
from keelwatch.operators.joins import join_on, join_lookup
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import SHIPMENT
from keelwatch.sources.tables import Sources

# Ocean export codes start with EM, case-insensitively. Listing each variant allows predicate
# pushdown to Parquet and JDBC sources, which is not supported for ILIKE.
EXPORT_PREFIXES = ("EM", "Em", "eM", "em")
# The service type of ocean freight, whose supplier is the carrier.
FREIGHT_SERVICE = 1

IS_EXPORT = (
    "(" + " OR ".join(f"startswith(process_code, '{p}')" for p in EXPORT_PREFIXES) + ")"
)
IS_OPEN = "(etd IS NOT NULL AND confirmed_at IS NULL AND closed_at IS NULL)"

VIEW_COLUMNS = (*SHIPMENT.names[:3], "destination_port", *SHIPMENT.names[3:])


def filter_open_exports(movements: DataFrame) -> DataFrame:
    """Return export movements that have an ETD and have neither departed nor been closed."""
    return movements.filter(f"{IS_EXPORT} AND {IS_OPEN}")


def filter_freight_services(services: DataFrame) -> DataFrame:
    """Return ocean freight services with a non-null ``movement_id``."""
    return services.filter(
        f"service_type = {FREIGHT_SERVICE} AND movement_id IS NOT NULL"
    )


def watched_movements(movements: DataFrame, services: DataFrame) -> DataFrame:
    """Return the view's movements, without duplicating those with multiple freight services."""
    freight_movement_ids = (
        filter_freight_services(services).select("movement_id").distinct()
    )
    return filter_open_exports(movements).join(
        freight_movement_ids, "movement_id", "left_semi"
    )


def get_code_lookup(code_lists: DataFrame, kind: str) -> DataFrame:
    """Return the id-to-name lookup for one code list: vessel, reason or equipment_type."""
    return code_lists.filter(f"kind = {text_literal(kind)}").select("code_id", "name")


def with_equipment_type(equipment: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add the ``equipment_type`` name to each container."""
    type_lookup = get_code_lookup(code_lists, "equipment_type")
    return join_lookup(equipment, "equipment_type_id", type_lookup, "equipment_type")


def equipment_counts(equipment: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count containers per movement and type name. Unknown types form one null group."""
    by_type = with_equipment_type(equipment, code_lists).groupBy(
        "movement_id", "equipment_type"
    )
    return by_type.agg(expr("count(*) AS quantity"))


def container_lists(equipment: DataFrame, code_lists: DataFrame) -> DataFrame:
    """List ``containers`` per movement, e.g. ``2 X 20DC / 1 X 40HC``, omitting unknown types."""
    label = quantity_label("quantity", "equipment_type")
    list_expr = (
        f"listagg({label}, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY equipment_type)"
    )
    counts = equipment_counts(equipment, code_lists)
    return counts.groupBy("movement_id").agg(expr(f"{list_expr} AS containers"))


def with_leg_names(
    legs: DataFrame, ports: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Add the ``port`` and ``vessel`` names to each transshipment leg."""
    with_port = join_lookup(legs, "location_id", ports, "port")
    return join_lookup(
        with_port, "vessel_id", get_code_lookup(code_lists, "vessel"), "vessel"
    )


def leg_summaries(
    legs: DataFrame, ports: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Aggregate each movement's legs into the earliest ETD and the distinct ports and vessels.

    The lists are sorted so that input row order cannot cause spurious changes. Their size is
    bounded by the two dimension tables, regardless of how many legs a movement has.
    """
    by_movement = with_leg_names(legs, ports, code_lists).groupBy("movement_id")
    return by_movement.agg(
        *exprs(
            "min(etd) AS transship_etd",
            f"{join_sorted('collect_set(port)')} AS transship_ports",
            f"{join_sorted('collect_set(vessel)')} AS transship_vessels",
        )
    )


def with_rollups(movements: DataFrame, sources: Sources) -> DataFrame:
    """Add the container list and leg summary, pre-aggregated to avoid join fan-out."""
    containers = container_lists(sources.movement_equipment, sources.code_lists)
    legs = leg_summaries(sources.movement_legs, sources.ports, sources.code_lists)
    return movements.join(containers, "movement_id", "left").join(
        legs, "movement_id", "left"
    )


def prune_child_tables(sources: Sources) -> Sources:
    """Filter services, containers and legs to open exports, a small fraction of the history.

    Child rows are not shuffled. If the open exports are too large to broadcast, the filter admits
    a few false positives, which are dropped by the later joins to movements.
    """
    key_filter = SemiJoinFilter(
        filter_open_exports(sources.movements).select("movement_id")
    )
    child_tables = "movement_services", "movement_equipment", "movement_legs"
    return sources._replace(
        **{name: key_filter.candidates(getattr(sources, name)) for name in child_tables}
    )


def with_booking_names(movements: DataFrame, sources: Sources) -> DataFrame:
    """Add the names of the client, voyage, vessel and transfer reason."""
    df = join_lookup(movements, "client_id", sources.parties, "client")
    df = join_lookup(df, "voyage_id", sources.voyages, "voyage")
    df = join_lookup(
        df, "vessel_id", get_code_lookup(sources.code_lists, "vessel"), "vessel"
    )
    return join_lookup(
        df,
        "reason_id",
        get_code_lookup(sources.code_lists, "reason"),
        "transfer_reason",
    )


def with_carriers(movements: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per movement and freight service, with the supplier's name as ``carrier``."""
    services = filter_freight_services(sources.movement_services).select(
        "movement_id", "supplier_id"
    )
    carriers = join_lookup(services, "supplier_id", sources.parties, "carrier")
    return join_on(carriers, movements, ["movement_id"])


def with_ports_and_contacts(movements: DataFrame, sources: Sources) -> DataFrame:
    """Add the origin and destination port names and the three contact email addresses."""
    df = join_lookup(movements, "origin_id", sources.ports, "origin_port")
    df = join_lookup(df, "destination_id", sources.ports, "destination_port")
    df = join_lookup(df, "owner_id", sources.staff, "owner_email")
    df = join_lookup(df, "booking_staff_id", sources.staff, "booking_email")
    return join_lookup(df, "cs_staff_id", sources.staff, "cs_email")


def shipment_view(sources: Sources) -> DataFrame:
    """Return open ocean exports with names, legs and containers, one row per freight service.

    Outer joins run in the order written. Services are joined late because they can fan out a
    movement, and ports and contacts last so that their text columns are never shuffled.
    """
    sources = prune_child_tables(sources)
    df = with_rollups(filter_open_exports(sources.movements), sources)
    df = with_carriers(with_booking_names(df, sources), sources)
    return with_ports_and_contacts(df, sources).select(*VIEW_COLUMNS)
