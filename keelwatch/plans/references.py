"""Referential integrity checks for source tables. Dangling foreign keys appear blank in the view."""

from functools import reduce

from pyspark.sql import DataFrame

from keelwatch.functions.sql import exprs
from keelwatch.operators.joins import join_lookup
from keelwatch.plans.view import get_code_lookup
from keelwatch.sources.tables import Sources

# Maps each table's foreign key columns to the source table or code list type they reference.
FOREIGN_KEYS = {
    "movements": {
        "client_id": "parties",
        "voyage_id": "voyages",
        "origin_id": "ports",
        "destination_id": "ports",
        "vessel_id": "vessel",
        "reason_id": "reason",
        "owner_id": "staff",
        "booking_staff_id": "staff",
        "cs_staff_id": "staff",
    },
    "movement_services": {"movement_id": "movements", "supplier_id": "parties"},
    "movement_equipment": {
        "movement_id": "movements",
        "equipment_type_id": "equipment_type",
    },
    "movement_legs": {
        "movement_id": "movements",
        "location_id": "ports",
        "vessel_id": "vessel",
    },
}


def get_referenced_table(sources: Sources, target: str) -> DataFrame:
    """Return the referenced source table or code list, with the ID as its first column."""
    is_table = target in Sources._fields
    return (
        getattr(sources, target)
        if is_table
        else get_code_lookup(sources.code_lists, target)
    )


def _known_ids(sources: Sources, target: str) -> DataFrame:
    df = get_referenced_table(sources, target)
    return df.selectExpr(df.columns[0], "true")


def _find_dangling_references(sources: Sources, table: str) -> DataFrame:
    df = getattr(sources, table)
    for column, target in FOREIGN_KEYS[table].items():
        df = join_lookup(df, column, _known_ids(sources, target), f"{column}_known")
    stack_args = [
        f"'{name}', IF({name}_known, NULL, {name})" for name in FOREIGN_KEYS[table]
    ]
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, dangling_id)",
        "movement_id",
    ).filter("dangling_id IS NOT NULL")


def _count_nulls(sources: Sources, table: str) -> DataFrame:
    count_exprs = (
        f"struct('{table}' AS table_name, '{name}' AS column_name,"
        f" count(*) AS row_count, count_if({name} IS NULL) AS null_rows)"
        for name in FOREIGN_KEYS[table]
    )
    return getattr(sources, table).selectExpr(
        f"inline(array({', '.join(count_exprs)}))"
    )


def dangling_rows(sources: Sources) -> DataFrame:
    """Return ``(table_name, column_name, dangling_id, movement_id)`` per dangling reference."""
    return reduce(
        DataFrame.union,
        (_find_dangling_references(sources, table) for table in FOREIGN_KEYS),
    )


def summarize_references(sources: Sources, dangling_refs: DataFrame) -> DataFrame:
    """Count rows, nulls and :func:`dangling_rows` for each foreign key column."""
    null_counts = reduce(
        DataFrame.union, (_count_nulls(sources, table) for table in FOREIGN_KEYS)
    )
    dangling_counts = dangling_refs.groupBy("table_name", "column_name").agg(
        *exprs(
            "count(*) AS dangling_rows", "count(DISTINCT dangling_id) AS dangling_ids"
        )
    )
    return null_counts.join(
        dangling_counts, ["table_name", "column_name"], "left"
    ).fillna(0)
