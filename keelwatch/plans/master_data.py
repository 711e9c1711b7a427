"""Find duplicate vessels, ports and parties in the master data.

Duplicates split aggregate totals and cause spurious changes when a shipment switches spellings.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from keelwatch.functions.sql import exprs
from keelwatch.functions.text import normalize_name
from keelwatch.operators.joins import join_on
from keelwatch.plans.references import FOREIGN_KEYS, get_referenced_table
from keelwatch.sources.tables import Sources

# Maps each table or code list checked for duplicates to its entity type.
ENTITY_TYPES = {"parties": "party", "ports": "port", "vessel": "vessel"}


def find_duplicate_entries(sources: Sources) -> DataFrame:
    """Return entries with the same entity type and name, ignoring case and whitespace.

    Each row includes ``group_size``, ``uses`` (its reference count) and ``keep_id``: the group's
    most referenced entry, with ties broken by lowest ID. Null and blank names are excluded.
    """
    entity_dfs = (
        get_referenced_table(sources, target)
        .toDF("entry_id", "name")
        .withColumn("kind", lit(entity_type))
        for target, entity_type in ENTITY_TYPES.items()
    )
    normalized = reduce(DataFrame.union, entity_dfs).selectExpr(
        "*", f"{normalize_name('name')} AS spelling"
    )
    non_blank = normalized.filter("spelling != ''")
    entries = non_blank.join(
        count_entry_references(sources), ["kind", "entry_id"], "left"
    ).fillna({"uses": 0})
    groups = entries.groupBy("kind", "spelling").agg(
        *exprs(
            "count(*) AS group_size",
            "min_by(entry_id, struct(-uses, entry_id)) AS keep_id",
        )
    )
    duplicates = join_on(entries, groups.filter("group_size > 1"), ["kind", "spelling"])
    return duplicates.select(
        "kind", "entry_id", "name", "group_size", "uses", "keep_id"
    )


def count_entry_references(sources: Sources) -> DataFrame:
    """Count references to each ``(kind, entry_id)``, scanning each source table once."""
    references = []
    for table, foreign_keys in FOREIGN_KEYS.items():
        stack_args = [
            f"'{ENTITY_TYPES[target]}', {name}"
            for name, target in foreign_keys.items()
            if target in ENTITY_TYPES
        ]
        if stack_args:
            unpivot_expr = (
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, entry_id)"
            )
            references.append(getattr(sources, table).selectExpr(unpivot_expr))
    by_entry = reduce(DataFrame.union, references).groupBy("kind", "entry_id")
    return by_entry.agg(expr("count(*) AS uses"))
