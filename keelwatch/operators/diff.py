"""Compare two versions of a table by key.

A diff has two steps. Alignment gives each key an ``old`` and a ``new`` struct, either of which
is null where that side lacks the key. Comparison classifies aligned rows, whether they come from
two versions (:func:`align`) or from a full history (:mod:`keelwatch.operators.history`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelwatch.functions.sql import (
    exprs,
    quote_identifier,
    quote_identifiers,
    struct_of,
    text_literal,
)
from keelwatch.functions.text import to_json_with_nulls, value_to_text
from keelwatch.operators.dedup import get_ordering_columns
from keelwatch.operators.frames import require_columns

ON_BOTH_SIDES = "(old IS NOT NULL AND new IS NOT NULL)"
MEMBERSHIP = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'common' END"


def any_column_differs(*columns: str) -> str:
    """Build a null-safe SQL predicate for whether any of the columns differs in an aligned row."""
    predicates = (
        f"NOT (old.{name} <=> new.{name})" for name in quote_identifiers(columns)
    )
    return f"({' OR '.join(predicates)})"


def align(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key on either side, with ``old`` and ``new`` holding at least ``columns``.

    Duplicate keys on a side resolve to the greatest row. One aggregation over the union of both
    sides deduplicates and pairs the rows: it needs a single shuffle, partially aggregates hot keys
    before that shuffle, and treats null as a regular key value.
    """
    if not keys:
        raise ValueError("At least one key column is needed")

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        require_columns(df, [*keys, *columns], f"The {side} version")
        value_columns = get_ordering_columns(df, keys, columns)
        row_expr = struct_of(value_columns) if value_columns else "true"
        return df.selectExpr(*quote_identifiers(keys), f"{row_expr} AS {side}")

    unioned = pack_values(old, "old").unionByName(
        pack_values(new, "new"), allowMissingColumns=True
    )
    return unioned.groupBy(*quote_identifiers(keys)).agg(
        *exprs("max(old) AS old", "max(new) AS new")
    )


def key_membership(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key on either side with its ``membership``: added, removed or common."""
    return align(old, new, keys).selectExpr(
        *quote_identifiers(keys), f"{MEMBERSHIP} AS membership"
    )


def compare(aligned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``change_type`` and ``changes`` to aligned rows.

    ``change_type`` is added, removed, changed or unchanged. For changed keys, ``changes`` lists
    ``(field, old_value, new_value)`` in the order of ``columns``. Values are compared in their
    original types before being converted to strings.
    """
    if not columns:
        raise ValueError("At least one column to compare is needed")
    schema = aligned.schema

    def format_value(side: str, name: str) -> str:
        return value_to_text(
            f"{side}.{quote_identifier(name)}", schema[side].dataType[name].dataType
        )

    change_exprs = (
        f"IF({any_column_differs(name)}, struct({text_literal(name)} AS field,"
        f" {format_value('old', name)} AS old_value, {format_value('new', name)} AS new_value), NULL)"
        for name in columns
    )
    classified = aligned.selectExpr(
        "*",
        f"CASE WHEN NOT {ON_BOTH_SIDES} THEN {MEMBERSHIP}"
        f" WHEN {any_column_differs(*columns)} THEN 'changed' ELSE 'unchanged' END AS change_type",
    )
    changes_array = f"array_compact(array({', '.join(change_exprs)}))"
    return classified.selectExpr(
        "*", f"IF(change_type = 'changed', {changes_array}, NULL) AS changes"
    )


def unpivot_changes(compared: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per addition, removal and changed field, with ``id_columns`` first."""
    return compared.filter("change_type != 'unchanged'").selectExpr(
        *quote_identifiers(id_columns), "change_type", "inline_outer(changes)"
    )


def diff_tables(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Diff two versions, returning the keys, ``change_type``, ``field`` and old and new values."""
    overlapping_columns = sorted(set(keys) & set(columns))
    if overlapping_columns:
        raise ValueError(
            f"Key columns cannot be compared as well: {overlapping_columns}"
        )
    return unpivot_changes(compare(align(old, new, keys, columns), columns), keys)


def with_diff_json(compared: DataFrame, key: str) -> DataFrame:
    """Add ``document``: ``{"key": ..., "diff": {field: {"old": ..., "new": ...}}}`` as JSON."""
    value_pairs = "transform(changes, each -> struct(each.old_value AS old, each.new_value AS new))"
    document_struct = f"struct({quote_identifier(key)} AS key, map_from_arrays(changes.field, {value_pairs}) AS diff)"
    return compared.selectExpr(
        "*", f"{to_json_with_nulls(document_struct)} AS document"
    )
