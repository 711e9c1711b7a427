"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that don't accept SQL."""
    return [expr(expression) for expression in expressions]


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def text_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that tests a value against the given strings."""
    return f"{value} IN ({', '.join(map(text_literal, choices))})"


def struct_of(names: Iterable[str]) -> str:
    """Combine columns into a struct, which sorts by its fields left to right with nulls first."""
    return f"struct({', '.join(quote_identifiers(names))})"
