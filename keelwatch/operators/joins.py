"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from keelwatch.functions.sql import quote_identifier

MAX_BROADCAST_ROWS = 500_000
MAX_NARROW_ROW_BYTES = 256
MAX_BROADCAST_BYTES = 16 << 20


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Use this when ``left`` may have a hot key. Adaptive execution splits a skewed partition only
    if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning, which rules out a plain join next to an aggregation on the same key. A null-safe
    join partitions on derived key expressions, so it always qualifies.
    """
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    key_predicates = [
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    ]
    join_condition = expr(" AND ".join([*key_predicates, f"({condition})"]))
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame, id_column: str, lookup_df: DataFrame, alias: str
) -> DataFrame:
    """Look up each id's name and add it as ``alias``; a null or unmatched id gives null.

    ``lookup_df`` has two columns, a unique id and its name. No hint is applied: Spark broadcasts
    the table if its files are below the broadcast threshold, and shuffles it otherwise.
    """
    return df.join(lookup_df.toDF(id_column, alias), id_column, "left")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow aggregate and mark it for broadcast if it has at most ``max_rows``.

    The planner cannot tell that an aggregate of a large table is small, and would shuffle the other
    side of the join before its size is known. ``df`` is returned unchanged if it has more rows or
    any row exceeds ``MAX_NARROW_ROW_BYTES``. Oversized rows are never collected to the driver.
    """
    is_narrow = expr(f"{_row_bytes(df.schema)} <= {MAX_NARROW_ROW_BYTES}")
    masked_columns = (
        when(is_narrow, col(quote_identifier(name))).alias(name) for name in df.columns
    )
    arrow_table = (
        df.select(*masked_columns, is_narrow.alias("_is_narrow"))
        .limit(max_rows + 1)
        .toArrow()
    )
    if (
        arrow_table.num_rows > max_rows
        or not arrow_table["_is_narrow"].to_numpy().all()
    ):
        return df
    return broadcast(
        df.sparkSession.createDataFrame(arrow_table.select(df.columns), df.schema)
    )


def _row_bytes(schema: StructType) -> str:
    """Build a SQL expression that estimates a row's size in bytes."""

    def estimate_field_bytes(field: StructField) -> str:
        if isinstance(field.dataType, (StringType, BinaryType)):
            return f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
        is_atomic = isinstance(field.dataType, AtomicType)
        return (
            "8"
            if is_atomic
            else f"octet_length(to_json(struct({quote_identifier(field.name)})))"
        )

    return " + ".join(map(estimate_field_bytes, schema))


def broadcast_if_within_bytes(df: DataFrame, row_bytes: int | str) -> DataFrame:
    """Mark a materialized table for broadcast if its total size is at most ``MAX_BROADCAST_BYTES``.

    ``row_bytes`` is the in-memory size of a row, as a number or a SQL expression. A larger table is
    returned unchanged, and joins to it are shuffled.
    """
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df
