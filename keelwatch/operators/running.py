"""Skew-resistant running aggregates that avoid sending all rows of a key to one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelwatch.functions.sql import quote_identifiers, struct_of

_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    slice_by: str,
    order_by: str,
    combine: Literal["sum", "min", "max"],
    value: str,
) -> DataFrame:
    """Aggregate ``value`` per key over preceding rows (``before``) and all rows (``overall``).

    A window partitioned only by key would send a hot key to a single task. Instead, the
    ``slice_by`` expression splits each key into slices, and rows are ordered by slice and then by
    ``order_by``. Each slice is pre-aggregated to one row, a window over these partial aggregates
    computes each slice's starting offset, and that offset is prepended to the slice as an extra row.

    ``before`` is null for a key's first row. Null keys and slices are grouped like any other value.
    """
    key_cols = quote_identifiers(keys)
    sliced = df.selectExpr("*", f"{slice_by} AS _slice", f"{value} AS _value")
    partial_aggs = sliced.groupBy(*key_cols, "_slice").agg(
        expr(f"{combine}(_value) AS _summary")
    )

    key_window = (
        f"PARTITION BY {', '.join(key_cols)} " if keys else ""
    ) + "ORDER BY _slice"
    slice_offsets = partial_aggs.selectExpr(
        *key_cols,
        "_slice",
        "true AS _opens",
        f"{combine}(_summary) OVER ({key_window} {_PRECEDING_ROWS}) AS _value",
        f"{combine}(_summary) OVER ({key_window} {_ALL_ROWS}) AS _overall",
    )

    slice_window = f"PARTITION BY {', '.join([*key_cols, '_slice'])} ORDER BY _opens NULLS LAST, {order_by}"
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"{combine}(_value) OVER ({slice_window} {_PRECEDING_ROWS}) AS before",
            f"first(_overall) OVER ({slice_window} {_PRECEDING_ROWS}) AS overall",
        )
        .filter("_opens IS NULL")
        .drop("_slice", "_value", "_opens", "_overall")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the ``order_cols`` of the preceding row for each key.

    This is a skew-resistant ``lag``: in ascending order, the preceding row is the maximum of all
    earlier rows. Each key is sliced by the first column in ``order_cols``.
    """
    running_max = with_running_aggregate(
        df,
        keys,
        slice_by=quote_identifiers(order_cols)[0],
        order_by=", ".join(quote_identifiers(order_cols)),
        combine="max",
        value=struct_of(order_cols),
    )
    return running_max.withColumnRenamed("before", "previous").drop("overall")
