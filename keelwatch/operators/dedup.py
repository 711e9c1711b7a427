"""Deduplication and top-N selection that avoid shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelwatch.functions.sql import exprs, quote_identifiers, struct_of
from keelwatch.operators.frames import require_columns

_TOP_N_SALT_BUCKETS = 1024


def get_ordering_columns(
    df: DataFrame, keys: Sequence[str], output_columns: Sequence[str]
) -> list[str]:
    """Return the non-key columns that determine ``output_columns`` in a key's greatest row.

    Rows compare left to right, so columns after the last output column only break ties that do not
    affect the result. Pruning them keeps them out of the scan and the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_index = max(
        (index for index, name in enumerate(value_columns) if name in output_columns),
        default=-1,
    )
    return value_columns[: last_index + 1]


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row.

    Columns compare left to right, with nulls lowest and strings ordered by code point. The result
    depends only on values, so a different input order never produces a false change. Partial
    aggregation means each task shuffles at most one row per key. ``columns`` selects the non-key
    output columns, and ``count_as`` adds the key's row count before deduplication.
    """
    output_columns = df.columns if columns is None else [*keys, *columns]
    require_columns(df, [*keys, *output_columns], "The table")
    row_struct = struct_of(get_ordering_columns(df, keys, output_columns))
    deduplicated = df.groupBy(*quote_identifiers(keys)).agg(
        *exprs(f"max({row_struct}) AS _row", "count(*) AS _rows")
    )
    count_columns = [col("_rows").alias(count_as)] if count_as else []
    return deduplicated.select("*", "_row.*").select(
        *quote_identifiers(output_columns), *count_columns
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_as: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows per key, ordered by the SQL ``order_by`` and numbered from 1.

    Below ``windowGroupLimitThreshold``, Spark limits each task to ``n`` rows per key before the
    shuffle. For larger ``n``, the same limit is applied explicitly using salted keys.
    """

    def limit_per_group(
        candidates: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return candidates.withColumn("_rank", expr(rank)).filter(f"_rank <= {n:d}")

    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = f"pmod(xxhash64({struct_of(df.columns)}), {_TOP_N_SALT_BUCKETS})"
        df = limit_per_group(df, [*quote_identifiers(keys), salt]).drop("_rank")
    ranked = limit_per_group(df, quote_identifiers(keys))
    return ranked.withColumn(rank_as, expr("CAST(_rank AS BIGINT)")).drop("_rank")
