"""Path-based Spark bucketed tables. Tables with the same bucketing join without a shuffle.

Spark reads bucketing metadata only from its catalog, so an external table is registered in the
current database just long enough to get a DataFrame. Dropping it does not delete the data files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch.functions.sql import quote_identifiers, text_literal

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16


def choose_bucket_count(row_count: int, so_far: int | None = None) -> int:
    """Return the number of buckets for a table with ``row_count`` rows.

    Rebucketing forces a shuffle in the next join, so the current count, ``so_far``, is kept while
    it is within a factor of two of the target.
    """
    target_count = min(row_count // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
    return (
        so_far if so_far and so_far <= 2 * target_count <= 4 * so_far else target_count
    )


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Write ``df`` to a new directory with one file per bucket, and read it back."""
    with _temp_table_name(df.sparkSession) as name:
        writer = df.repartition(buckets, *quote_identifiers(keys)).write.bucketBy(
            buckets, list(keys)
        )
        writer.saveAsTable(name, "parquet", path=path)
        return df.sparkSession.table(name)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` with the same keys and bucket count."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {text_literal(path)}"
            f" CLUSTERED BY ({', '.join(quote_identifiers(keys))}) INTO {buckets:d} BUCKETS"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"keelwatch_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
