"""DataFrame validation and construction helpers."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.functions.sql import quote_identifier


def require_columns(df: DataFrame, columns: Iterable[str], table_label: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"{table_label} lacks the columns {missing_columns}")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from the query plan."""
    null_columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}"
        for f in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def small_frame(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to avoid starting Python workers."""
    if not records:
        return empty_frame(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
