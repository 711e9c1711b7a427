"""Read the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from keelwatch.functions.sql import quote_identifiers
from keelwatch.schemas import LONG, SOURCE_SCHEMAS, TABLE_SCHEMAS, TIMESTAMP_NTZ
from keelwatch.session import run_concurrently
from keelwatch.sources.files import Folder


class Sources(NamedTuple):
    """The operational tables from which the shipment view is built."""

    movements: DataFrame
    movement_services: DataFrame
    movement_equipment: DataFrame
    movement_legs: DataFrame
    parties: DataFrame
    voyages: DataFrame
    ports: DataFrame
    staff: DataFrame
    code_lists: DataFrame


class SchemaError(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, IntegralType):
        return expected == LONG
    if isinstance(actual, TimestampType):
        return expected == TIMESTAMP_NTZ
    return actual.simpleString() == expected.simpleString()


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise :class:`SchemaError` if an expected column is missing or has an incompatible type."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = [
        (
            f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{field.name} is missing"
        )
        for field in expected
        if field.name not in actual_types
        or not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(
            f"Table {name} does not match its schema: {'; '.join(errors)}"
        )


def _validated_table_path(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> str:
    # With an explicit schema, Spark reads a missing column as nulls. A missing etd would then look
    # like an empty view, so validate the files' actual schema first.
    path = f"{data_dir}/{name}.parquet"
    check_schema(name, spark.read.parquet(path).schema, schema)
    return path


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    # Restore the declared column order, since Spark moves partition columns to the end.
    return (
        df
        if df.columns == schema.names
        else df.select(*quote_identifiers(schema.names))
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given or declared schema. Raises if it or a column is missing."""
    schema = schema or TABLE_SCHEMAS[name]
    path = _validated_table_path(spark, data_dir, name, schema)
    return _select_schema_columns(spark.read.schema(schema).parquet(path), schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read all operational tables."""
    return Sources(*read_tables(spark, data_dir, *SOURCE_SCHEMAS))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a streaming file source, with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = _validated_table_path(spark, data_dir, name, schema)
    if Folder(spark, data_dir).is_file(f"{name}.parquet"):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return _select_schema_columns(stream, schema)
