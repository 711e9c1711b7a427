"""An insert-only Parquet table, partitioned by date and deduplicated by key."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch.operators.frames import empty_frame
from keelwatch.operators.joins import join_on
from keelwatch.schemas import DATE, build_schema
from keelwatch.sources.files import Folder


@dataclass(frozen=True)
class DatedTable:
    """A plain date-partitioned table that any Parquet reader can use.

    ``date`` is a SQL expression for the partition value, which must be the same for rows with equal
    ``keys``. Batches are deduplicated against the table itself, so duplicates are detected however
    late they arrive. Only the partitions that a batch touches are scanned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    date_column: str
    date: str

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the table with its partition column, optionally limited to the given ISO dates."""
        schema = build_schema(*self.schema, **{self.date_column: DATE})
        folder = Folder(self.spark, self.path)
        requested_dirs = (
            [""] if dates is None else [f"{self.date_column}={day}" for day in dates]
        )
        existing_dirs = (
            [name for name in requested_dirs if folder.exists(name)]
            if folder.exists("")
            else []
        )
        if not existing_dirs:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in existing_dirs))

    def insert_new(self, df: DataFrame) -> None:
        """Insert one row for each key not already in the table. The call is idempotent."""
        batch_df = df.selectExpr(
            *self.schema.names, f"{self.date} AS {self.date_column}"
        )
        dates = [
            day.isoformat()
            for (day,) in batch_df.select(self.date_column).distinct().collect()
        ]
        if not dates:
            return
        existing_keys = self.read(dates).select(*self.keys)
        new_df = join_on(
            batch_df.dropDuplicates(list(self.keys)),
            existing_keys,
            self.keys,
            "left_anti",
        )
        # Use a unique attempt ID so that this write can't commit files left by a crashed one.
        writer = new_df.hint("rebalance", self.date_column).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.parquet(self.path, mode="append", partitionBy=self.date_column)
