"""The storage interface for job state: a set of tables with atomic commits.

:class:`keelwatch.sources.file_store.FileStore` stores the tables as Parquet and
:class:`keelwatch.sources.jdbc_store.JdbcStore` in a relational database.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CommitMetadata = dict[str, Any]


@dataclass(frozen=True)
class Table:
    """A stored table's definition. Rows are deleted by ``keys``, which need not be unique."""

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()

    @property
    def key_schema(self) -> StructType:
        """The schema of the key columns."""
        return StructType([self.schema[key] for key in self.keys])


class Transaction(Protocol):
    """Changes that are committed atomically, along with the JSON metadata in ``notes``."""

    notes: CommitMetadata

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the start of the transaction."""

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, and return the written rows."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, and return the written rows."""

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete previously committed rows that match ``keys``."""

    def discard(self, table: Table) -> None:
        """Roll back this transaction's changes to a table."""


class Store(Protocol):
    """A set of tables with one writer at a time."""

    spark: SparkSession

    def section(self, name: str) -> "Store":
        """Return a namespaced store with its own commit log, allowing an independent writer."""

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed rows, or an empty DataFrame with its schema if never written."""

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""

    def notes(self) -> CommitMetadata:
        """Return the latest commit's metadata."""

    def past_notes(self) -> Iterator[CommitMetadata]:
        """Iterate over the metadata of all commits, newest first."""

    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction, and commit its changes if the block exits without an error."""
