"""Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A numbered JSON commit file, written last, lists each table's
folders, and readers use the latest commit. An interrupted run therefore leaves only unreferenced
folders. Nothing is overwritten or removed, so lazily evaluated DataFrames stay valid.

Deletes are merge-on-read: keys are written as tombstones, which readers anti-join against the
folders that may contain them. The cost of a change is thus proportional to its size. When a table
accumulates too many folders, the small ones are compacted within a fixed byte budget; the rest is
left to :mod:`keelwatch.jobs.compaction`.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from itertools import accumulate, islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from keelwatch.operators.frames import empty_frame, require_columns
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.schemas import LONG, build_schema
from keelwatch.sources.files import Folder
from keelwatch.sources.partitions import (
    HashPartition,
    max_partition_count,
    partition_of,
    hash_partition_id,
)
from keelwatch.sources.store import CommitMetadata, Table

# One day of ten-minute cycles.
MAX_FOLDERS = 144
# Maximum bytes that a commit rewrites when compacting a set of small folders.
MAX_MERGED_BYTES = 1 << 30


@dataclass
class Commit:
    """A snapshot of every table's folders, with the writer's metadata in ``notes``."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)

    def with_folders(self, table: Table, folders: Sequence[str]) -> "Commit":
        """Return a copy of this commit that restricts reads of ``table`` to ``folders``."""
        return Commit(
            self.number, {**self.folders, table.name: list(folders)}, self.notes
        )


def _commit_file_name(number: int) -> str:
    return f"_commits/{number:012d}.json"


def deletions_table_name(table: Table) -> str:
    """Return the name under which a commit lists a table's tombstone folders."""
    return f"{table.name}_deleted"


def written_by(folder: str) -> int:
    """Parse the commit number from a folder name."""
    return int(folder.rsplit("-", 2)[1])


class FileStore:
    """A :class:`keelwatch.sources.store.Store` in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str, max_folders: int = MAX_FOLDERS):
        self.spark = spark
        self.root = Folder(spark, root)
        self.max_folders = max_folders
        self._seen = Commit()

    def section(self, name: str) -> "FileStore":
        """Return a store in a subfolder, with its own commit log."""
        return FileStore(self.spark, f"{self.root.path}/{name}", self.max_folders)

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing the commit log."""
        number, step = self._seen.number, 1
        while step:
            if self.root.exists(_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._seen.number:
            self._seen = self.commit(number)
        return self._seen

    def commit(self, number: int) -> Commit:
        """Load the commit with the given number."""
        return Commit(**json.loads(self.root.read_text(_commit_file_name(number))))

    def commits(self) -> Iterator[Commit]:
        """Iterate over all commits, newest first."""
        return map(self.commit, range(self.latest().number, 0, -1))

    def notes(self) -> CommitMetadata:
        """Return a copy of the latest commit's metadata."""
        return deepcopy(self.latest().notes)

    def past_notes(self) -> Iterator[CommitMetadata]:
        """Iterate over the metadata of all commits, newest first."""
        return (commit.notes for commit in self.commits())

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.latest().folders

    def path_of(self, name: str) -> str:
        """Return the latest committed :meth:`FileTransaction.claim` path for ``name``."""
        folders = self.latest().folders.get(name)
        if not folders:
            raise FileNotFoundError(f"{self.root.path} holds no {name}")
        return f"{self.root.path}/{folders[-1]}"

    def read(self, table: Table, as_of: Commit | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it was never written."""
        return self.read_stamped(table, as_of or self.latest()).drop("_commit")

    def read_last_written(self, table: Table) -> DataFrame:
        """Read the rows that the latest commit wrote to a table."""
        latest = self.latest()
        return (
            self.read_stamped(table, latest)
            .filter(f"_commit = {latest.number}")
            .drop("_commit")
        )

    def read_stamped(self, table: Table, as_of: Commit) -> DataFrame:
        """Read a table, with the number of the commit that wrote each row in ``_commit``."""
        schema = build_schema(*table.schema, _commit=LONG)
        outdated_folders = self.outdated_folders(table, as_of)
        clean_folders = sorted(
            set(as_of.folders.get(table.name, ())).difference(outdated_folders)
        )
        if not outdated_folders:
            return self.scan(clean_folders, schema)
        tombstones = self._deleted_keys(table, as_of)
        if (num_partitions := max_partition_count(outdated_folders)) > 1:
            partition_ids = {
                pid
                for f in outdated_folders
                for pid in partition_of(f).among(num_partitions)
            }
            tombstones = tombstones.filter(
                hash_partition_id(table.keys, num_partitions).isin(partition_ids)
            )
        latest_tombstones = tombstones.groupBy(*table.keys).agg(
            expr("max(_commit) AS _deleted_by")
        )
        df = self.scan(outdated_folders, schema)
        live_df = SemiJoinFilter(latest_tombstones, table.keys).join(
            df, "left_anti", "_commit < _deleted_by"
        )
        return (
            live_df.union(self.scan(clean_folders, schema))
            if clean_folders
            else live_df
        )

    def outdated_folders(self, table: Table, as_of: Commit) -> list[str]:
        """List a table's folders whose partition has had a key deleted since they were written."""
        last_delete = max(
            map(written_by, as_of.folders.get(deletions_table_name(table), ())),
            default=0,
        )
        candidates = [
            f for f in as_of.folders.get(table.name, ()) if written_by(f) <= last_delete
        ]
        if (num_partitions := max_partition_count(candidates)) == 1:
            return candidates
        by_partition = self._deleted_keys(table, as_of).groupBy(
            hash_partition_id(table.keys, num_partitions)
        )
        delete_commits = dict(by_partition.max("_commit").collect())
        return [
            f
            for f in candidates
            if any(
                delete_commits.get(pid, 0) >= written_by(f)
                for pid in partition_of(f).among(num_partitions)
            )
        ]

    def _deleted_keys(self, table: Table, as_of: Commit) -> DataFrame:
        schema = build_schema(*table.key_schema, _commit=LONG)
        return self.scan(as_of.folders[deletions_table_name(table)], schema)

    def scan(self, folders: Sequence[str] | None, schema: StructType) -> DataFrame:
        """Read the given folders without applying tombstones."""
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root.path}/{f}" for f in folders)
        )

    @contextmanager
    def transaction(self) -> Iterator["FileTransaction"]:
        """Open a transaction, and commit its changes if the block exits without an error.

        Raises ``FileExistsError`` if a concurrent writer has committed first.
        """
        base = self.latest()
        txn = FileTransaction(self, base)
        yield txn
        if (txn.folders, txn.notes) != (base.folders, base.notes):
            txn.merge_small_folders()
            commit = txn.draft()
            self.root.create_text(
                _commit_file_name(commit.number), json.dumps(asdict(commit), indent=1)
            )

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List the folders that the latest commits don't reference, for a retention job to delete."""
        retained = list(islice(self.commits(), max(keep_commits, 1)))
        referenced = {
            name
            for commit in retained
            for names in commit.folders.values()
            for name in names
        }
        latest_number = retained[0].number if retained else 0
        candidates = [
            f"{table}/{name}"
            for table in self.root.subfolders()
            for name in self.root.subfolders(table)
            if name.startswith("commit-") and written_by(name) <= latest_number
        ]
        # Clean up a partitioned folder per partition while any of its partitions is referenced.
        partitioned = sorted(
            {name.rpartition("/")[0] for name in referenced}.intersection(candidates)
        )
        candidates += (
            f"{parent}/{name}"
            for parent in partitioned
            for name in self.root.subfolders(parent)
        )
        return [
            f"{self.root.path}/{name}"
            for name in sorted(set(candidates) - referenced - set(partitioned))
        ]


class FileTransaction:
    """A :class:`FileStore` transaction. Rows are written eagerly but invisible until the commit."""

    def __init__(self, store: FileStore, base: Commit):
        self._store = store
        self._base = base
        self._touched: dict[str, Table] = {}
        self.folders = deepcopy(base.folders)
        self.notes = deepcopy(base.notes)

    def draft(self) -> Commit:
        """Build the pending commit from this transaction's current state."""
        return Commit(self._base.number + 1, self.folders, self.notes)

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the start of the transaction."""
        return self._store.read(table, self._base)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, and return the written rows."""
        folder = self._write(table.name, self._stamp(df, table.schema))
        self.folders[table.name] = [folder]
        self.folders.pop(deletions_table_name(table), None)
        return self._store.scan([folder], table.schema)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, and return the written rows."""
        folder = self._write(table.name, self._stamp(df, table.schema))
        self._add(table, table.name, folder)
        return self._store.scan([folder], table.schema)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete previously committed rows that match ``keys``."""
        name = deletions_table_name(table)
        self._add(table, name, self._write(name, self._stamp(keys, table.key_schema)))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df``, replacing previously committed rows by key, and return the written rows."""
        written_df = self.append(table, df)
        if self._base.folders.get(table.name):
            self._add(table, deletions_table_name(table), self.folders[table.name][-1])
        return written_df

    def hand_over(self, source: Table, target: Table) -> None:
        """Turn a pending overwrite of ``source`` into an append to ``target``.

        No data is rewritten, so both tables must have the same schema.
        """
        (folder,) = self.folders[source.name]
        self.discard(source)
        self._add(target, target.name, folder)

    def discard(self, table: Table) -> None:
        """Roll back this transaction's changes to a table."""
        self.restore(table, self._base)

    def restore(self, table: Table, commit: Commit) -> None:
        """Restore a table to its state at an earlier commit."""
        for name in (table.name, deletions_table_name(table)):
            self.folders.pop(name, None)
            if name in commit.folders:
                self.folders[name] = list(commit.folders[name])

    def merge_small_folders(self) -> None:
        """Compact the data and tombstones of modified tables that exceed the folder limit."""
        for table in self._touched.values():
            if small_folders := self._small_folders(table.name):
                snapshot = self.draft().with_folders(table, small_folders)
                self._merge(
                    table.name, small_folders, self._store.read_stamped(table, snapshot)
                )
            if small_folders := self._small_folders(deletions_table_name(table)):
                tombstones = self._store.scan(
                    small_folders, build_schema(*table.key_schema, _commit=LONG)
                )
                latest_tombstones = tombstones.groupBy(*table.keys).agg(
                    expr("max(_commit) AS _commit")
                )
                self._merge(
                    deletions_table_name(table), small_folders, latest_tombstones
                )

    def claim(self, name: str) -> str:
        """Allocate a new path for output in any format, which replaces ``name`` on commit."""
        self.folders[name] = [self._new_folder(name)]
        return f"{self._store.root.path}/{self.folders[name][0]}"

    def _add(self, table: Table, name: str, folder: str) -> None:
        self.folders.setdefault(name, []).append(folder)
        self._touched[table.name] = table

    def _small_folders(self, name: str) -> list[str]:
        """Select unpartitioned folders to compact if their number exceeds the folder limit.

        Picks the smallest folders that fit the byte budget, always excluding the largest.
        """
        unpartitioned = [
            f for f in self.folders.get(name, ()) if partition_of(f) == HashPartition()
        ]
        if len(unpartitioned) <= self._store.max_folders:
            return []
        by_size = sorted(
            (self._store.root.size(folder), folder) for folder in unpartitioned
        )
        running_totals = accumulate(size for size, _ in by_size[:-1])
        selected = [
            folder
            for (_, folder), total in zip(by_size, running_totals)
            if total <= MAX_MERGED_BYTES
        ]
        return selected if len(selected) > 1 else []

    def _merge(self, name: str, source_folders: Sequence[str], df: DataFrame) -> None:
        remaining_folders = [
            folder for folder in self.folders[name] if folder not in source_folders
        ]
        self.folders[name] = [*remaining_folders, self._write(name, df)]

    def _new_folder(self, name: str) -> str:
        return f"{name}/commit-{self.draft().number}-{uuid4().hex[:12]}"

    def _stamp(self, df: DataFrame, schema: StructType) -> DataFrame:
        require_columns(df, schema.names, "What is to be stored")
        return df.to(schema).selectExpr("*", f"{self.draft().number}L AS _commit")

    def _write(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(f"{self._store.root.path}/{folder}")
        return folder
