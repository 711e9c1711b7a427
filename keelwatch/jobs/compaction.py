"""Compact a stored table by removing its deleted rows, one hash partition at a time.

Deletes only write tombstones, which are applied at read time. Compaction first hash-partitions the
rows appended since its last run, then rewrites each partition that has tombstones or multiple
folders. Each step commits separately, so a run can be interrupted or limited, and the next run
resumes with the oldest pending partitions.

A partition with no deletes since it was written needs neither a read-time join nor a rewrite.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from keelwatch.functions.sql import quote_identifiers
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.sources.file_store import FileStore, deletions_table_name, written_by
from keelwatch.sources.partitions import (
    HashPartition,
    max_partition_count,
    partition_of,
    hash_partition_id,
    write_partitions,
)
from keelwatch.sources.store import Table

logger = logging.getLogger(__name__)

PARTITION_BYTES = 8 << 30
MAX_PARTITIONS = 1024


def compact(
    store: FileStore,
    table: Table,
    limit: int | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> int:
    """Compact up to ``limit`` pending partitions (all by default) and return how many remain.

    The partition count is chosen to keep each partition within about ``partition_bytes``.
    """
    folders = store.latest().folders.get(table.name, [])
    size_ratio = min(
        sum(map(store.root.size, folders)) // partition_bytes, MAX_PARTITIONS - 1
    )
    num_partitions = max(1 << size_ratio.bit_length(), max_partition_count(folders))
    unpartitioned = [
        folder for folder in folders if partition_of(folder) == HashPartition()
    ]
    if unpartitioned and num_partitions > 1:
        _rewrite_folders(store, table, unpartitioned, num_partitions)

    pending = _find_partitions_to_compact(store, table, num_partitions)
    for partition_folders in pending[:limit]:
        _rewrite_folders(store, table, partition_folders, num_partitions)
    _drop_expired_tombstones(store, table)
    return len(pending) - len(pending[:limit])


def read_by_keys(store: FileStore, table: Table, keys: DataFrame) -> DataFrame:
    """Read the rows matching ``keys``, pruning partitions that cannot contain them."""
    commit, keys = store.latest(), keys.to(table.key_schema)
    folders = commit.folders.get(table.name, [])
    num_partitions = max_partition_count(folders)
    partition_ids = {
        row[0]
        for row in keys.select(hash_partition_id(table.keys, num_partitions))
        .distinct()
        .collect()
    }
    folders_to_read = [
        f
        for f in folders
        if partition_ids.intersection(partition_of(f).among(num_partitions))
    ]
    return SemiJoinFilter(keys).join(
        store.read(table, commit.with_folders(table, folders_to_read))
    )


def _find_partitions_to_compact(
    store: FileStore, table: Table, count: int
) -> list[list[str]]:
    """Return the folders of each partition that needs compaction, ordered by oldest folder."""
    commit = store.latest()
    outdated = set(store.outdated_folders(table, commit))
    # When the partition count grows, group each coarse partition with the finer ones it covers.
    coarsest_by_id: dict[int, HashPartition] = {}
    folders_by_partition = defaultdict(list)
    for folder in sorted(
        commit.folders.get(table.name, []), key=lambda f: partition_of(f).count
    ):
        partition = partition_of(folder)
        for partition_id in partition.among(count):
            coarsest_by_id.setdefault(partition_id, partition)
        folders_by_partition[coarsest_by_id[partition.remainder]].append(folder)
    pending = (
        folders
        for partition, folders in folders_by_partition.items()
        if len(folders) > 1 or folders[0] in outdated or partition.count < count
    )
    return sorted(pending, key=lambda folders: min(map(written_by, folders)))


def _rewrite_folders(
    store: FileStore, table: Table, folders: Sequence[str], count: int
) -> None:
    """Rewrite ``folders`` without their deleted rows, using ``count`` hash partitions."""
    with store.transaction() as txn:
        live_rows = store.read_stamped(table, txn.draft().with_folders(table, folders))
        other_folders = [
            folder for folder in txn.folders[table.name] if folder not in folders
        ]
        path, new_folders = txn.claim(table.name), txn.folders[table.name]
        if count == 1:
            live_rows.sortWithinPartitions(
                *quote_identifiers(table.keys)
            ).write.parquet(path)
        else:
            write_partitions(live_rows, path, table.keys, count)
            new_folders = [
                f"{new_folders[0]}/{name}"
                for name in store.root.subfolders(new_folders[0])
            ]
        txn.folders[table.name] = other_folders + new_folders
    logger.info(
        "Rewrote %d folders of %s as %d", len(folders), table.name, len(new_folders)
    )


def _drop_expired_tombstones(store: FileStore, table: Table) -> None:
    """Drop tombstones older than every folder that may still contain deleted rows."""
    with store.transaction() as txn:
        draft = txn.draft()
        oldest_commit = min(
            map(written_by, store.outdated_folders(table, draft)), default=draft.number
        )
        if tombstone_folders := txn.folders.get(deletions_table_name(table)):
            tombstone_folders[:] = [
                f for f in tombstone_folders if written_by(f) >= oldest_commit
            ]
