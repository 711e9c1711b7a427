"""Tests that compaction preserves rows, runs per partition and removes the merge-on-read join."""

import random
from pathlib import Path

import pytest

from keelwatch.jobs import compaction
from keelwatch.jobs.compaction import compact, read_by_keys
from keelwatch.schemas import LONG, STRING, build_schema
from keelwatch.sources.file_store import FileStore, deletions_table_name
from keelwatch.sources.partitions import partition_of
from keelwatch.sources.store import Table
from tests.helpers import (
    row_multiset,
    failing_commit,
    make_df,
    plan_of,
    max_rows_shuffled,
    shuffles_of,
)

ITEMS = Table("items", build_schema(code=STRING, amount=LONG), keys=("code",))
ROWS = [(f"c{n % 400}", n) for n in range(2000)] + [(None, -1)]


@pytest.fixture
def store(large, tmp_path, monkeypatch):
    """Return a store whose table compacts into four partitions, with broadcast joins disabled."""
    monkeypatch.setattr(compaction, "MAX_PARTITIONS", 4)
    file_store = FileStore(large, str(tmp_path))
    change(file_store, ROWS)
    return file_store


def change(store, appended=(), deleted=()):
    with store.transaction() as txn:
        if appended:
            txn.append(ITEMS, make_df(store.spark, ITEMS.schema, appended))
        if deleted:
            txn.delete(ITEMS, make_df(store.spark, ITEMS.key_schema, zip(deleted)))


def folders(store) -> set[str]:
    return set(store.latest().folders[ITEMS.name])


def test_read_shuffles_only_deletion_candidates(store):
    change(store, deleted=[f"c{n}" for n in range(20)])
    assert 100 <= max_rows_shuffled(shuffles_of(store.read(ITEMS)), "amount") < 150


def test_only_partitions_with_deleted_keys_are_joined_and_rewritten(store):
    compact(store, ITEMS, partition_bytes=1)
    initial_folders = folders(store)
    assert sorted(map(partition_of, initial_folders)) == [(n, 4) for n in range(4)]

    change(store, deleted=["c7"])
    (outdated_folder,) = store.outdated_folders(ITEMS, store.latest())
    expected = row_multiset(row for row in ROWS if row[0] != "c7")
    assert row_multiset(store.read(ITEMS)) == expected
    commit_without_outdated = store.latest().with_folders(
        ITEMS, initial_folders - {outdated_folder}
    )
    assert "Join" not in plan_of(store.read(ITEMS, commit_without_outdated))

    compact(store, ITEMS, partition_bytes=1)
    assert initial_folders - folders(store) == {outdated_folder}
    assert (
        "Join" not in plan_of(store.read(ITEMS))
        and row_multiset(store.read(ITEMS)) == expected
    )
    assert store.latest().folders[deletions_table_name(ITEMS)] == []

    unused_paths = store.unused_folders()
    commit = store.latest()
    assert f"{store.root.path}/{outdated_folder}" in unused_paths and all(
        Path(p).is_dir() for p in unused_paths
    )
    assert not any(
        f"{path}/" in file
        for path in unused_paths
        for file in store.read(ITEMS).inputFiles()
    )
    assert compact(store, ITEMS, partition_bytes=1) == 0 and store.latest() == commit


def test_compaction_resumes_after_failed_or_limited_run(store):
    compact(store, ITEMS, partition_bytes=1)
    change(store, deleted=[None, *(f"c{n}" for n in range(40))])
    expected = row_multiset(row for row in ROWS[:-1] if row[1] % 400 >= 40)
    with failing_commit(after=1), pytest.raises(OSError):
        compact(store, ITEMS, partition_bytes=1)
    assert compact(store, ITEMS, limit=1, partition_bytes=1) == 2
    assert row_multiset(store.read(ITEMS)) == expected
    assert compact(store, ITEMS, partition_bytes=1) == 0
    assert row_multiset(store.scan(folders(store), ITEMS.schema)) == expected


def test_partial_compactions_preserve_rows_across_writes_and_repartitioning(
    store, monkeypatch
):
    rng, expected = random.Random(1), ROWS
    for step, num_partitions in enumerate([1, 2, 4, 4, 8]):
        deleted = {f"c{rng.randrange(40)}" for _ in range(6)}
        appended = [(f"c{rng.randrange(40)}", -step) for _ in range(20)]
        change(store, appended, deleted)
        expected = [row for row in expected if row[0] not in deleted] + appended
        monkeypatch.setattr(compaction, "MAX_PARTITIONS", num_partitions)
        compact(store, ITEMS, limit=1, partition_bytes=1)
        assert row_multiset(store.read(ITEMS)) == row_multiset(expected)
    compact(store, ITEMS, partition_bytes=1)
    assert sorted(map(partition_of, folders(store))) == [(n, 8) for n in range(8)]
    assert row_multiset(store.scan(folders(store), ITEMS.schema)) == row_multiset(
        expected
    )


def test_read_by_keys_prunes_partitions(store):
    compact(store, ITEMS, partition_bytes=1)
    result_df = read_by_keys(
        store, ITEMS, make_df(store.spark, "code string", [("c7",), ("c7",)])
    )
    assert row_multiset(result_df) == row_multiset(
        row for row in ROWS if row[0] == "c7"
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 1


def test_compaction_handles_missing_or_fully_deleted_table(store):
    assert compact(store, Table("absent", ITEMS.schema, ITEMS.keys)) == 0
    change(store, deleted={code for code, _ in ROWS})
    assert compact(store, ITEMS, partition_bytes=1) == 0
    assert store.has(ITEMS) and store.read(ITEMS).isEmpty()
