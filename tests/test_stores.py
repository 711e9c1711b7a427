"""Tests that table writes are atomic in both file and database stores."""

from pathlib import Path

import pytest

from keelwatch.jobs import state
from keelwatch.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from keelwatch.sources.dated_table import DatedTable
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.store import Table
from tests.helpers import at, row_multiset, make_df

ITEMS = Table("items", build_schema(code=STRING, amount=LONG), keys=("code",))
OTHER_ITEMS = Table("other_items", ITEMS.schema)


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS.schema, rows)


def test_commit_compacts_small_folders_without_rewriting_table(spark, tmp_path, items):
    store = FileStore(spark, str(tmp_path), max_folders=2)
    with store.transaction() as txn:
        txn.append(ITEMS, items(*((f"old {n}", n) for n in range(1000))))
    (base_folder,) = store.latest().folders[ITEMS.name]
    for n in range(4):
        with store.transaction() as txn:
            txn.append(ITEMS, items((f"new {n}", n), ("latest", n)))
            txn.delete(ITEMS, items((f"old {n}", 0), ("latest", 0)))
    assert base_folder in store.latest().folders[ITEMS.name]
    assert all(len(folders) == 2 for folders in store.latest().folders.values())
    expected = [(f"{'new' if n < 4 else 'old'} {n}", n) for n in range(1000)]
    assert row_multiset(store.read(ITEMS)) == row_multiset([*expected, ("latest", 3)])


def test_upserts_and_compaction_keep_the_latest_rows(spark, tmp_path, items):
    store = FileStore(spark, str(tmp_path), max_folders=2)
    batches = [
        [("a", 1), (None, 1), ("b", 1)],
        [("a", 2), ("a", 3)],
        [(None, 4)],
        [("b", 5)],
    ]
    snapshots = []
    for batch in batches:
        with store.transaction() as txn:
            txn.upsert(ITEMS, items(*batch))
        snapshots.append(store.read(ITEMS))
        assert row_multiset(store.read_last_written(ITEMS)) == row_multiset(batch)
    assert row_multiset(snapshots[-1]) == row_multiset(
        [("a", 2), ("a", 3), (None, 4), ("b", 5)]
    )
    assert row_multiset(snapshots[0]) == row_multiset(batches[0])
    assert len(store.latest().folders[ITEMS.name]) == 2

    unused = store.unused_folders()
    in_use = {
        folder for folders in store.latest().folders.values() for folder in folders
    }
    assert 0 < len(unused) == len(list(tmp_path.glob("*/commit-*"))) - len(in_use)
    assert not any(
        folder in file for folder in unused for file in snapshots[-1].inputFiles()
    )


def test_finds_latest_of_many_commits(spark, store):
    for step in range(1, 24):
        with store.transaction() as txn:
            txn.notes["step"] = step
        assert FileStore(spark, store.root.path).notes() == {"step": step}


def test_dated_table_keys_stay_unique_after_crash(spark, tmp_path):
    schema = build_schema(code=STRING, seen=TIMESTAMP_NTZ)
    table = DatedTable(
        spark, str(tmp_path / "t"), schema, schema.names, "day", "date(seen)"
    )
    initial_rows = [("a", at(0)), (None, at(0))]
    new_rows = [("a", at(500))]
    table.insert_new(make_df(spark, schema, initial_rows * 2))

    # Simulate the output of a job that crashes after a task finishes but before the job commits.
    uncommitted_path = Path(
        table.path, "_temporary/0/task_0_0000_m_000000", f"day={at(500).date()}"
    )
    make_df(spark, schema, new_rows).write.parquet(str(uncommitted_path))
    table.insert_new(make_df(spark, schema, initial_rows + new_rows))
    assert row_multiset(table.read()) == row_multiset(
        (code, seen, seen.date()) for code, seen in initial_rows + new_rows
    )
