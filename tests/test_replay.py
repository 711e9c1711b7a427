"""Tests that replaying late polls or rows produces the same change log as on-time delivery."""

import json
from itertools import count

import pytest

from keelwatch import admin
from keelwatch.jobs import replay, state
from keelwatch.jobs.replay import LatePoll, late_polls
from keelwatch.schemas import MOVEMENTS, POLL, SOURCE_SCHEMAS
from keelwatch.sources.archive import PollArchive
from keelwatch.sources.file_store import FileStore
from keelwatch.streaming import monitor
from tests.helpers import (
    START,
    row_multiset,
    entry,
    make_df,
    append_file,
    max_rows_shuffled,
    shipment,
    shuffles_of,
    written_plans,
)
from tests.test_monitor import DELAYED_ETD, start


class ReplayHarness:
    """Feeds the monitor subsets of an archive, along with each poll's full row count."""

    def __init__(self, store, folder, rows: list[dict]):
        for name in SOURCE_SCHEMAS:
            append_file(folder, name, [])
        append_file(folder, "shipment_snapshots", rows)
        self.store = store
        self.rows = rows
        self.batch_ids = count()
        self.archive = PollArchive(store.spark, str(folder))
        self.inputs = monitor.count_rows_per_poll(self.archive.rows), make_df(
            store.spark, MOVEMENTS
        )

    def polls(self, *cycle_ids: int) -> list[dict]:
        return [row for row in self.rows if row["cycle_id"] in cycle_ids]

    def deliver(self, rows: list[dict], patience: int = 0) -> None:
        monitor.ingest_batch(
            self.store, make_df(self.store.spark, POLL, rows), next(self.batch_ids)
        )
        monitor.run_complete_polls(self.store, *self.inputs, patience=patience)

    def replay(self) -> list[int]:
        return replay.replay_late_polls(self.store, self.archive, *self.inputs)


def make_polls(**vessel_histories: str) -> list[dict]:
    """Build polls from one vessel letter per cycle, from 1: ``-`` omits the row, uppercase delays ETD."""
    return [
        shipment(
            code,
            cycle_id,
            vessel=vessel.lower(),
            **({"etd": DELAYED_ETD} if vessel.isupper() else {}),
        )
        for code, history in vessel_histories.items()
        for cycle_id, vessel in enumerate(history, start=1)
        if vessel != "-"
    ]


def test_replay_splits_moves_adds_and_purges_log_entries(store, tmp_path):
    rows = make_polls(
        kept="abbb", split="aabc", moved="aabb", uncovered="aabB", purged="ab-b"
    )
    harness = ReplayHarness(store, tmp_path / "data", rows)
    harness.deliver(harness.polls(1, 2, 4))
    harness.deliver(harness.polls(3))
    assert late_polls(store.notes()) == [LatePoll(3, kept_rows=4, was_passed_over=True)]
    assert row_multiset(store.read(replay.LATE_ROWS)) == row_multiset(
        make_df(store.spark, POLL, harness.polls(3))
    )

    snapshot_folders = store.latest().folders[state.SNAPSHOT.name]
    assert harness.replay() == [3]
    columns = "status", "process_code", "cycle_id", "old_value", "new_value"
    assert row_multiset(replay.build_corrected_log(store), *columns) == row_multiset(
        [
            ("kept", "kept", 2, "a", "b"),
            ("withdrawn", "split", 4, "a", "c"),
            ("added", "split", 3, "a", "b"),
            ("added", "split", 4, "b", "c"),
            ("withdrawn", "moved", 4, "a", "b"),
            ("added", "moved", 3, "a", "b"),
            ("added", "uncovered", 3, "a", "b"),
            ("withdrawn", "purged", 2, "a", "b"),
        ]
    )
    after_replay = store.latest()
    assert after_replay.folders[state.SNAPSHOT.name] == snapshot_folders
    assert harness.replay() == [] and store.latest() == after_replay


def test_poll_is_skipped_only_after_allowed_lateness_is_exceeded(store, tmp_path):
    harness = ReplayHarness(store, tmp_path / "data", make_polls(EM1="abcd"))
    harness.deliver(harness.polls(1, 3), patience=1)
    assert state.last_cycle(store.notes()).cycle_id == 1 and not late_polls(
        store.notes()
    )
    harness.deliver(harness.polls(4), patience=1)
    assert row_multiset(
        store.read(state.LOG), "old_value", "new_value"
    ) == row_multiset([("a", "c"), ("c", "d")])
    assert late_polls(store.notes()) == [LatePoll(2, was_passed_over=True)]


def test_late_batch_is_written_once_and_empty_poll_is_not_written(store, tmp_path):
    harness = ReplayHarness(store, tmp_path / "data", make_polls(EM1="abc"))
    harness.deliver(harness.polls(1, 3))
    assert not store.has(replay.LATE_ROWS)
    rows = [*harness.polls(2), *harness.polls(2), shipment(None, 2, vessel=None)]
    with written_plans() as plans:
        harness.deliver(rows)
    assert len(plans) == 1
    assert late_polls(store.notes()) == [LatePoll(2, kept_rows=3, was_passed_over=True)]
    assert row_multiset(store.read(replay.LATE_ROWS)) == row_multiset(
        make_df(store.spark, POLL, rows)
    )
    (folder,) = store.latest().folders[replay.LATE_ROWS.name]
    assert f"{store.root.path}/{folder}" not in store.unused_folders()


def test_expected_row_counts_are_scanned_once_when_skipping_polls(store):
    def count_read(row):
        rows_read.add(1)
        return row

    spark = store.spark
    rows_read = store.spark.sparkContext.accumulator(0)
    counts_rdd = spark.sparkContext.parallelize(
        [(1, 1), (2, 2), (3, None), (4, 1), (None, 1)], 1
    )
    expected_counts_df = spark.createDataFrame(
        counts_rdd.map(count_read), "cycle_id long, row_count long"
    )
    monitor.ingest_batch(store, make_df(spark, POLL, []), 0)
    monitor.ingest_batch(store, make_df(spark, POLL, make_polls(EM1="abcd")), 1)
    monitor.run_complete_polls(
        store, expected_counts_df, make_df(spark, MOVEMENTS), patience=0
    )
    assert rows_read.value == 5
    assert late_polls(store.notes()) == [
        LatePoll(2, 1, 0, True),
        LatePoll(3, 1, 0, True),
    ]
    assert row_multiset(
        store.read(state.LOG), "old_value", "new_value"
    ) == row_multiset([("a", "d")])


def test_row_with_null_cycle_id_is_dropped_from_late_batch(store, tmp_path):
    harness = ReplayHarness(store, tmp_path / "data", make_polls(EM1="abc"))
    harness.deliver(harness.polls(1, 3))
    harness.deliver([*harness.polls(2), shipment("EM2") | {"cycle_id": None}])
    assert row_multiset(store.read(replay.LATE_ROWS), "cycle_id") == row_multiset([2])


def test_late_row_of_latest_poll_is_added_to_snapshot_and_preserves_prior_replay(
    store, tmp_path
):
    harness = ReplayHarness(
        store, tmp_path / "data", make_polls(EM1="abcc", EM2="ab-c")
    )
    harness.deliver(harness.polls(1, 3))
    harness.deliver(harness.polls(2))
    harness.replay()
    harness.deliver([shipment("EM2", 3, vessel="b"), *harness.polls(4)])
    entries = [("EM1", 2), ("EM1", 3), ("EM2", 4)]
    assert row_multiset(
        store.read(state.LOG), "process_code", "cycle_id"
    ) == row_multiset(entries)
    assert harness.replay() == [3]
    assert row_multiset(
        store.read(state.LOG), "process_code", "cycle_id"
    ) == row_multiset([*entries, ("EM2", 2)])


def test_cli_replays_only_polls_after_imported_state(store, tmp_path, capsys):
    data_dir = tmp_path / "data"
    harness = ReplayHarness(store, data_dir, make_polls(stays="xaaa", lapses="xa-a"))
    start(store, harness.polls(2), [entry("stays"), entry("stays"), entry("lapses")])
    harness.deliver(harness.polls(4))
    harness.deliver(harness.polls(1, 3))

    harness.inputs[0].write.parquet(f"{tmp_path}/counts")
    input_args = [
        "--archive",
        str(data_dir),
        "--sources",
        str(data_dir),
        "--announced",
        f"{tmp_path}/counts",
    ]
    admin.main(["replay", "--state", store.root.path, *input_args])
    admin.main(["late", "--state", store.root.path])
    replayed_ids, *late_records = map(json.loads, capsys.readouterr().out.splitlines())
    assert replayed_ids == [3]
    assert [LatePoll(**record) for record in late_records] == [
        LatePoll(1, 2, 0),
        LatePoll(3, 1, 1, True),
    ]
    assert row_multiset(store.read(state.LOG), "process_code") == row_multiset(
        ["stays", "stays"]
    )


def test_unchanged_shipments_are_not_shuffled_as_full_rows(large, tmp_path):
    unchanged_histories = {f"EM{n}": "aaaaa" for n in range(300)}
    rows = make_polls(**unchanged_histories, split="aabcc", purged="ab-bb")
    harness = ReplayHarness(
        FileStore(large, str(tmp_path / "state")), tmp_path / "data", rows
    )
    with written_plans(shuffles_of) as plans:
        harness.deliver(harness.polls(1, 2, 4, 5))
        harness.deliver(harness.polls(3))
        assert harness.replay() == [3]
    # Shuffles that select the max row per key have only ``max``; hash shuffles also have ``min``.
    dedup_shuffles = [
        shuffle for shuffles in plans for shuffle in shuffles if "min" not in shuffle[0]
    ]
    assert 0 < max_rows_shuffled(dedup_shuffles, "max") < 60
    log_rows = row_multiset(
        harness.store.read(state.LOG), "process_code", "cycle_id", "new_value"
    )
    assert log_rows == row_multiset([("split", 3, "b"), ("split", 4, "c")])


def test_replay_detects_change_in_max_row_among_duplicate_keys(store, tmp_path):
    rows = [
        shipment(
            code,
            cycle_id,
            vessel=vessel,
            polled_at=DELAYED_ETD if vessel == latest_vessel else START,
        )
        for code in ("EM1", None)
        for cycle_id, latest_vessel in enumerate("aba", start=1)
        for vessel in "ab"
    ]
    harness = ReplayHarness(store, tmp_path / "data", rows)
    harness.deliver(harness.polls(1, 3))
    harness.deliver(harness.polls(2))
    assert harness.replay() == [2]
    expected = [
        (code, *change) for code in ("EM1", None) for change in [(2, "b"), (3, "a")]
    ]
    assert row_multiset(
        store.read(state.LOG), "process_code", "cycle_id", "new_value"
    ) == row_multiset(expected)
