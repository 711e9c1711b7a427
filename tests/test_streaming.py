"""Tests that streaming results are unaffected by batching, late data, duplicates or restarts."""

import re
from unittest.mock import patch

import pytest
from keelwatch.jobs import replay, state
from keelwatch.schemas import MOVEMENTS, POLL
from keelwatch.sources.dated_table import DatedTable
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.tables import stream_table
from keelwatch.streaming import monitor, severity
from tests.helpers import (
    at,
    row_multiset,
    entry,
    make_df,
    append_file,
    shipment,
)

STREAMED_TABLES = ("change_log", "shipment_snapshots", "mail_messages")
ANNOUNCEMENT_SCHEMA = "cycle_id long, row_count long"


@pytest.fixture
def data(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def failing_insert(after_commit: bool):
    """Patch DatedTable.insert_new to fail just before or just after inserting rows."""
    insert_new = DatedTable.insert_new

    def insert_and_fail(table, df):
        if after_commit:
            insert_new(table, df)
        raise OSError("The run was stopped")

    return patch.object(DatedTable, "insert_new", insert_and_fail)


def test_running_monitor_waits_for_complete_poll(spark, data, work):
    store = FileStore(spark, work)
    movements_df = make_df(spark, MOVEMENTS)
    initial_rows = [
        shipment("EM1", 1),
        shipment("EM2", 1),
        shipment("EM1", 2),
        shipment("EM1", 3),
    ]
    append_file(data, "shipment_snapshots", initial_rows)
    polls_df = stream_table(spark, str(data), "shipment_snapshots")
    row_counts = [(1, 2), (2, 2), (3, 2)]
    query = monitor.start_monitor(
        polls_df,
        lambda: make_df(spark, ANNOUNCEMENT_SCHEMA, row_counts),
        lambda: movements_df,
        work,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        assert [record.cycle_id for record in state.iter_finished_cycles(store)] == [1]
        late_rows = [
            shipment("EM2", cycle_id, vessel="BRAVO") for cycle_id in (2, 3, 4)
        ]
        append_file(data, "shipment_snapshots", late_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(
        store.read(state.LOG), "cycle_id", "process_code"
    ) == row_multiset([(2, "EM2")])

    monitor.run_complete_polls(
        store, make_df(spark, ANNOUNCEMENT_SCHEMA, [*row_counts, (4, 1)]), movements_df
    )
    removals = [
        (record.cycle_id, record.removed)
        for record in state.iter_finished_cycles(store)
    ]
    assert removals == [(4, 1), (3, 0), (2, 0), (1, 0)]
    assert row_multiset(state.read_snapshot(store), "process_code") == row_multiset(
        ["EM2"]
    )


def test_inbox_is_not_scanned_while_poll_is_incomplete(spark, store):
    announcements_df = make_df(spark, ANNOUNCEMENT_SCHEMA, [(1, 2), (2, 1)])
    movements_df = make_df(spark, MOVEMENTS)
    monitor.ingest_batch(
        store, make_df(spark, POLL, [shipment("EM1", 1), shipment("EM1", 2)]), 0
    )
    unreadable_df = spark.range(1).selectExpr(
        "CAST(raise_error('scanned') AS BIGINT) AS cycle_id"
    )
    with patch.object(
        store, "scan", lambda *_: unreadable_df.selectExpr("*", "NULL AS polled_at")
    ):
        monitor.run_complete_polls(store, announcements_df, movements_df)
    assert state.last_cycle(store.notes()) is None


def test_poll_accumulates_across_batches_with_nulls_duplicates_and_missing_count_file(
    spark, store
):
    latest_row = shipment(None, polled_at=at(5))
    null_timestamp_row = shipment("EM2", polled_at=None)
    with patch.object(monitor, "_TALLY", "_ignored.json"):
        monitor.ingest_batch(store, make_df(spark, POLL, [latest_row, latest_row]), 0)
    monitor.ingest_batch(store, make_df(spark, POLL, [null_timestamp_row]), 1)
    monitor.ingest_batch(store, make_df(spark, POLL, [shipment("EM1")]), 2)
    monitor.run_complete_polls(
        store, make_df(spark, ANNOUNCEMENT_SCHEMA, [(1, 4)]), make_df(spark, MOVEMENTS)
    )
    assert state.last_cycle(store.notes()) == state.CycleRecord(
        1, "seeded", at(5).isoformat()
    )
    assert row_multiset(store.read(state.SNAPSHOT), "process_code") == row_multiset(
        [None, None, "EM1", "EM2"]
    )


@pytest.fixture
def batches_with_a_late_row(data):
    """Return four two-row polls in batches, with one row of poll 3 arriving after all of poll 4."""
    changing_rows = [
        shipment("EM1", cycle_id, vessel=vessel)
        for cycle_id, vessel in enumerate("ABBC", start=1)
    ]
    unchanged_rows = [shipment("EM2", cycle_id) for cycle_id in range(1, 5)]
    append_file(data, "movements", [])
    return (
        changing_rows[:2] + unchanged_rows[:2],
        unchanged_rows[2:] + changing_rows[3:],
        changing_rows[2:3],
    )
