"""Tests for the monitor's change detection rules and failure recovery."""

import random
from datetime import timedelta

import pytest

from keelwatch.jobs import last_known, state
from keelwatch.jobs.monitor import catch_up, run_cycle
from keelwatch.schemas import CHANGE_LOG, MOVEMENTS, POLL
from keelwatch.sources.exports import find_export
from keelwatch.sources.file_store import FileStore
from tests.helpers import (
    ETD,
    at,
    row_multiset,
    entry,
    failing_commit,
    make_df,
    shipment,
)

DELAYED_ETD = ETD + timedelta(days=7, milliseconds=120)


def start(store, shipments, log_rows=()):
    spark = store.spark
    state.import_state(
        store, make_df(spark, POLL, shipments), make_df(spark, CHANGE_LOG, log_rows)
    )


def cycle(store, time_step, shipments, confirmed=(), **options):
    departures = [{"process_code": code, "confirmed_at": ETD} for code in confirmed]
    view_df = make_df(store.spark, POLL, shipments)
    movements_df = make_df(store.spark, MOVEMENTS, departures)
    return run_cycle(store, view_df, movements_df, at(time_step), **options)


def logged(store, *columns):
    return row_multiset(store.read(state.LOG), *columns)


def test_first_cycle_seeds_snapshot_without_logging_changes(store):
    record = cycle(store, 1, [shipment("EM1"), shipment("EM1"), shipment("EM2")])
    assert (record.cycle_id, record.outcome, record.has_changes) == (1, "seeded", False)
    assert row_multiset(state.read_snapshot(store), "process_code") == row_multiset(
        ["EM1", "EM1", "EM2"]
    )
    assert store.read(state.LOG).schema == CHANGE_LOG
    assert not logged(store)


def test_cycle_logs_current_context_purges_removed_shipments_and_updates_snapshot(
    store,
):
    old_rows = [
        shipment(code, 7, client="Old")
        for code in ("changed", "left", "renamed", "delayed")
    ]
    start(store, old_rows, [entry("left"), entry("changed"), entry("never polled")])
    new_rows = [
        shipment("changed", vessel=None, voyage="", client="New"),
        shipment("renamed", client="New"),
        shipment("delayed", etd=DELAYED_ETD, client="New"),
        shipment("added", client="New"),
    ]
    record = cycle(store, 8, new_rows)

    assert record == state.CycleRecord(8, "compared", at(8).isoformat(), 1, 1, 1, 1)
    expected = [
        entry("changed"),
        entry("never polled"),
        entry("changed", 8, "vessel", "ALFA", None, client="New"),
        entry("changed", 8, "voyage", "001", "", client="New"),
    ]
    assert logged(store) == row_multiset(make_df(store.spark, CHANGE_LOG, expected))
    assert row_multiset(state.read_snapshot(store), "client") == row_multiset(
        ["New"] * 4
    )


@pytest.mark.parametrize(
    "policy, expected",
    [
        ("as_written", {"leg": "voyage", "confirmed leg": "transship_vessels voyage"}),
        (
            "reason_aware",
            {
                "reason": "etd vessel",
                "leg": "voyage",
                "confirmed leg": "transship_vessels voyage",
            },
        ),
        (
            "ungated",
            dict.fromkeys(["reason", "blank reason"], "etd vessel")
            | dict.fromkeys(["leg", "confirmed leg"], "transship_vessels voyage"),
        ),
    ],
)
def test_policy_controls_which_changes_are_logged(store, policy, expected):
    new_rows = [
        shipment("reason", etd=DELAYED_ETD, vessel="BRAVO", transfer_reason="Storm"),
        shipment(
            "blank reason", etd=DELAYED_ETD, vessel="BRAVO", transfer_reason="\t\xa0"
        ),
        shipment("leg", transship_vessels="FEEDER", voyage="002"),
        shipment("confirmed leg", transship_vessels="FEEDER", voyage="002"),
    ]
    start(store, [shipment(row["process_code"]) for row in new_rows])
    cycle(
        store,
        2,
        new_rows,
        confirmed=["confirmed leg", "confirmed leg", "LEG"],
        policy=policy,
    )
    expected_pairs = [
        (code, field) for code, fields in expected.items() for field in fields.split()
    ]
    assert logged(store, "process_code", "field") == row_multiset(expected_pairs)


@pytest.mark.parametrize(
    "on_empty, kept", [("skip", ["EM1", "EM2"]), ("purge", ["EM2"])]
)
def test_empty_view_never_replaces_snapshot(store, on_empty, kept):
    start(store, [shipment("EM1")], [entry("EM1"), entry("EM2")])
    assert cycle(store, 2, [], on_empty=on_empty).outcome == "empty_view"
    assert row_multiset(state.read_snapshot(store), "process_code") == row_multiset(
        ["EM1"]
    )
    assert logged(store, "process_code") == row_multiset(kept)


def test_cycle_can_publish_change_sets(spark, store, tmp_path):
    start(store, [shipment("EM1"), shipment("EM2")])
    cycle(
        store,
        2,
        [shipment("EM1", voyage=None), shipment("EM2")],
        documents_dir=str(tmp_path),
    )
    documents_df = spark.read.text(find_export(spark, str(tmp_path), "cycle-2"))
    assert row_multiset(documents_df) == row_multiset(
        ['{"key":"EM1","diff":{"voyage":{"old":"001","new":null}}}']
    )


def test_cleared_snapshot_is_reseeded_without_modifying_log(store):
    start(store, [shipment("EM1"), shipment("EM2")], [entry("EM2")])
    state.clear_snapshot(store)
    assert cycle(store, 2, [shipment("EM1", vessel="BRAVO")]).outcome == "seeded"
    assert logged(store, "process_code") == row_multiset(["EM2"])


def test_failed_read_leaves_state_unchanged(spark, store):
    start(store, [shipment("EM1")], [entry("EM1")])
    before = store.latest()
    failing_df = store.read(state.SNAPSHOT).filter(
        "raise_error('source is down') IS NULL"
    )
    with pytest.raises(Exception, match="source is down"):
        run_cycle(store, failing_df, make_df(spark, MOVEMENTS), at(2), on_empty="purge")
    assert store.latest() == before


def test_retry_logs_changes_exactly_once(store):
    start(store, [shipment("EM1"), shipment("EM2")], [entry("EM2")])
    view_rows = [shipment("EM1", vessel="BRAVO")]
    with failing_commit(), pytest.raises(OSError):
        cycle(store, 2, view_rows)
    assert logged(store, "process_code") == row_multiset(["EM2"])

    record = cycle(store, 2, view_rows)
    assert (
        cycle(store, 2, view_rows)
        == cycle(store, 3, [shipment("EM3")], cycle_id=2)
        == record
    )
    assert logged(store, "cycle_id", "process_code") == row_multiset([(2, "EM1")])
    assert [finished.cycle_id for finished in state.iter_finished_cycles(store)] == [
        2,
        1,
    ]


def test_stale_retry_after_newer_cycle_is_noop(store):
    start(store, [shipment("EM1")])
    newer_record = cycle(store, 3, [shipment("EM1", vessel="BRAVO")])
    before = store.latest()
    assert cycle(store, 2, [shipment("EM1", vessel="CHARLIE")]) == newer_record
    assert store.latest() == before


def test_retries_on_empty_view_do_not_consume_cycle_ids(store):
    start(store, [shipment("EM1")])
    records = [
        cycle(store, 2, rows) for rows in ([], [], [shipment("EM1", vessel="BRAVO")])
    ]
    assert [record.cycle_id for record in records] == [2, 2, 2]
    assert [record.outcome for record in state.iter_finished_cycles(store)] == [
        "compared",
        "imported",
    ]


def test_import_raises_if_state_already_exists(store):
    start(store, [shipment("EM1")])
    with pytest.raises(ValueError):
        start(store, [shipment("EM2")])


def random_polls(cycle_ids):
    rng = random.Random(5)
    dates = [ETD] * 5 + [DELAYED_ETD]
    return [
        shipment(f"EM{code}", cycle_id, vessel=rng.choice("AB"), etd=rng.choice(dates))
        for cycle_id in cycle_ids
        for code in range(30)
        if rng.random() < 0.85
    ]


def test_resumed_catch_up_matches_sequential_cycles(spark, store, tmp_path):
    cycle_ids = [1, 2, 5, 6, 9, 20]
    poll_rows = random_polls(cycle_ids)
    log_rows = [entry(f"EM{code}") for code in range(35)]
    rows_by_cycle = {
        cycle_id: [row for row in poll_rows if row["cycle_id"] == cycle_id]
        for cycle_id in cycle_ids
    }
    sequential_store = FileStore(spark, str(tmp_path / "one-by-one"))
    for target_store in (store, sequential_store):
        start(target_store, rows_by_cycle[1], log_rows)
    for cycle_id in cycle_ids[1:]:
        cycle(sequential_store, cycle_id, rows_by_cycle[cycle_id], cycle_id=cycle_id)

    polls_df = make_df(spark, POLL, poll_rows)
    movements_df = make_df(spark, MOVEMENTS)
    with failing_commit(after=1), pytest.raises(OSError):
        catch_up(store, polls_df, movements_df, polls_per_commit=2)
    assert [record.cycle_id for record in catch_up(store, polls_df, movements_df)] == [
        6,
        9,
        20,
    ]
    assert catch_up(store, polls_df, movements_df) == []

    assert logged(store) == logged(sequential_store)
    assert row_multiset(store.read(state.SNAPSHOT)) == row_multiset(
        sequential_store.read(state.SNAPSHOT)
    )
    assert list(state.iter_finished_cycles(store)) == list(
        state.iter_finished_cycles(sequential_store)
    )


def test_catch_up_supports_one_poll_per_commit(spark, store):
    polls_df = make_df(
        spark, POLL, [shipment("EM1", n, vessel=name) for n, name in enumerate("AAB")]
    )
    records = catch_up(store, polls_df, make_df(spark, MOVEMENTS), polls_per_commit=1)
    assert [record.outcome for record in records] == ["seeded", "compared", "compared"]
    assert logged(store, "cycle_id", "new_value") == row_multiset([(2, "B")])


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, store):
    vessel_histories = {"steady": "AAA", "returns": "A-B", "leaves": "AB-"}
    rows = [
        shipment(code, cycle_id, vessel=vessel)
        for code, history in vessel_histories.items()
        for cycle_id, vessel in enumerate(history, start=1)
        if vessel != "-"
    ]
    last_known.merge_polls(store, make_df(spark, POLL, rows), polls_per_commit=1)
    after_merge = store.latest()
    last_known.merge_polls(store, make_df(spark, POLL, rows))
    assert store.latest() == after_merge

    columns = "process_code", "vessel", "updated_cycle", "updates", "is_open"
    expected = [
        ("steady", "A", 1, 0, True),
        ("returns", "B", 3, 1, True),
        ("leaves", "B", 2, 1, False),
    ]
    assert row_multiset(
        store.read(last_known.LAST_KNOWN_SHIPMENTS), *columns
    ) == row_multiset(expected)
    assert row_multiset(
        store.read_last_written(last_known.LAST_KNOWN_SHIPMENTS), *columns
    ) == row_multiset(expected[1:])
