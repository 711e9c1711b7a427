"""Tests that digests filter out unchanged keys, without a shuffle when they are bucketed."""

import re
from decimal import Decimal

import pytest

from keelwatch.jobs import snapshots, state
from keelwatch.operators.diff import diff_tables
from keelwatch.operators.digests import diff_by_digests, match_digests
from keelwatch.schemas import POLL
from keelwatch.sources import bucketed
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import materialize
from tests.helpers import (
    row_multiset,
    make_df,
    plan_of,
    max_rows_shuffled,
    shipment,
    shuffles_of,
)
from tests.test_diff import SCHEMA, brute_force_diff, random_version
from tests.test_monitor import cycle, logged, start


@pytest.mark.parametrize("session", ["spark", "large"])
def test_diff_by_digests_matches_brute_force(request, session):
    old = random_version(1)
    new = random_version(1)[:30] + random_version(2)[:6]
    versions = (
        make_df(request.getfixturevalue(session), SCHEMA, rows) for rows in (old, new)
    )
    changes_df = diff_by_digests(*versions, ["id"], ["name", "size"])
    assert row_multiset(changes_df) == row_multiset(brute_force_diff(old, new))


def test_detects_changes_between_values_prone_to_hash_collisions(spark):
    schema = "id long, a string, b string, list array<int>"
    old = [
        (1, None, "x", None),
        (2, "ab", "c", None),
        (3, "", "", [None, 1]),
        (4, "", "", []),
    ]
    new = [
        (1, "x", None, None),
        (2, "a", "bc", None),
        (3, "", "", [1, None]),
        (4, "", "", None),
    ]
    diff_args = (
        make_df(spark, schema, old),
        make_df(spark, schema, new),
        ["id"],
        ["a", "b", "list"],
    )
    assert row_multiset(diff_by_digests(*diff_args)) == row_multiset(
        diff_tables(*diff_args)
    )

    old_df = make_df(spark, "id long, price decimal(9, 2)", [(1, Decimal("1.00"))])
    new_df = make_df(spark, "id long, price decimal(9, 1)", [(1, Decimal("10.0"))])
    assert row_multiset(
        diff_by_digests(old_df, new_df, ["id"], ["price"]), "change_type"
    ) == row_multiset(["changed"])


def test_full_rows_are_shuffled_only_for_changed_keys(large):
    old_df, new_df = (
        materialize(
            large.range(5000).selectExpr("id", f"repeat({value}, 50) AS wide"), "side"
        )
        for value in ("'a'", "IF(id % 100 = 0, 'b', 'a')")
    )
    changes_df = diff_by_digests(old_df, new_df, ["id"], ["wide"])
    assert max_rows_shuffled(shuffles_of(changes_df), "max") < 2 * (50 + 5000 / 100)
    assert changes_df.count() == 50


def test_cycle_does_not_shuffle_or_sort_stored_snapshot(large, tmp_path, monkeypatch):
    def match_digests_spy(old, new):
        plans.append(plan_of(match_digests(old, new)))
        return match_digests(old, new)

    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(snapshots, "match_digests", match_digests_spy)
    store, plans = FileStore(large, str(tmp_path)), []
    rows = [shipment(f"EM{n}") for n in range(300)] + [shipment("EM-DRAFT")] * 150
    start(store, rows)
    previous_snapshot = snapshots.load_snapshot(store)
    record = cycle(
        store, 2, [shipment("EM1", vessel="BRAVO"), *rows[2:], shipment("new")]
    )

    assert (record.added, record.removed, record.changed) == (1, 1, 1)
    assert len(re.findall("Bucketed: true.* 5 out of 5", plans[0])) == 2
    assert "Exchange" not in plans[0] and "Sort" not in plans[0]
    aligned_df = snapshots.align_changes(
        previous_snapshot, snapshots.load_snapshot(store)
    )
    assert 4 <= max_rows_shuffled(shuffles_of(aligned_df), "process_code") < 15
    assert state.read_snapshot(store).count() == 450
    assert large.catalog.listTables() == []


def test_stale_digests_are_ignored(spark, store):
    start(store, [shipment("EM1", vessel="BRAVO")])
    with store.transaction() as txn:
        txn.replace(state.SNAPSHOT, make_df(spark, POLL, [shipment("EM1")]))
    assert snapshots.load_snapshot(store).digests is None
    cycle(store, 2, [shipment("EM1", vessel="BRAVO")])
    assert logged(store, "old_value", "new_value") == row_multiset([("ALFA", "BRAVO")])


def test_detects_change_when_deduplication_selects_different_row(store):
    def make_duplicate_key_rows(first_port: str) -> list[dict]:
        ports = {"ALFA": first_port, "BRAVO": "M"}
        return [
            shipment("EM1", vessel=name, origin_port=port)
            for name, port in ports.items()
        ]

    start(store, make_duplicate_key_rows("Z"))
    cycle(store, 2, make_duplicate_key_rows("A"))
    assert logged(store, "old_value", "new_value") == row_multiset([("ALFA", "BRAVO")])


def test_bucket_count_scales_with_snapshot_size(store, monkeypatch):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 10)
    row_counts = (0, 5, 25, 75, 85, 10**12)
    assert [bucketed.choose_bucket_count(count, so_far=4) for count in row_counts] == [
        1,
        1,
        4,
        4,
        9,
        2**16,
    ]
    start(store, [shipment("EM0"), shipment("EM1")])
    record = cycle(store, 2, [shipment(f"EM{n}", voyage=f"00{n}") for n in range(60)])
    assert (record.added, record.changed) == (58, 1)
    assert len(snapshots.load_snapshot(store).digests.inputFiles()) == 7
