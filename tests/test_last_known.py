"""Tests that merging polls shuffles only potentially changed rows and still counts every change."""

from unittest.mock import patch

from pyspark.sql.functions import lit

from keelwatch.jobs import last_known
from keelwatch.operators import sieve
from keelwatch.queries.definitions import get_query_sql
from keelwatch.schemas import POLL
from keelwatch.sources.file_store import FileStore
from tests.helpers import (
    assert_same_table,
    at,
    row_multiset,
    make_df,
    append_file,
    max_rows_shuffled,
    run_sql,
    shipment,
    shuffles_of,
    written_plans,
)


def make_polls(vessel_histories: dict[str | None, str]) -> list[dict]:
    """Build rows from each code's vessel per cycle, from 1: ``-`` is absent and ``?`` is null."""
    return [
        shipment(code, cycle_id, vessel=None if vessel == "?" else vessel)
        for code, vessel_history in vessel_histories.items()
        for cycle_id, vessel in enumerate(vessel_history, start=1)
        if vessel != "-"
    ]


def test_unchanged_shipments_are_not_shuffled_as_full_rows(large, tmp_path):
    unchanged = {f"EM{n}": "aaaa" for n in range(300)}
    polls_df = make_df(
        large, POLL, make_polls(unchanged | {"changes": "aabc", "leaves": "aa--"})
    )
    store = FileStore(large, str(tmp_path))
    last_known.merge_polls(store, polls_df.filter("cycle_id = 1"))
    with written_plans(shuffles_of) as plans:
        last_known.merge_polls(store, polls_df)
    # Shuffles of a key's greatest row have only ``max``; digest shuffles have ``min`` and ``max``.
    full_row_shuffles = [
        shuffle for shuffles in plans for shuffle in shuffles if "min" not in shuffle[0]
    ]
    assert (
        0 < max_rows_shuffled(full_row_shuffles, "max") < 100
        and 0 < max_rows_shuffled(full_row_shuffles, "shipment") < 100
    )
    written_df = store.read_last_written(last_known.LAST_KNOWN_SHIPMENTS)
    expected = [("changes", "c", 2, True), ("leaves", "a", 0, False)]
    assert row_multiset(
        written_df, "process_code", "vessel", "updates", "is_open"
    ) == row_multiset(expected)


def test_merge_handles_nulls_duplicates_and_bloom_filter_false_positives(
    large, tmp_path
):
    vessel_histories = {
        None: "ab?b",
        "": "a--a",
        "steady": "aaaa",
        "gone": "a---",
        "new": "---?",
    }
    rows = make_polls(vessel_histories) * 2 + [
        shipment(
            "disputed",
            cycle_id,
            vessel=vessel,
            polled_at=at(cycle_id + (vessel == latest_vessel)),
        )
        for cycle_id, latest_vessel in enumerate("abba", start=1)
        for vessel in "ab"
    ]
    store = FileStore(large, str(tmp_path / "state"))
    with patch.object(sieve, "bloom_test", lambda keys: lit(True)):
        last_known.merge_polls(store, make_df(large, POLL, rows), polls_per_commit=2)
    merged_df = store.read(last_known.LAST_KNOWN_SHIPMENTS)
    non_null_key_rows = [row for row in rows if row["process_code"] is not None]
    append_file(tmp_path / "data", "shipment_snapshots", non_null_key_rows)
    expected = run_sql(tmp_path / "data", get_query_sql("snapshot_merge"))
    assert_same_table(merged_df.filter("process_code IS NOT NULL"), expected)
    columns = "vessel", "first_cycle", "updated_cycle", "updates", "is_open"
    assert row_multiset(
        merged_df.filter("process_code IS NULL"), *columns
    ) == row_multiset([("b", 1, 4, 3, True)])
