"""Tests for diffing two versions of a table and a full version history."""

import json
import random

import pytest

from keelwatch.operators import diff, history
from keelwatch.operators.dedup import greatest_per_key, top_n_per_key
from keelwatch.plans.timeline import change_feed, replay_feed
from keelwatch.schemas import POLL, SHIPMENT
from keelwatch.sources.scratch import materialize
from tests.awkward_tables import CYCLES, generate_edge_case_tables
from tests.helpers import row_multiset, make_df, plan_of

SCHEMA = "id long, name string, size long"


def sortable(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def brute_force_diff(old: list[tuple], new: list[tuple]) -> list[tuple]:
    before, after = (
        {row[0]: row for row in sorted(rows, key=sortable)} for rows in (old, new)
    )
    changes = [
        (key, "removed", None, None, None) for key in before.keys() - after.keys()
    ]
    changes += [
        (key, "added", None, None, None) for key in after.keys() - before.keys()
    ]
    for key in before.keys() & after.keys():
        for field, *values in zip(("name", "size"), before[key][1:], after[key][1:]):
            if values[0] != values[1]:
                changes.append(
                    (
                        key,
                        "changed",
                        field,
                        *(v if v is None else str(v) for v in values),
                    )
                )
    return changes


def random_version(seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    names = [None, "", "a", "A", "a "]
    return [
        (choice([None, *range(25)]), choice(names), choice([None, 9, 10]))
        for _ in range(40)
    ]


def run_diff(spark, old, new):
    versions = make_df(spark, SCHEMA, old), make_df(spark, SCHEMA, new)
    return diff.diff_tables(*versions, ["id"], ["name", "size"])


@pytest.mark.parametrize("seed", range(3))
def test_diff_matches_brute_force(spark, seed):
    old = random_version(seed)
    new = random_version(seed + 100)
    assert row_multiset(run_diff(spark, old, new)) == row_multiset(
        brute_force_diff(old, new)
    )


def test_diff_ignores_row_order(spark):
    rows = random_version(0)
    assert run_diff(spark, rows, rows[::-1]).isEmpty()


def test_swapping_inputs_inverts_diff(spark):
    old, new = random_version(1), random_version(2)
    inverse = {"added": "removed", "removed": "added", "changed": "changed"}
    forward_diff = run_diff(spark, old, new).collect()
    expected = [
        (key, inverse[change_type], field, b, a)
        for key, change_type, field, a, b in forward_diff
    ]
    assert row_multiset(run_diff(spark, new, old)) == row_multiset(expected)


def test_diff_uses_single_shuffle(spark):
    assert (
        plan_of(run_diff(spark, random_version(1), random_version(2))).count("Exchange")
        == 1
    )


def test_diff_handles_special_column_names_and_extra_columns(spark):
    old_df = make_df(
        spark, "`the key` long, `a.b` string, new int, extra int", [(1, "x", 1, 0)]
    )
    new_df = make_df(spark, "new long, `a.b` string, `the key` long", [(2, "y", 1)])
    changes_df = diff.diff_tables(old_df, new_df, ["the key"], ["a.b", "new"])
    assert row_multiset(changes_df) == row_multiset(
        [(1, "changed", "a.b", "x", "y"), (1, "changed", "new", "1", "2")]
    )


@pytest.mark.parametrize(
    "keys, columns",
    [(["id"], ["size"]), (["code"], ["name"]), ([], ["name"]), (["id"], ["id"])],
)
def test_diff_rejects_invalid_keys_or_columns(spark, keys, columns):
    df = make_df(spark, SCHEMA)
    with pytest.raises(ValueError):
        diff.diff_tables(df, df.drop("size"), keys, columns)


def test_diff_json_preserves_nulls_and_non_ascii_text(spark):
    value = 'é😀"\\\n\x1f/'
    old_df = make_df(spark, SCHEMA, [(1, None, 1)])
    new_df = make_df(spark, SCHEMA, [(1, value, 1)])
    compared_df = diff.compare(
        diff.align(old_df, new_df, ["id"], ["name", "size"]), ["name", "size"]
    )
    document = diff.with_diff_json(compared_df, "id").first().document
    assert (
        document == r'{"key":1,"diff":{"name":{"old":null,"new":"é😀\"\\\n\u001F/"}}}'
    )
    assert json.loads(document)["diff"]["name"]["new"] == value


def test_diff_history_matches_diffs_of_consecutive_versions(spark):
    versions = {cycle_id: random_version(cycle_id) for cycle_id in (3, 4, 10, 11, 500)}
    rows = [
        (cycle_id, *row) for cycle_id, version in versions.items() for row in version
    ]
    cycle_ids = list(versions)
    expected = [
        (later, *change)
        for earlier, later in zip(cycle_ids, cycle_ids[1:])
        for change in brute_force_diff(versions[earlier], versions[later])
    ]
    polls_df = make_df(spark, f"cycle_id long, {SCHEMA}", rows)
    assert row_multiset(
        history.diff_history(polls_df, ["id"], ["name", "size"])
    ) == row_multiset(expected)


def test_replaying_change_feed_reconstructs_polls(spark):
    polls_df = make_df(
        spark, POLL, generate_edge_case_tables(seed=3)["shipment_snapshots"]
    )
    feed_df = materialize(change_feed(polls_df), "feed")
    for cycle_id in CYCLES[::4]:
        expected_df = greatest_per_key(
            polls_df.filter(f"cycle_id = {cycle_id}"), ["process_code"]
        )
        assert row_multiset(replay_feed(feed_df, through=cycle_id)) == row_multiset(
            expected_df, *SHIPMENT.names
        )


def test_poll_calendar_is_identical_above_broadcast_threshold(spark):
    polls_df = make_df(
        spark, "cycle_id long", [(n,) for n in (-5, 7, 7, 8, 70_000, 2**40)]
    )
    unhinted_df = history.poll_calendar(polls_df, max_broadcast=3)
    assert row_multiset(unhinted_df) == row_multiset(history.poll_calendar(polls_df))
    assert (8, 2, 7, 70_000) in row_multiset(unhinted_df)


def test_greatest_per_key_selects_whole_row_in_code_point_order(spark):
    df = make_df(
        spark, SCHEMA, [(1, None, 9), (1, "😀", None), (1, chr(0xFFEE), 5), (1, "z", 7)]
    )
    assert row_multiset(greatest_per_key(df, ["id"], count_as="rows")) == row_multiset(
        [(1, "😀", None, 4)]
    )
    assert row_multiset(greatest_per_key(df, ["id"], ["size"])) == row_multiset(
        [(1, None)]
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_is_exact_for_small_and_large_n(spark, n):
    df = spark.range(4000).selectExpr("IF(id < 2, NULL, 'hot') AS box", "id")
    hot_key_rows = [("hot", 4000 - rank, rank) for rank in range(1, n + 1)]
    null_key_rows = [(None, 1, 1), (None, 0, 2)]
    assert row_multiset(top_n_per_key(df, ["box"], "id DESC", n)) == row_multiset(
        hot_key_rows + null_key_rows
    )
