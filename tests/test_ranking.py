"""Tests that running aggregates, ranks and quantiles match window functions and sorting."""

import math
import random

import pytest

from keelwatch.operators.ranking import area_under_roc, describe_distribution, with_rank
from keelwatch.operators.running import with_previous, with_running_aggregate
from tests.helpers import row_multiset, make_df


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(0).choice
    values = [None, *range(-20, 20), 10**12, 10**12 + 1]
    return [
        (choice(["hot", "hot", "cold", None]), step, choice(values))
        for step in range(-50, 250)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, "key string, step long, amount long", rows)


@pytest.mark.parametrize("combine", ["sum", "min", "max"])
def test_running_aggregate_matches_window_function(table, combine):
    running_df = with_running_aggregate(
        table,
        ["key"],
        slice_by="floor(step / 7)",
        order_by="step",
        combine=combine,
        value="amount",
    )
    preceding_frame = "ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_exprs = (
        f"{combine}(amount) OVER (PARTITION BY key {frame})"
        for frame in (preceding_frame, "")
    )
    assert row_multiset(running_df) == row_multiset(
        table.selectExpr("*", *window_exprs)
    )


def test_with_previous_matches_lag(table):
    lag = "lag(struct(amount, step)) OVER (PARTITION BY key ORDER BY amount, step)"
    assert row_multiset(
        with_previous(table, ["key"], ["amount", "step"])
    ) == row_multiset(table.selectExpr("*", lag))


def test_rank_matches_window_function(table):
    expected_df = table.selectExpr("*", "rank() OVER (ORDER BY amount DESC)")
    assert row_multiset(with_rank(table, "amount", "rank")) == row_multiset(expected_df)


def test_distribution_matches_statistics_from_sorted_values(spark, rows, table):
    null_group_df = make_df(spark, table.schema, [("empty", 0, None)])
    stats_df = describe_distribution(
        table.union(null_group_df), ["key"], "amount", {"p50": 50, "p90": 90}
    )
    stats_by_key = {row.key: row for row in stats_df.collect()}
    assert stats_by_key.pop("empty")[1:] == (0, 1, None, None, None, None)
    for key, row in stats_by_key.items():
        amounts = [amount for row_key, _, amount in rows if row_key == key]
        non_null = sorted(amount for amount in amounts if amount is not None)
        assert (row.present, row.missing, row.max) == (
            len(non_null),
            amounts.count(None),
            non_null[-1],
        )
        assert row.mean == pytest.approx(sum(non_null) / len(non_null))
        assert [row.p50, row.p90] == [
            non_null[math.ceil(len(non_null) * p / 100) - 1] for p in (50, 90)
        ]


def test_area_under_roc_gives_ties_half_weight(spark):
    scored_rows = [(0.1, False), (0.4, False), (0.4, True), (0.9, True)]
    scored_df = make_df(spark, "risk double, hit boolean", scored_rows)
    assert area_under_roc(scored_df, "risk", "hit") == pytest.approx(3.5 / 4)
    assert area_under_roc(scored_df.filter("hit"), "risk", "hit") is None
