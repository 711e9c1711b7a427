"""Tests for skew handling, broadcast limits, predicate pushdown and column pruning."""

import re
from itertools import groupby

import pytest

from keelwatch.operators.joins import broadcast_if_within_bytes, broadcast_if_small
from keelwatch.plans.gates import apply_confirmation_gate
from keelwatch.plans.report import change_report, with_change_count
from keelwatch.plans.view import (
    filter_open_exports,
    shipment_view,
    with_booking_names,
    prune_child_tables,
)
from keelwatch.queries import mail, monitor, polls, reports
from keelwatch.queries.definitions import get_query_sql
from keelwatch.schemas import CHANGE_LOG
from keelwatch.sources.tables import read_sources, read_table
from tests.helpers import (
    assert_same_table,
    row_multiset,
    entry,
    make_df,
    plan_of,
    max_rows_shuffled,
    run_sql,
    shuffles_of,
)


@pytest.fixture
def crowded(spark):
    """Return a session with auto-broadcast disabled and a skew threshold of a few kilobytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.fixture
def tables(samples):
    return str(samples / "sf0.001")


def test_change_count_uses_skew_join_for_hot_process_code(crowded):
    code_expr = "IF(id % 3 = 0, 'EM-DRAFT', concat('EM', id)) AS process_code"
    log_df = crowded.range(0, 30_000, 1, 8).selectExpr(
        code_expr, "sha1(CAST(id AS STRING)) AS new_value"
    )
    counted_df = with_change_count(log_df)
    assert max(row.change_count for row in counted_df.collect()) == 10_000
    assert "skew=true" in plan_of(counted_df)


def test_hot_client_uses_skew_join_when_parties_are_not_broadcast(crowded, tables):
    id_exprs = "id AS voyage_id", "id AS vessel_id", "id AS reason_id"
    movements_df = crowded.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 7, id) client_id", *id_exprs
    )
    parties_df = crowded.range(30_000).selectExpr(
        "id AS party_id", "concat('Client ', id) AS name"
    )
    enriched_df = with_booking_names(
        movements_df, read_sources(crowded, tables)._replace(parties=parties_df)
    )
    assert sum(row.client == "Client 7" for row in enriched_df.collect()) == 10_001
    assert re.search(r"skew=true\) \[client_id", plan_of(enriched_df))


def test_view_aggregates_only_child_rows_of_open_exports(spark, tables):
    sources = read_sources(spark, tables)
    open_ids = set(row_multiset(filter_open_exports(sources.movements), "movement_id"))
    for name in ("movement_equipment", "movement_legs"):
        retained_ids = set(
            row_multiset(getattr(prune_child_tables(sources), name), "movement_id")
        )
        assert retained_ids == open_ids & set(
            row_multiset(getattr(sources, name), "movement_id")
        )
    plan = plan_of(monitor.shipment_view(spark, tables))
    operator_order = [
        op for op, _ in groupby(re.findall(r"listagg|collect_set|LeftSemi", plan))
    ]
    assert operator_order == [
        "LeftSemi",
        "listagg",
        "LeftSemi",
        "collect_set",
        "LeftSemi",
    ]


def test_child_tables_are_pruned_before_shuffle_above_broadcast_limit(large, samples):
    tables_dir = samples / "sf0.01"
    sources = read_sources(large, str(tables_dir))
    view_df = shipment_view(sources)
    shuffles = shuffles_of(view_df)
    open_ids = set(row_multiset(filter_open_exports(sources.movements), "movement_id"))
    child_tables = {
        "supplier_id": sources.movement_services.filter("service_type = 1"),
        "equipment_type_id": sources.movement_equipment,
        "port": sources.movement_legs,
    }
    child_shuffles = [
        (columns, row_count)
        for columns, row_count in shuffles
        if "movement_id" in columns
    ]
    for column, child_df in child_tables.items():
        counts_by_parent = row_multiset(child_df, "movement_id")
        required_count = sum(counts_by_parent[movement_id] for movement_id in open_ids)
        assert required_count < counts_by_parent.total() / 2
        assert (
            required_count
            <= max_rows_shuffled(child_shuffles, column)
            < required_count + counts_by_parent.total() / 50
        )
    assert_same_table(view_df, run_sql(tables_dir, get_query_sql("shipment_view")))


def test_confirmation_lookup_runs_only_for_transshipment_changes(spark, tables):
    changes_df = make_df(
        spark, CHANGE_LOG, [entry("EM1"), entry("EM2", field="transship_vessels")]
    )
    movements_df = read_sources(spark, tables).movements
    plan = plan_of(apply_confirmation_gate(changes_df, movements_df, "as_written"))
    assert plan.index("partial_max(confirmed_at") < plan.index("LeftSemi")
    vessel_only_df = apply_confirmation_gate(
        changes_df.filter("field = 'vessel'"), movements_df, "as_written"
    )
    assert "FileScan" not in plan_of(vessel_only_df)


def test_report_shuffles_full_rows_twice_and_partitions_by_code_and_slice(
    spark, tables
):
    report_df = change_report(read_table(spark, tables, "change_log"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        report_df._jdf.queryExecution(), "formatted"
    )
    full_row_shuffles = re.findall(
        r"\) Exchange\nInput .*owner_email.*\nArguments: (.*)", plan
    )
    assert len(full_row_shuffles) == 2
    assert re.match(r"hashpartitioning\(process_code#\d+, _slice", full_row_shuffles[0])


def test_table_is_broadcast_only_within_byte_limit(crowded):
    facts_df = crowded.range(100)
    lookup_df = crowded.range(16)
    within_limit_df, over_limit_df = (
        facts_df.join(broadcast_if_within_bytes(lookup_df, size), "id")
        for size in (2**20, 2**21)
    )
    assert "BroadcastHashJoin" in plan_of(within_limit_df)
    assert "BroadcastHashJoin" not in plan_of(over_limit_df)


def test_summary_is_broadcast_only_within_row_limit(crowded):
    facts_df = crowded.range(100)
    summary_df = crowded.range(10)
    within_limit_df, over_limit_df = (
        facts_df.join(broadcast_if_small(summary_df, limit), "id") for limit in (10, 9)
    )
    assert "BroadcastHashJoin" in plan_of(within_limit_df)
    assert "BroadcastHashJoin" not in plan_of(over_limit_df)
    assert (
        row_multiset(within_limit_df)
        == row_multiset(over_limit_df)
        == row_multiset(range(10))
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 150 * id)", "array_repeat(id, 70 * int(id))"]
)
def test_summary_with_wide_row_is_not_broadcast(crowded, value):
    summary_dfs = (
        crowded.range(row_count).selectExpr("id", f"{value} AS value")
        for row_count in (2, 3)
    )
    plans = (
        plan_of(crowded.range(9).join(broadcast_if_small(df), "id"))
        for df in summary_dfs
    )
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_view_does_not_force_broadcast(crowded, tables):
    assert "Broadcast" not in plan_of(monitor.shipment_view(crowded, tables))


def test_view_pushes_filters_down_to_scans(spark, tables):
    plan = plan_of(monitor.shipment_view(spark, tables))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan))
    for condition in (
        "StringStartsWith(process_code,EM)",
        "IsNull(closed_at)",
        "(service_type,1)",
    ):
        assert condition in pushed_filters


def test_key_sets_read_only_key_columns(spark, tables):
    plan = plan_of(polls.snapshot_key_sets(spark, tables))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "cycle_id:bigint,process_code:string"
    ]


def test_history_diff_aggregates_before_window_and_shuffles_twice(spark, tables):
    plan = plan_of(polls.history_diff(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Window") < plan.index("partial_max")


def test_top_n_limits_each_mailbox_before_shuffle_and_prunes_attachments(spark, tables):
    plan = plan_of(mail.messages_top_n(spark, tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "attachments" not in plan


def test_column_widths_are_computed_without_join(spark, tables):
    assert "Join" not in plan_of(reports.report_column_widths(spark, tables))
