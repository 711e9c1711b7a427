"""Tests that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import pytest

from keelwatch.plans import estimates
from keelwatch.queries import estimates as queries
from keelwatch.schemas import CHANGE_LOG, POLL
from keelwatch.sources.tables import read_table
from tests.helpers import row_multiset, entry, make_df, plan_of, run_sql, shipment


def test_distinct_shipment_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    log_df = spark.range(120_000).selectExpr(
        "CAST(NULL AS STRING) AS carrier",
        "concat('EM', id % 90000) AS process_code",
        "TIMESTAMP_NTZ '2026-03-08 23:59:59' + INTERVAL 1 SECOND * (id DIV 60000) AS logged_at",
    )
    estimates_df = estimates.estimate_changed_shipments(
        estimates.weekly_summaries(log_df)
    )
    actual = {str(row.week_start): row.shipments for row in estimates_df.collect()}
    expected = {"2026-03-02": 60_000, "2026-03-09": 60_000, "None": 90_000}
    assert actual == pytest.approx(expected, rel=0.03)

    duplicated_summaries_df = estimates.weekly_summaries(
        log_df.union(log_df).repartition(5)
    )
    assert row_multiset(
        estimates.estimate_changed_shipments(duplicated_summaries_df), "shipments"
    ) == row_multiset(actual.values())


def test_stored_weekly_summaries_are_exact_at_low_cardinality(spark, samples):
    exact_sql = """
        SELECT carrier, date_trunc('week', logged_at)::DATE AS week_start, count(*) AS log_rows,
               count(DISTINCT process_code) AS shipments
        FROM change_log GROUP BY GROUPING SETS ((carrier, week_start), (carrier))"""
    expected = [
        tuple(row.values())
        for row in run_sql(samples / "sf0.01", exact_sql).to_pylist()
    ]
    assert row_multiset(
        queries.approx_changed_shipments(spark, str(samples / "sf0.01"))
    ) == row_multiset(expected)


def test_similarity_of_large_polls_is_within_tolerance(spark, tmp_path):
    ranges = {1: (0, 100_000), 4: (50_000, 150_000), 5: (0, 10), 9: (0, 100_000)}
    for cycle_id, bounds in ranges.items():
        codes_df = spark.range(*bounds).selectExpr(
            f"{cycle_id}L cycle_id", "string(id) process_code"
        )
        codes_df.to(POLL).write.parquet(
            str(tmp_path / "shipment_snapshots.parquet"), mode="append"
        )
    actual = {
        (a, b): s
        for a, b, s in queries.approx_cycle_overlap(spark, str(tmp_path)).collect()
    }
    expected = {
        (1, 4): 1 / 3,
        (1, 5): 0,
        (1, 9): 1,
        (4, 5): 0,
        (4, 9): 1 / 3,
        (5, 9): 0,
    }
    assert actual == pytest.approx(expected, abs=0.02)
    assert all(0 <= similarity <= 1 for similarity in actual.values())


def test_sketches_are_paired_in_blocks(spark):
    rows = [
        shipment(f"EM{code}", poll)
        for poll in range(7)
        for code in range(poll, poll + 4)
    ]
    summaries_df = estimates.poll_summaries(make_df(spark, POLL, rows))
    similarity_df = estimates.estimate_poll_similarity(summaries_df, polls_per_block=3)
    overlap_counts = {(a, b): max(4 - b + a, 0) for b in range(7) for a in range(b)}
    assert row_multiset(similarity_df) == row_multiset(
        (*pair, n / (8 - n)) for pair, n in overlap_counts.items()
    )
    plan = plan_of(estimates.estimate_poll_similarity(summaries_df))
    assert plan.rindex("Generate inline") < plan.index("Exchange")


def test_similarity_distinguishes_null_empty_and_shifted_values(spark):
    values = [("A", None), (None, "A"), ("A", "")]
    rows = [
        shipment("EM1", n, transship_vessels=a, voyage=b)
        for n, (a, b) in enumerate(values)
    ]
    similarity_df = estimates.estimate_poll_similarity(
        estimates.poll_summaries(make_df(spark, POLL, rows))
    )
    assert row_multiset(similarity_df, "similarity") == row_multiset([0.0] * 3)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, samples):
    delays_sql = """
        SELECT origin_id, list(epoch_us(confirmed_at - etd) / 3.6e9) AS delays
        FROM movements WHERE confirmed_at - etd IS NOT NULL GROUP BY ALL"""
    delays_by_origin = dict(
        row.values() for row in run_sql(samples / "sf0.1", delays_sql).to_pylist()
    )
    quantiles = queries.approx_delay_quantiles(spark, str(samples / "sf0.1")).collect()
    assert len(quantiles) == 3 * len(delays_by_origin)
    for origin_id, percent, departures, hours in quantiles:
        lower_rank = sum(delay < hours - 1e-9 for delay in delays_by_origin[origin_id])
        upper_rank = sum(delay <= hours + 1e-9 for delay in delays_by_origin[origin_id])
        assert departures == len(delays_by_origin[origin_id])
        assert lower_rank < upper_rank
        assert 100 * lower_rank <= (percent + 1) * departures
        assert 100 * upper_rank >= (percent - 1) * departures


def test_frequent_dropped_vessels_finds_heavy_hitters(spark):
    vessel_expr = "CASE WHEN n < 10 THEN 'at 1%' WHEN n < 17 THEN 'at 0.7%' WHEN n < 350 THEN 'hot' END"
    log_df = (
        spark.range(200_000)
        .selectExpr("id", "id % 1000 AS n")
        .selectExpr(
            "'vessel' AS field", f"coalesce({vessel_expr}, string(id)) AS old_value"
        )
    )
    heavy_hitters = estimates.frequent_dropped_vessels(log_df).collect()
    counts = {row.vessel: row.estimated_rows for row in heavy_hitters}
    assert counts == pytest.approx({"at 1%": 2_000, "hot": 66_600}, abs=400)
    assert {row.total_rows for row in heavy_hitters} == {200_000}


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(spark):
    rows = [entry("EM1", cycle_id, carrier="Large") for cycle_id in range(50)] + [
        entry("EM2")
    ]
    log_df = make_df(spark, CHANGE_LOG, rows)
    reordered_df = make_df(spark, CHANGE_LOG, rows[::-1] * 2)
    sample_df = estimates.audit_sample(log_df)
    expected = [("Large", 50, 2.5)] * 20 + [(None, 1, 1.0)]
    assert row_multiset(sample_df, "carrier", "population", "weight") == row_multiset(
        expected
    )
    assert row_multiset(sample_df) == row_multiset(estimates.audit_sample(reordered_df))
    assert row_multiset(sample_df) != row_multiset(
        estimates.audit_sample(log_df, seed=1)
    )


def test_audit_sample_is_not_biased_toward_early_or_late_changes(spark, samples):
    data_dir = str(samples / "sf0.1")
    log_df = read_table(spark, data_dir, "change_log")
    cycles_by_carrier: dict[str, list[int]] = {}
    for carrier, _, cycle_id in row_multiset(
        log_df, "carrier", "process_code", "cycle_id"
    ):
        cycles_by_carrier.setdefault(carrier, []).append(cycle_id)
    percentile_ranks = [
        sum(
            (other < row.cycle_id) + (other <= row.cycle_id)
            for other in cycles_by_carrier[row.carrier]
        )
        / (2 * row.population)
        for row in queries.audit_sample(spark, data_dir).collect()
    ]
    assert sum(percentile_ranks) / len(percentile_ranks) == pytest.approx(
        0.5, abs=1 / len(percentile_ranks) ** 0.5
    )
