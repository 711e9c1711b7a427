"""Tests that models beat their baselines on held-out data, avoid leakage and handle edge cases."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from keelwatch.models import departure_delay, reason_suggestion, roll_risk
from keelwatch.models.client_segments import segment_clients
from keelwatch.models.quality import read_metrics
from keelwatch.queries import predictions
from keelwatch.queries.settings import DELAY_CUTOFF, REASON_CUTOFF
from keelwatch.schemas import CHANGE_LOG, MOVEMENTS, POLL, SOURCE_SCHEMAS
from keelwatch.sources.tables import read_table, read_tables
from tests.helpers import row_multiset, entry, make_df, append_file, run_sql, shipment


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed(spark):
    """Use an Observation, as formatted exports do, so the session can't be serialized with a model."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


@pytest.fixture
def tables(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def model_dir(tmp_path):
    return str(tmp_path / "model")


def test_roll_risk_meets_auc_threshold_without_leaking_future_polls(
    spark, tables, model_dir
):
    scored_df = predictions.roll_risk(spark, tables, model_dir)
    scored_pd = scored_df.toPandas()
    positives = scored_pd.risk[scored_pd.changed].values[:, None]
    negatives = scored_pd.risk[~scored_pd.changed].values
    auc = ((positives > negatives).mean() + (positives >= negatives).mean()) / 2
    metrics = read_metrics(spark, model_dir)
    assert auc > 0.62
    assert metrics["area_under_roc"] == pytest.approx(auc)

    polls_df, log_df = read_tables(spark, tables, "shipment_snapshots", "change_log")
    after_cutoff = f"cycle_id > {metrics['cut_cycle']}"
    name_overrides = dict.fromkeys(
        ("vessel", "voyage", "carrier", "origin_port"), "'OTHER'"
    )
    time_overrides = {
        name: f"{name} + INTERVAL 9 DAYS" for name in ("polled_at", "etd")
    }
    altered_df = polls_df.withColumns(
        {
            name: F.expr(f"IF({after_cutoff}, {expr}, {name})")
            for name, expr in (name_overrides | time_overrides).items()
        }
    )
    leaky_entries = [
        entry(code, metrics["cut_cycle"] + 1)
        for code in scored_pd.process_code[scored_pd.changed]
    ]
    extended_log_df = log_df.union(make_df(spark, CHANGE_LOG, leaky_entries))
    rescored_df = roll_risk.backtest(altered_df, extended_log_df, f"{model_dir}-again")
    assert set(row_multiset(rescored_df, "changed")) == {True, False}
    assert row_multiset(rescored_df, "process_code", "risk") == row_multiset(
        scored_df, "process_code", "risk"
    )

    cutoff_df = roll_risk.examples(polls_df, log_df).where(
        f"cycle_id = {metrics['cut_cycle']}"
    )
    reloaded_df = roll_risk.score(roll_risk.load_model(model_dir), cutoff_df)
    assert row_multiset(reloaded_df, "process_code", "risk") == row_multiset(
        scored_df, "process_code", "risk"
    )


def test_extreme_change_counts_and_delays_are_not_clipped(spark):
    log_df = make_df(spark, CHANGE_LOG, [entry("EM1", -n) for n in range(50)])
    polls_df = make_df(
        spark, POLL, [shipment("EM1", n, vessel=f"V{n}") for n in range(1, 32)]
    )
    latest = roll_risk.examples(polls_df, log_df).where("cycle_id = 31").first()
    assert (latest.logged_changes, latest.polled_changes) == pytest.approx(
        np.log1p([50, 30])
    )

    departures_df = make_df(
        spark, "carrier_id long, origin_id long, actual_hours double", [(1, 1, 8e7)]
    )
    assert (
        departure_delay.train(departures_df).where("factor = 'overall'").first().hours
        == 8e7
    )


def test_roll_risk_labels_any_future_change_even_without_history(spark, model_dir):
    vessel_histories = {
        "steady": "AAAAA",
        "flips": "ABAAA",
        "returns": "A---B",
        "leaves": "A----",
    }
    rows = [
        shipment(code, cycle_id, vessel=None if vessel == "A" else vessel)
        for code, history in vessel_histories.items()
        for cycle_id, vessel in enumerate(history)
        if vessel != "-"
    ]
    polls_df = make_df(spark, POLL, rows)
    log_df = make_df(spark, CHANGE_LOG)
    expected = [(code, code in ("flips", "returns"), 0.5) for code in vessel_histories]
    assert row_multiset(
        roll_risk.backtest(polls_df, log_df, model_dir)
    ) == row_multiset(expected)
    assert roll_risk.backtest(
        polls_df.where("cycle_id > 0"), log_df, f"{model_dir}-short"
    ).isEmpty()


def test_delay_model_beats_median_baseline_without_label_leakage(
    spark, tables, model_dir
):
    scored_df = predictions.departure_delay_model(spark, tables, model_dir)
    scored_pd = scored_df.toPandas()
    metrics = read_metrics(spark, model_dir)
    mae = (scored_pd.actual_hours - scored_pd.predicted_hours).abs().mean()
    assert np.isfinite(scored_pd.predicted_hours).all()
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.75 * metrics["baseline_mean_absolute_error"]

    movements_df, services_df = read_tables(
        spark, tables, "movements", "movement_services"
    )
    masked_time = F.expr(f"IF(etd < '{DELAY_CUTOFF}', confirmed_at, NULL)")
    masked_df = movements_df.withColumns(
        {"confirmed_at": masked_time, "closed_at": masked_time}
    )
    rescored_df = departure_delay.backtest(
        masked_df, services_df, DELAY_CUTOFF, f"{model_dir}-again"
    )
    columns = "movement_id", "predicted_hours"
    assert row_multiset(rescored_df, *columns) == row_multiset(scored_df, *columns)

    model = departure_delay.load_model(spark, model_dir)
    reloaded_df = departure_delay.score(
        model, departure_delay.departures(movements_df, services_df)
    )
    assert row_multiset(scored_df, *columns) <= row_multiset(reloaded_df, *columns)


def test_predicts_zero_delay_without_training_data(spark, model_dir):
    after_cutoff = DELAY_CUTOFF + timedelta(minutes=90)
    rows = [
        {"movement_id": 1, "etd": DELAY_CUTOFF, "confirmed_at": after_cutoff},
        {"movement_id": 2, "etd": datetime(2026, 1, 1), "confirmed_at": after_cutoff},
        {"movement_id": 3},
    ]
    source_dfs = make_df(spark, MOVEMENTS, rows), make_df(
        spark, SOURCE_SCHEMAS["movement_services"]
    )
    assert row_multiset(
        departure_delay.backtest(*source_dfs, DELAY_CUTOFF, model_dir)
    ) == row_multiset([(1, 1.5, 0.0)])


def test_reason_model_beats_majority_baseline_without_label_leakage(
    spark, tables, model_dir
):
    scored_df = predictions.reason_suggestion(spark, tables, model_dir)
    scored_pd = scored_df.toPandas()
    metrics = read_metrics(spark, model_dir)
    accuracy = (
        scored_pd.actual_reason == scored_pd.suggested_reason
    ).sum() / scored_pd.actual_reason.count()
    assert scored_pd.suggested_reason.notna().all()
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy > metrics["baseline_accuracy"] + 0.2

    masked_reason = F.expr(
        f"IF(logged_at < '{REASON_CUTOFF}', transfer_reason, 'Hidden')"
    )
    masked_df = read_table(spark, tables, "change_log").withColumn(
        "transfer_reason", masked_reason
    )
    rescored_df = reason_suggestion.backtest(
        masked_df, REASON_CUTOFF, f"{model_dir}-again"
    )
    columns = "process_code", "cycle_id", "suggested_reason"
    assert row_multiset(rescored_df, *columns) == row_multiset(scored_df, *columns)


def test_falls_back_to_most_frequent_reason_when_all_features_are_unseen(
    spark, model_dir
):
    reasons = ["Storm ", "Storm ", "Strike", "\xa0", "\xa0", "\xa0", None]
    training_fields = {
        "logged_at": datetime(2026, 1, 1),
        "carrier": "A",
        "origin_port": "B",
    }
    log_rows = [
        entry(f"EM{n}", transfer_reason=reason, **training_fields)
        for n, reason in enumerate(reasons)
    ]
    reason_suggestion.backtest(
        make_df(spark, CHANGE_LOG, log_rows), REASON_CUTOFF, model_dir
    )
    unseen_df = reason_suggestion.build_examples(
        make_df(spark, CHANGE_LOG, [entry("new")])
    )
    scored_df = reason_suggestion.score(
        reason_suggestion.load_model(spark, model_dir), unseen_df
    )
    assert row_multiset(scored_df, "suggested_reason") == row_multiset(["Storm "])


def test_segments_have_low_variance_and_profiles_match_sql(
    spark, samples, tables, model_dir
):
    actual_pd = (
        predictions.client_segments(spark, tables, model_dir)
        .toPandas()
        .set_index("client")
    )
    profiles_sql = """
        SELECT client, count(*) AS shipments, avg((vessels > 1)::INT) AS vessel_share,
               avg((dates > 1)::INT) AS etd_share
        FROM (SELECT client, process_code, count(DISTINCT vessel) AS vessels,
                     count(DISTINCT etd) AS dates
              FROM shipment_snapshots WHERE client IS NOT NULL GROUP BY ALL)
        GROUP BY client"""
    expected_pd = (
        run_sql(samples / "sf0.01", profiles_sql).to_pandas().set_index("client")
    )
    assert len(actual_pd) == len(expected_pd)
    assert np.allclose(
        actual_pd.loc[expected_pd.index, expected_pd.columns], expected_pd
    )

    features = expected_pd.assign(shipments=np.log(expected_pd.shipments))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(actual_pd.segment).transform("mean")
    assert (residuals**2).values.sum() < 0.45 * (features**2).values.sum()
    segment_sizes = (
        spark.read.parquet(f"{model_dir}/segments")
        .select("segment", "clients")
        .collect()
    )
    assert dict(segment_sizes) == actual_pd.segment.value_counts().to_dict()
    assert set(actual_pd.segment) == {0, 1, 2, 3}


@pytest.mark.parametrize("volumes", [[2, 2], [1, 1, 5], [1, 1, 1, 1, 2, 3, 90]])
def test_few_distinct_client_profiles_each_get_a_segment(spark, model_dir, volumes):
    rows = [
        shipment(f"EM{n}", client=f"Client {client}", vessel=None)
        for client, volume in enumerate(volumes)
        for n in range(volume)
    ]
    pairs = row_multiset(
        segment_clients(make_df(spark, POLL, rows), model_dir), "shipments", "segment"
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == len(set(volumes))


def test_anomalies_are_detected_per_carrier(spark, tmp_path):
    def make_amendments(code, carrier, count):
        return [
            entry(code, cycle_id, "voyage", carrier=carrier)
            for cycle_id in range(count)
        ]

    log_rows = make_amendments("odd one", None, 12) * 2 + make_amendments(
        "ordinary one", "Restless", 12
    )
    for n in range(300):
        log_rows += make_amendments(f"calm {n}", None, 1) + make_amendments(
            f"busy {n}", "Restless", 10 + n % 5
        )
    append_file(tmp_path, "change_log", log_rows)
    poll_rows = [shipment("only polled", 100 + n, voyage=str(n)) for n in range(15)]
    append_file(
        tmp_path, "shipment_snapshots", poll_rows + [shipment("untouched", 100)]
    )

    scored_df = predictions.unusual_shipments(spark, str(tmp_path))
    flagged = row_multiset(
        scored_df.where("is_unusual"), "process_code", "amendments", "unusual_in"
    )
    assert flagged == row_multiset(
        [("odd one", 12, "amendments"), ("only polled", 14, "amendments")]
    )
    assert scored_df.where("score IS NOT NULL").count() == 604
