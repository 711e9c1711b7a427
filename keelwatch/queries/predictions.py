"""Queries that train and save each model and return its predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.models.client_segments import segment_clients
from keelwatch.models.departure_delay import backtest as backtest_delays
from keelwatch.models.reason_suggestion import backtest as backtest_reasons
from keelwatch.models.roll_risk import backtest as backtest_risk
from keelwatch.models.unusual_shipments import flag_anomalies
from keelwatch.queries.settings import DELAY_CUTOFF, REASON_CUTOFF
from keelwatch.sources.scratch import new_scratch_path
from keelwatch.sources.tables import read_table, read_tables


def roll_risk(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backtest each shipment's risk of a vessel or voyage change on the last four polls."""
    polls, change_log = read_tables(spark, data_dir, "shipment_snapshots", "change_log")
    return backtest_risk(
        polls, change_log, work_dir or new_scratch_path(spark, "roll-risk")
    )


def departure_delay_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = DELAY_CUTOFF,
) -> DataFrame:
    """Return predicted and actual delays for movements due on or after ``cutoff``."""
    tables = read_tables(spark, data_dir, "movements", "movement_services")
    return backtest_delays(
        *tables, cutoff, work_dir or new_scratch_path(spark, "departure-delay")
    )


def reason_suggestion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = REASON_CUTOFF,
) -> DataFrame:
    """Return suggested and actual transfer reasons for changes on or after ``cutoff``."""
    change_log = read_table(spark, data_dir, "change_log")
    return backtest_reasons(
        change_log, cutoff, work_dir or new_scratch_path(spark, "reasons")
    )


def client_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster clients into four segments by volume and schedule volatility."""
    polls = read_table(spark, data_dir, "shipment_snapshots")
    return segment_clients(polls, work_dir or new_scratch_path(spark, "segments"))


def unusual_shipments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each shipment for anomalies against the typical changes for its carrier and port."""
    change_log, polls = read_tables(spark, data_dir, "change_log", "shipment_snapshots")
    return flag_anomalies(
        change_log, polls, work_dir or new_scratch_path(spark, "unusual")
    )
