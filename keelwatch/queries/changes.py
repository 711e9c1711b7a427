"""Change analytics by shipment, carrier, client and trade lane."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans import log_history, scorecards
from keelwatch.plans.view import watched_movements
from keelwatch.sources.scratch import materialize
from keelwatch.sources.tables import read_table, read_tables


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and current value of each changed field."""
    return log_history.net_changes(_read_change_log(spark, data_dir))


def change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fields that changed together into one row per change set."""
    return log_history.change_sets(_read_change_log(spark, data_dir))


def flip_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that revert the previous change, inflating a shipment's severity."""
    return log_history.reverted_changes(_read_change_log(spark, data_dir))


def cosmetic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false positives where only the spelling of a vessel or voyage changed."""
    return log_history.cosmetic_changes(_read_change_log(spark, data_dir))


def mass_vessel_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel substitutions and cancellations that affect multiple shipments at once."""
    return log_history.mass_vessel_swaps(_read_change_log(spark, data_dir))


def carrier_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each carrier rolls shipments to a later sailing."""
    return scorecards.carrier_roll_rates(
        read_table(spark, data_dir, "shipment_snapshots")
    )


def etd_slip_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ETD slippage by carrier."""
    return scorecards.etd_slip_by_carrier(_read_change_log(spark, data_dir))


def daily_change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's daily change count with its previous week and flag spikes."""
    return scorecards.daily_change_trend(_read_change_log(spark, data_dir))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate changes by carrier and transfer reason, with subtotals."""
    return scorecards.reason_breakdown(_read_change_log(spark, data_dir))


def client_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by the number of containers affected by schedule changes."""
    totals = materialize(
        scorecards.client_totals(_read_change_log(spark, data_dir)), "client-totals"
    )
    return scorecards.client_impact(totals)


def lane_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open shipments by trade lane and severity."""
    movements, services, ports, change_log = read_tables(
        spark, data_dir, "movements", "movement_services", "ports", "change_log"
    )
    return scorecards.lane_severity(
        watched_movements(movements, services), ports, change_log
    )
