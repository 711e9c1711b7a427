"""Approximate aggregations and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans import estimates
from keelwatch.sources.scratch import new_scratch_path, write_table
from keelwatch.sources.tables import read_table


def approx_changed_shipments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct changed shipments per carrier-week and overall from stored sketches."""
    summaries = estimates.weekly_summaries(read_table(spark, data_dir, "change_log"))
    path = f"{work_dir or new_scratch_path(spark, 'sketches')}/weekly_summaries"
    return estimates.estimate_changed_shipments(write_table(summaries, path))


def approx_cycle_overlap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate pairwise poll similarity from one stored sketch per poll."""
    summaries = estimates.poll_summaries(
        read_table(spark, data_dir, "shipment_snapshots")
    )
    path = f"{work_dir or new_scratch_path(spark, 'sketches')}/poll_summaries"
    return estimates.estimate_poll_similarity(write_table(summaries, path))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departure delay quantiles for each port of loading."""
    return estimates.estimate_delay_quantiles(read_table(spark, data_dir, "movements"))


def frequent_dropped_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vessels that shipments are most often moved off, using bounded memory."""
    return estimates.frequent_dropped_vessels(read_table(spark, data_dir, "change_log"))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of changes, stratified by carrier, for manual review."""
    return estimates.audit_sample(read_table(spark, data_dir, "change_log"), seed=seed)
