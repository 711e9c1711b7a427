"""Individual steps of the change report, for dashboards that don't need an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.labels import severity
from keelwatch.plans import report
from keelwatch.queries.settings import REPORTED_AT
from keelwatch.sources.tables import read_table


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged changes per shipment."""
    return report.change_counts(_read_change_log(spark, data_dir))


def shipment_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change count and severity of each shipment."""
    return change_counts(spark, data_dir).selectExpr(
        "*", f"{severity('change_count')} AS severity"
    )


def log_with_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the shipment's change count to each change log row."""
    return report.with_change_count(_read_change_log(spark, data_dir))


def log_with_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's row number within its shipment and whether the row is collapsed."""
    outlined = report.with_outline(_read_change_log(spark, data_dir))
    return outlined.select("process_code", "field", "row_in_group", "is_detail")


def pivoted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each change's values into the old and new columns for its field."""
    pivoted = report.pivot_changes(_read_change_log(spark, data_dir))
    return pivoted.select("process_code", "field", *report.VALUE_COLUMNS)


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsorted report rows with only the visible columns."""
    return report.report_rows(_read_change_log(spark, data_dir))


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report in display order."""
    return report.change_report(_read_change_log(spark, data_dir))


def titled_report(
    spark: SparkSession, data_dir: str, generated_at: datetime = REPORTED_AT
) -> DataFrame:
    """Return the visible report columns with the report title and generation time."""
    return report.with_title(report_rows(spark, data_dir), generated_at)
