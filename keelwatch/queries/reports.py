"""Queries that export the change report, its scheduled editions and staff digests."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs.report import (
    read_layout,
    send_digests,
    send_editions,
    send_report,
    sent_editions,
)
from keelwatch.jobs.state import LOG
from keelwatch.plans import report
from keelwatch.plans.gates import GatePolicy
from keelwatch.queries.monitor import import_archive_and_run_cycle, open_state_store
from keelwatch.queries.settings import REPORTED_AT
from keelwatch.sources.scratch import new_scratch_path
from keelwatch.sources.tables import read_table


def change_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export and return the report: old and new values, change counts, severity and outline."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    change_log = read_table(spark, data_dir, "change_log")
    export = send_report(
        change_log,
        open_state_store(spark, work_dir),
        f"{work_dir}/exports",
        REPORTED_AT,
    )
    return export.rows.drop("report_title")


def monitor_then_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a monitor cycle, then export the report. The two jobs share only the stored state."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    import_archive_and_run_cycle(
        open_state_store(spark, work_dir), data_dir, GatePolicy.AS_WRITTEN
    )
    store = open_state_store(spark, work_dir)
    export = send_report(store.read(LOG), store, f"{work_dir}/exports", REPORTED_AT)
    return export.rows.drop("row_in_group", "is_detail")


def formatted_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the report and return its layout: column widths, and rows and colour per shipment."""
    work_dir = work_dir or new_scratch_path(spark, "report")
    change_log = read_table(spark, data_dir, "change_log")
    store = open_state_store(spark, work_dir)
    export = send_report(
        change_log, store, f"{work_dir}/exports", REPORTED_AT, formatted=True
    )
    return read_layout(spark, export.path)


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required width of each report column."""
    return report.report_column_widths(read_table(spark, data_dir, "change_log"))


def report_editions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the scheduled report editions and return the incremental changes in each."""
    work_dir = work_dir or new_scratch_path(spark, "editions")
    change_log = read_table(spark, data_dir, "change_log")
    store = open_state_store(spark, work_dir)
    send_editions(change_log, store, f"{work_dir}/exports")
    return sent_editions(store).drop("folder")


def staff_digest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export each contact's changed shipments as one digest per email address."""
    export_dir = f"{work_dir or new_scratch_path(spark, 'digests')}/exports"
    return send_digests(
        read_table(spark, data_dir, "change_log"), export_dir, REPORTED_AT
    ).rows
