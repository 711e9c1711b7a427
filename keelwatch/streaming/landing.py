"""Ingest streams into deduplicated tables, handling redelivered and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keelwatch.functions.sql import is_one_of
from keelwatch.jobs.mail_intake import PdfArchive
from keelwatch.plans.mail import SUBJECT_TERM, matching
from keelwatch.schemas import CHANGE_LOG, TRACKED_FIELDS
from keelwatch.session import run_concurrently
from keelwatch.sources.dated_table import DatedTable
from keelwatch.sources.file_store import FileTransaction
from keelwatch.sources.store import Table
from keelwatch.streaming.runner import start_stream, start_updates

QUARANTINE = Table("quarantine", CHANGE_LOG)


def accepted_changes(spark: SparkSession, folder: str) -> DatedTable:
    """Return the table of deduplicated changes to tracked fields, partitioned by ``log_date``."""
    return DatedTable(
        spark,
        f"{folder}/accepted",
        CHANGE_LOG,
        keys=CHANGE_LOG.names,
        date_column="log_date",
        date="CAST(logged_at AS DATE)",
    )


def start_log_ingest(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Insert new changes to tracked fields into the accepted table, and quarantine untracked ones."""
    accepted_table = accepted_changes(changes.sparkSession, folder)
    is_tracked = is_one_of("field", TRACKED_FIELDS)

    def process_batch(batch: DataFrame, txn: FileTransaction) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: accepted_table.insert_new(batch.filter(is_tracked)),
            lambda: txn.append(QUARANTINE, batch.filter(f"NOT {is_tracked}")),
        )

    return start_updates(changes, folder, process_batch, every)


def start_mail_intake(
    messages: DataFrame,
    folder: str,
    subject_term: str = SUBJECT_TERM,
    every: str | None = None,
) -> StreamingQuery:
    """Add the PDF attachments of matching messages to the :class:`PdfArchive` in ``folder``."""
    archive = PdfArchive(messages.sparkSession, folder)
    matched_messages = matching(messages, subject_term)
    return start_stream(
        matched_messages, folder, lambda batch, _: archive.add(batch), every
    )
