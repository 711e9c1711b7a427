"""Mailbox queries: pagination, filtering, attachments and read status."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs.mail_intake import (
    FILING,
    MESSAGES,
    PdfArchive,
    store_and_index_documents,
    append_messages,
    mark_read,
    read_messages,
    ingest_pdfs,
)
from keelwatch.plans import mail
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import new_scratch_path
from keelwatch.sources.tables import read_table, read_tables

_DOCUMENT_COLUMNS = (*mail.MESSAGE_KEY, "position", "name", "content", "size")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_messages")


def _init_message_store(spark: SparkSession, data_dir: str, work_dir: str) -> FileStore:
    store = FileStore(spark, f"{work_dir}/inbox")
    if not store.has(MESSAGES):
        append_messages(store, _read_messages(spark, data_dir))
    return store


def messages_top_n(
    spark: SparkSession, data_dir: str, n: int = mail.PAGE_SIZE
) -> DataFrame:
    """Return the latest ``n`` messages per mailbox, newest first."""
    return mail.first_page(_read_messages(spark, data_dir), n)


def messages_filter(
    spark: SparkSession, data_dir: str, term: str = mail.SUBJECT_TERM
) -> DataFrame:
    """Return unread messages that have attachments and a subject containing ``term``."""
    return mail.headers(mail.matching(_read_messages(spark, data_dir), term))


def messages_pdf_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, binary content and size of each PDF attachment."""
    return mail.pdf_attachments(_read_messages(spark, data_dir)).select(
        *_DOCUMENT_COLUMNS
    )


def messages_mark_read(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mark messages that list a PDF attachment as read and return all stored messages."""
    store = _init_message_store(
        spark, data_dir, work_dir or new_scratch_path(spark, "mail")
    )
    mark_read(store, mail.pdf_names(store.read(MESSAGES)))
    flag_columns = "is_read", "has_attachments"
    return read_messages(store).select(
        *mail.MESSAGE_KEY, "received_at", "subject", *flag_columns
    )


def mail_pdf_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest and return the PDFs from matching messages on the first page of each inbox."""
    work_dir = work_dir or new_scratch_path(spark, "mail")
    archive = PdfArchive(spark, f"{work_dir}/archive")
    ingest_pdfs(_init_message_store(spark, data_dir, work_dir), archive)
    return archive.documents.read().select(*_DOCUMENT_COLUMNS)


def mail_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments referenced in subjects, with the last known schedule before each message."""
    tables = read_tables(spark, data_dir, "mail_messages", "shipment_snapshots")
    return mail.shipment_state_at_mail(*tables)


def shipment_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store deduplicated PDFs and index them by the shipments their messages reference."""
    store = FileStore(spark, f"{work_dir or new_scratch_path(spark, 'mail')}/documents")
    store_and_index_documents(
        store, *read_tables(spark, data_dir, "mail_messages", "movements")
    )
    return store.read(FILING)
