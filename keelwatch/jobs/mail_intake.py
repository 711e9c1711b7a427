"""Ingest PDF attachments from matching inbox messages and mark those messages as read.

Attachments account for nearly all of the data volume, so they are written once and never rewritten.
Read flags are stored in a separate narrow table, all filtering uses metadata columns, and binary
content is loaded last, only for the selected attachments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from keelwatch.operators.dedup import greatest_per_key
from keelwatch.operators.joins import join_on
from keelwatch.operators.sieve import SemiJoinFilter
from keelwatch.plans.mail import (
    MESSAGE_KEY,
    PAGE_SIZE,
    SUBJECT_TERM,
    document_filing,
    first_page,
    mailed_documents,
    matching,
    pdf_listings,
)
from keelwatch.schemas import (
    BINARY,
    LONG,
    MAIL_MESSAGES,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from keelwatch.sources.dated_table import DatedTable
from keelwatch.sources.file_store import FileStore
from keelwatch.sources.scratch import workspace
from keelwatch.sources.store import Table

# Raw messages as ingested, and the keys of those since marked read; see :func:`read_messages`.
MESSAGES = Table("messages", MAIL_MESSAGES, keys=MESSAGE_KEY)
READ_MARKS = Table("read_marks", MESSAGES.key_schema)
DOCUMENTS = Table("documents", build_schema(document_id=STRING, content=BINARY))
FILING = Table(
    "filing",
    build_schema(
        process_code=STRING,
        document_id=STRING,
        name=STRING,
        size=LONG,
        message_count=LONG,
        first_received_at=TIMESTAMP_NTZ,
        shipments=LONG,
    ),
)

_LISTING_SCHEMA = build_schema(
    mailbox=STRING,
    message_id=STRING,
    position=LONG,
    received_at=TIMESTAMP_NTZ,
    name=STRING,
)
_DOCUMENT_SCHEMA = build_schema(*_LISTING_SCHEMA, content=BINARY, size=LONG)


class PdfArchive:
    """Archive of PDF attachments, with a separate table for those whose content is missing."""

    def __init__(self, spark: SparkSession, folder: str):
        table_options = {
            "keys": (*MESSAGE_KEY, "position"),
            "date_column": "received_week",
            "date": "trunc(CAST(received_at AS DATE), 'week')",
        }
        self.documents = DatedTable(
            spark, f"{folder}/documents", _DOCUMENT_SCHEMA, **table_options
        )
        self.missing = DatedTable(
            spark, f"{folder}/missing", _LISTING_SCHEMA, **table_options
        )

    def add(self, messages: DataFrame) -> None:
        """Archive the PDF attachments of ``messages``, skipping any that are already stored."""
        pdfs = pdf_listings(messages).persist()
        try:
            self.documents.insert_new(pdfs.filter("size IS NOT NULL"))
            self.missing.insert_new(pdfs.filter("size IS NULL"))
        finally:
            pdfs.unpersist()


def append_messages(store: FileStore, messages: DataFrame) -> None:
    """Append messages to the stored table."""
    with store.transaction() as txn:
        txn.append(MESSAGES, messages)


def read_messages(store: FileStore) -> DataFrame:
    """Return all stored messages, including duplicates, with their current ``is_read`` flag."""
    commit = store.latest()
    read_marks = store.read(READ_MARKS, commit).selectExpr("*", "true AS is_marked")
    joined = join_on(store.read(MESSAGES, commit), read_marks, MESSAGE_KEY, "left")
    return joined.withColumn("is_read", coalesce("is_marked", "is_read")).drop(
        "is_marked"
    )


def mark_read(store: FileStore, message_keys: DataFrame) -> None:
    """Set ``is_read`` on every copy of the given messages, including copies ingested later.

    Duplicate and unknown ids are ignored. Only the ids of unread messages are written.
    """
    with store.transaction() as txn:
        unread_keys = (
            txn.read(MESSAGES).filter("is_read IS NOT TRUE").select(*MESSAGE_KEY)
        )
        keys_to_mark = unread_keys.intersect(message_keys.select(*MESSAGE_KEY))
        txn.append(READ_MARKS, keys_to_mark.subtract(txn.read(READ_MARKS)))


def ingest_pdfs(
    store: FileStore,
    archive: PdfArchive,
    term: str = SUBJECT_TERM,
    page_size: int = PAGE_SIZE,
) -> None:
    """Archive the PDFs of the matching messages on each inbox's first page, then mark them read.

    Messages are paginated and filtered without loading attachments. If a run fails between the two
    steps, the retry selects the same messages and the archive skips PDFs that are already stored.
    """
    raw_messages = store.read(MESSAGES)
    matches = matching(raw_messages, term)
    page_keys = first_page(raw_messages, page_size).select(*MESSAGE_KEY)
    matching_keys = page_keys.intersect(matches.select(*MESSAGE_KEY))
    with workspace(store.spark, "intake") as checkpoint:
        pending_keys = checkpoint(matching_keys.subtract(store.read(READ_MARKS)))
        archive.add(SemiJoinFilter(pending_keys).join(matches))
        mark_read(store, pending_keys)


def store_and_index_documents(
    store: FileStore, messages: DataFrame, movements: DataFrame
) -> None:
    """Store the content of new PDFs and index all PDFs by shipment.

    Each attachment is hashed once, and content is then loaded from one attachment per new digest,
    so the content of already stored documents and forwarded duplicates is never shuffled.
    """
    attachment_key = [*MESSAGE_KEY, "position"]
    with store.transaction() as txn, workspace(store.spark, "filing") as checkpoint:
        pdf_metadata = checkpoint(mailed_documents(messages).drop("content"))
        unique_docs = greatest_per_key(pdf_metadata, ["document_id"], attachment_key)
        existing_ids = txn.read(DOCUMENTS).select("document_id")
        new_docs = checkpoint(
            unique_docs.join(existing_ids, "document_id", "left_anti")
        )
        if not new_docs.isEmpty():
            docs_with_content = SemiJoinFilter(new_docs, attachment_key).join(
                pdf_listings(messages), "inner"
            )
            txn.append(DOCUMENTS, docs_with_content.dropDuplicates(["document_id"]))
        txn.replace(FILING, document_filing(pdf_metadata, messages, movements))
