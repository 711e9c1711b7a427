"""Tests for selecting messages, archiving their PDFs and marking them read, on synthetic mail."""

import pytest

from keelwatch.jobs.mail_intake import (
    DOCUMENTS,
    READ_MARKS,
    PdfArchive,
    store_and_index_documents,
    append_messages,
    mark_read,
    read_messages,
    ingest_pdfs,
)
from keelwatch.schemas import MAIL_MESSAGES, MOVEMENTS
from keelwatch.sources.file_store import FileStore
from tests.helpers import (
    at,
    row_multiset,
    failing_commit,
    make_df,
    max_rows_shuffled,
    shuffles_of,
    written_plans,
)

ATTACHMENTS = [
    {"name": "a.pdf.txt", "content": b"text"},
    {"name": "B.PDF", "content": b"%PDF"},
    {"name": "failed.pdf", "content": None},
]


def message(message_id: str, time_step: int = 0, **overrides) -> dict:
    row = {"mailbox": "desk", "message_id": message_id, "received_at": at(time_step)}
    flags = {"is_read": False, "has_attachments": True}
    return row | flags | {"subject": "None", "attachments": ATTACHMENTS} | overrides


def test_mark_read_updates_only_read_flag_on_all_duplicates(spark, store):
    rows = [message("m1"), message("m1"), message("m1", mailbox="other", is_read=None)]
    append_messages(store, make_df(spark, MAIL_MESSAGES, rows))
    keys_df = make_df(
        spark, "mailbox string, message_id string", [("desk", "m1"), ("desk", "?")] * 2
    )
    expected = [row | {"is_read": True} for row in rows[:2]] + rows[2:]
    for _ in range(2):
        mark_read(store, keys_df)
        stored_rows = read_messages(store).orderBy("mailbox").collect()
        assert stored_rows == make_df(spark, MAIL_MESSAGES, expected).collect()


def test_ingest_paginates_first_and_recovers_from_failure_before_mark_read(
    spark, store, tmp_path
):
    rows = [
        message("beyond", 1),
        message("m", 2),
        message("m", 2),
        message("n", 3, subject="x"),
    ]
    append_messages(store, make_df(spark, MAIL_MESSAGES, rows))
    archive = PdfArchive(spark, str(tmp_path / "archive"))

    with failing_commit(), pytest.raises(OSError):
        ingest_pdfs(store, archive, page_size=2)
    assert read_messages(store).filter("is_read").isEmpty()
    for _ in range(2):
        ingest_pdfs(store, archive, page_size=2)

    assert row_multiset(
        archive.documents.read(), "message_id", "position", "size"
    ) == row_multiset([("m", 2, 4)])
    assert row_multiset(archive.missing.read(), "message_id", "name") == row_multiset(
        [("m", "failed.pdf")]
    )
    assert row_multiset(
        read_messages(store).filter("is_read"), "message_id"
    ) == row_multiset(["m", "m"])


def test_mark_read_applies_to_late_duplicates_and_ignores_unknown_ids(spark, store):
    append_messages(store, make_df(spark, MAIL_MESSAGES, [message("m1")]))
    mark_read(
        store, make_df(spark, READ_MARKS.schema, [("desk", "m1"), ("desk", "m2")])
    )
    append_messages(
        store, make_df(spark, MAIL_MESSAGES, [message("m1"), message("m2")])
    )
    flags = row_multiset(read_messages(store), "message_id", "is_read")
    assert flags == row_multiset([("m1", True), ("m1", True), ("m2", False)])


def test_only_new_document_content_is_shuffled(large, tmp_path):
    def make_pdf_message(index: int, content_byte: int) -> dict:
        return message(
            f"m{index}",
            attachments=[{"name": "a.pdf", "content": bytes([content_byte])}],
        )

    def count_shuffled_content_rows(rows: list[dict]) -> int:
        with written_plans(shuffles_of) as plans:
            store_and_index_documents(
                store, make_df(large, MAIL_MESSAGES, rows), make_df(large, MOVEMENTS)
            )
        return max(max_rows_shuffled(plan, "content") for plan in plans)

    store = FileStore(large, str(tmp_path))
    messages = [make_pdf_message(n, n % 3) for n in range(60)]
    assert count_shuffled_content_rows(messages) == 3
    assert (
        count_shuffled_content_rows(
            [*messages, make_pdf_message(60, 9), make_pdf_message(61, 9)]
        )
        == 1
    )
    assert count_shuffled_content_rows(messages) == 0
    assert row_multiset(store.read(DOCUMENTS), "content") == row_multiset(
        bytes([n]) for n in (0, 1, 2, 9)
    )
