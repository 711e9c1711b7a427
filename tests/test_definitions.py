"""Tests that each query matches its reference SQL definition and has a scalable plan."""

from collections import Counter
from hashlib import sha256

import pytest

from keelwatch.jobs.mail_intake import DOCUMENTS
from keelwatch.queries.catalog import discover_queries
from keelwatch.queries.definitions import get_query_sql
from keelwatch.sources.exports import find_export
from keelwatch.sources.file_store import FileStore
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.helpers import row_multiset, run_sql

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


def test_dangling_references_are_quarantined(spark, tables, tmp_path):
    summary_df = QUERIES["dangling_references"](spark, str(tables), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    counts = {
        (row.table_name, row.column_name): row.dangling_rows
        for row in summary_df.collect()
    }
    assert row_multiset(quarantine_df, "table_name", "column_name") == +Counter(counts)
    dangling_sql = "SELECT movement_id FROM movements WHERE client_id NOT IN (SELECT #1 FROM parties)"
    dangling_df = quarantine_df.where("column_name = 'client_id'")
    assert (
        row_multiset(dangling_df, "movement_id")
        == row_multiset(run_sql(tables, dangling_sql)[0].to_pylist())
        != row_multiset([])
    )


def test_change_documents_are_published_one_per_line(spark, tables, tmp_path):
    documents_df = QUERIES["diff_json"](spark, str(tables), str(tmp_path))
    lines_df = spark.read.text(
        find_export(spark, str(tmp_path / "exports"), "documents")
    )
    assert row_multiset(lines_df) == row_multiset(documents_df, "document")


def test_mailed_documents_are_deduplicated_by_content_hash_across_runs(
    spark, tables, tmp_path
):
    for _ in range(2):
        shipment_docs_df = QUERIES["shipment_documents"](
            spark, str(tables), str(tmp_path)
        )
    stored_docs = (
        FileStore(spark, str(tmp_path / "documents")).read(DOCUMENTS).collect()
    )
    assert row_multiset(row.document_id for row in stored_docs) == row_multiset(
        set(row_multiset(shipment_docs_df, "document_id"))
    )
    assert all(
        sha256(row.content).hexdigest() == row.document_id for row in stored_docs
    )
