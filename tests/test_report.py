"""Tests for the report, its editions and digests, and their exports."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from keelwatch.jobs import state
from keelwatch.plans.report import with_outline, report_column_widths
from keelwatch.schemas import CHANGE_LOG
from keelwatch.sources.exports import publish, read_export
from tests.helpers import row_multiset, entry, make_df

FRIDAY = datetime(2026, 3, 6, 11, 30)
MONDAY = datetime(2026, 3, 9, 11, 30)


@pytest.fixture
def exports(tmp_path):
    return str(tmp_path / "exports")


def read_csv_rows(directory) -> list[dict]:
    rows = []
    for part_file in sorted(Path(directory).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_is_lossless(spark, exports):
    # Synthetic values covering CSV quoting and escaping edge cases.
    values = [None, "", " a ", "a\r\nb", "\r", "\n", "\\", '\\"', '""']
    values += ["#", "\0", "null", "007", "é😀,"]
    df = make_df(spark, "a string, b string", [(a, b) for a in values for b in values])
    assert row_multiset(
        read_export(spark, publish(df, exports, "texts"), df.schema)
    ) == row_multiset(df)


@pytest.mark.parametrize("rows", [0, 2])
def test_mark_sent_updates_all_marker_rows_without_inserting(spark, store, rows):
    with store.transaction() as txn:
        txn.replace(
            state.SENT_MARKER,
            make_df(spark, state.SENT_MARKER.schema, [(None,)] * rows),
        )
    state.mark_sent(store, MONDAY)
    assert row_multiset(state.read_marker(store)) == row_multiset([MONDAY] * rows)


def test_duplicate_rows_are_numbered_without_gaps(spark):
    log_rows = (
        [entry("EM1", 1)] * 10 + [entry("EM1", 1, "voyage")] * 4 + [entry("EM1", 0)]
    )
    numbered_df = with_outline(make_df(spark, CHANGE_LOG, log_rows), rows_per_slice=3)
    assert row_multiset(numbered_df, "row_in_group", "change_count") == row_multiset(
        (n, 15) for n in range(1, 16)
    )
    assert row_multiset(numbered_df, *CHANGE_LOG.names) == row_multiset(
        make_df(spark, CHANGE_LOG, log_rows)
    )
