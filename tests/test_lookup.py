"""Tests for per-value database lookups with bound parameters, run against a SQLite file."""

import sqlite3
from contextlib import closing
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import PythonException

from keelwatch import admin
from keelwatch.jobs import lookup
from keelwatch.jobs.lookup import look_up_values
from tests.helpers import row_multiset, make_df

# Synthetic codes that would break the query or inject SQL if interpolated into it.
CODES = ["EM1", "em1", "EM1 ", "", "%", "E_1", "é😀\\"]
CODES += ["x' OR '1'='1", "'; DROP TABLE movements --"]
# This local time does not exist in the session time zone (DST gap).
CONFIRMED_AT = datetime(2026, 3, 8, 2, 30, 0, 120_000)
MOVEMENTS = [
    (code, 2**63 - 1 - n, CONFIRMED_AT if n % 2 else None)
    for n, code in enumerate(CODES)
]
MOVEMENTS += [("EM-DRAFT", n, None) for n in range(25)]

STATEMENT = "/* by code */ SELECT id, confirmed FROM movements WHERE code = ?"
RESULT_SCHEMA = "id long, confirmed timestamp_ntz"


@pytest.fixture
def database(tmp_path):
    with closing(sqlite3.connect(tmp_path / "database")) as connection, connection:
        connection.execute(
            "CREATE TABLE movements (code TEXT, id BIGINT, confirmed TEXT)"
        )
        rows = (
            (code, movement_id, time and str(time))
            for code, movement_id, time in MOVEMENTS
        )
        connection.executemany("INSERT INTO movements VALUES (?, ?, ?)", rows)
    return tmp_path / "database"


@pytest.fixture
def ask(spark, database):
    def run_lookup(codes, statement=STATEMENT, answer=RESULT_SCHEMA, path=database):
        values_df = make_df(spark, "code string", zip(codes))
        return row_multiset(
            look_up_values(
                partial(sqlite3.connect, path), statement, values_df, answer, 2
            )
        )

    return run_lookup


def test_returns_only_matching_rows_for_each_distinct_value(ask, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_FETCH", 4)
    unmatched_codes = [None, "EM", "EM%"]
    expected = MOVEMENTS + [(code, None, None) for code in unmatched_codes]
    assert ask([*CODES, "EM-DRAFT", *unmatched_codes] * 2) == row_multiset(expected)
    assert not ask([])


def test_supports_multiple_placeholders_and_more_values_than_fit_in_one_query(
    spark, database
):
    values_df = spark.range(50_000).selectExpr("id AS low", "'EM-DRAFT' AS code")
    statement = "SELECT count(*) FROM movements WHERE id >= ? AND code = ?"
    result_df = look_up_values(
        partial(sqlite3.connect, database), statement, values_df, "n int", 3
    )
    summary_df = result_df.selectExpr("*", "spark_partition_id() AS task")
    summary_df = summary_df.selectExpr("count(*)", "sum(n)", "count(DISTINCT task)")
    assert tuple(summary_df.first()) == (50_000, 325, 3)


def test_lookup_does_not_modify_database(ask, database):
    before = database.read_bytes()
    with pytest.raises(ValueError, match="takes a query"):
        ask(["EM1"], "DELETE FROM movements WHERE code = ?")
    ask(
        ["EM1"],
        "WITH _ AS (SELECT 1) DELETE FROM movements WHERE code = ? RETURNING id, NULL",
    )
    assert database.read_bytes() == before


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"path": "/no/such/database"}, "unable to open"),
        (
            {"statement": "SELECT id, misspelt FROM movements WHERE code = ?"},
            "no such column",
        ),
        ({"answer": "id long"}, "declared columns"),
        ({"answer": "id int, confirmed string"}, "not in range"),
    ],
    ids=["connection", "statement", "columns", "type"],
)
def test_failure_raises_instead_of_returning_no_matches(ask, fault, message):
    with pytest.raises(PythonException, match=message):
        ask(["EM1"], **fault)


def test_lookup_command_writes_matching_rows(spark, database, tmp_path, monkeypatch):
    monkeypatch.setenv("KEELWATCH_DB_DSN", str(database))
    make_df(spark, "code string", [("em1",)]).write.parquet(f"{tmp_path}/values")
    path_args = ["--values", f"{tmp_path}/values", "--output", f"{tmp_path}/rows"]
    admin.main(
        [
            "lookup",
            "--module",
            "sqlite3",
            *path_args,
            "--answer",
            RESULT_SCHEMA,
            STATEMENT,
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/rows")) == row_multiset(
        MOVEMENTS[1:2]
    )
