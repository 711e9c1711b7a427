"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.operators.frames import small_frame
from keelwatch.schemas import TABLE_SCHEMAS
from keelwatch.sources.files import Folder

START = datetime(2026, 3, 2, 6)
ETD = datetime(2026, 4, 1, 8)


def at(cycle_id: int) -> datetime:
    """Return the timestamp of a cycle, with cycles ten minutes apart."""
    return START + timedelta(minutes=10 * cycle_id)


def shipment(code: str, cycle_id: int = 1, **values) -> dict:
    """Build a shipment row for a poll or the view."""
    row = {"cycle_id": cycle_id, "polled_at": at(cycle_id), "process_code": code}
    return row | {"etd": ETD, "vessel": "ALFA", "voyage": "001"} | values


def entry(
    code: str, cycle_id: int = 0, field="vessel", old="ALFA", new="BRAVO", **values
) -> dict:
    """Build a change log row."""
    row = {"cycle_id": cycle_id, "logged_at": at(cycle_id), "process_code": code}
    return row | {"field": field, "old_value": old, "new_value": new} | values


def make_df(
    spark, schema: StructType | str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return small_frame(spark, records, schema)


def row_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return rows as an unordered multiset of tuples, or of scalars if there is one column."""
    if not isinstance(rows, DataFrame):
        return Counter(rows)
    collected = (rows.select(*columns) if columns else rows).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in collected)


def append_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a Parquet file to a table, so a running stream never sees a partial write."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, folder / "arriving")
    (folder / "arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def run_sql(folder: Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, actual_floats = _exact_and_inexact(actual_table)
    expected_rows, expected_floats = _exact_and_inexact(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:3], missing[:3]) == ([], [])
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-9)


def _exact_and_inexact(table: pa.Table) -> tuple[Counter, list[float]]:
    """Return the rows with floats masked by a placeholder, and those floats in sorted row order."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(rows, key=lambda row: repr(mask_floats(row)))
    floats = [value for row in sorted_rows for value in row if isinstance(value, float)]
    return Counter(map(mask_floats, sorted_rows)), floats


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as a string. After a ``collect``, this is the final adaptive plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffles_of(rows: DataFrame) -> list[tuple[set[str], int]]:
    """Execute a non-adaptive plan, and return the columns and row count of each shuffle."""
    rows.collect()
    shuffles = []
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), records_written))
    return shuffles


def max_rows_shuffled(shuffles: Iterable[tuple[set[str], int]], column: str) -> int:
    """Return the largest row count among the shuffles that include ``column``."""
    return max(
        (row_count for columns, row_count in shuffles if column in columns), default=0
    )


@contextmanager
def written_plans(describe=plan_of) -> Iterator[list]:
    """Capture the physical plan, or a custom description, of each DataFrame written in this context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer: DataFrameWriter, rows: DataFrame) -> None:
        plans.append(describe(rows))
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


@contextmanager
def failing_commit(after: int = 0, committed: bool = False) -> Iterator[None]:
    """Let ``after`` commits succeed, then fail just before the next (just after, if ``committed``)."""
    original_create_text = Folder.create_text
    remaining_successes = iter(range(after))

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = (
            name.startswith("_commits/") and next(remaining_successes, None) is None
        )
        if committed or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError("The run was stopped")

    with patch.object(Folder, "create_text", create_or_fail):
        yield
