"""Run a parameterised database query for each row of a DataFrame.

Spark's JDBC source does not support bind parameters, and interpolating values into the statement
would allow SQL injection. Instead, each task connects through the database's Python driver
(DB-API 2.0) and binds its partition's values. No values or results pass through the Spark driver.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.functions.sql import quote_identifiers

ROWS_PER_FETCH = 10_000

_QUERY_PATTERN = re.compile(
    r"(?:[\s(]|--[^\n]*+|/\*.*?\*/)*+(?:select|with|values)\b", re.I | re.S
)


def look_up_values(
    connect: Callable[[], Any],
    statement: str,
    values: DataFrame,
    answer: StructType | str,
    max_connections: int = 8,
) -> DataFrame:
    """Run ``statement`` for each distinct row of ``values`` and left-join the results to that row.

    ``connect`` is a connection factory called on the executors, such as
    ``functools.partial(psycopg.connect, dsn)``. At most ``max_connections`` are open at a time.
    The statement needs one positional placeholder per column of ``values``, in the database
    driver's parameter style. ``answer`` is the schema of the query result. All result columns are
    null for input rows with no match.

    Only queries are accepted and their transactions are rolled back, so the database is unchanged
    and tasks are safe to retry. Connection failures, query failures and lossy casts to the result
    schema raise an exception.
    """
    if not _QUERY_PATTERN.match(statement):
        raise ValueError(
            "A lookup takes a query, not a statement that changes the database"
        )
    answer = StructType.fromDDL(answer) if isinstance(answer, str) else answer
    if duplicate_names := sorted(set(values.columns) & set(answer.names)):
        raise ValueError(
            f"The answer repeats the names of the values: {duplicate_names}"
        )
    schema = StructType([*values.schema, *answer]).toNullable()
    arrow_types = to_arrow_schema(answer).types
    num_columns = len(answer)
    fetch_size = ROWS_PER_FETCH

    # These functions are nested so that they are pickled by value and shipped to the executors.
    def fetch_results(cursor, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the result rows for a batch, each prefixed with the index of its input row."""
        for row_index, params in enumerate(
            zip(*(column.to_pylist() for column in batch.columns))
        ):
            cursor.execute(statement, params)
            if len(cursor.description or ()) != num_columns:
                raise ValueError(
                    f"The statement does not return the {num_columns} declared columns"
                )
            rows = cursor.fetchmany(fetch_size) or [(None,) * num_columns]
            while rows:
                yield from ((row_index, *row) for row in rows)
                rows = cursor.fetchmany(fetch_size)

    def query_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            if isinstance(getattr(connection, "autocommit", None), int):
                connection.autocommit = False
            for batch in batches:
                results = fetch_results(connection.cursor(), batch)
                while rows := list(islice(results, fetch_size)):
                    row_indices, *columns = map(pa.array, zip(*rows))
                    cast_columns = (
                        column.cast(dtype)
                        for column, dtype in zip(columns, arrow_types)
                    )
                    yield pa.record_batch(
                        [*batch.take(row_indices).columns, *cast_columns], schema.names
                    )
                connection.rollback()

    partitioned = values.distinct().repartition(
        max_connections, *quote_identifiers(values.columns)
    )
    return partitioned.sortWithinPartitions(
        *quote_identifiers(values.columns)
    ).mapInArrow(query_partition, schema)
