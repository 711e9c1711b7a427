"""Reference SQL implementations of the queries, used to test the Spark jobs.

The SQL runs on DuckDB against views named after the tables and favours clarity over speed.
A leading ``-- uses: a, b`` line includes ``sql/shared/a.sql`` and ``b.sql`` as CTEs.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _collect_shared_definitions(
    sql: str, definitions: dict[str, str]
) -> dict[str, str]:
    uses_match = re.match(r"-- uses: (.+)", sql)
    for name in uses_match.group(1).split(", ") if uses_match else ():
        if name not in definitions:
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            _collect_shared_definitions(body, definitions)[name] = body
    return definitions


def list_defined_queries() -> list[str]:
    """Return the sorted names of queries that have a SQL definition."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_query_sql(name: str) -> str:
    """Return a self-contained SQL statement for the query, including its shared CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
    ctes = [
        f"{cte_name} AS (\n{body})"
        for cte_name, body in _collect_shared_definitions(sql, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
