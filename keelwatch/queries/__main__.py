"""Run a built-in query: ``python -m keelwatch.queries NAME --data DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keelwatch.cli import run_command
from keelwatch.queries.catalog import discover_queries


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    df = query(
        spark,
        arguments.data,
        **({"work_dir": arguments.work_dir} if accepts_work_dir else {}),
    )
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Write a query's result as Parquet, or show its first rows."""
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="keelwatch.queries",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {queries[name].__doc__}" for name in sorted(queries)
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--work-dir", help="folder for the query's state, exports or model"
    )
    parser.add_argument("--output", help="new folder for the result")
    parser.set_defaults(run=_run_query)
    run_command(parser, argv)


if __name__ == "__main__":
    main()
