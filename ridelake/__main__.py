"""Run a named query from the command line and print its rows.

    python -m ridelake QUERY TABLES_DIR [--rows N]
    python -m ridelake --list

TABLES_DIR holds the delivered tables (yellow_trips.parquet, green_trips.parquet,
fhv_trips.parquet, fhvhv_trips.parquet). Queries that keep a lake put it under
the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_queries() -> dict:
    """Public functions of the query modules that take (spark, tables_dir)."""
    from ridelake.plans import history_queries, lake_queries, month_queries
    from ridelake.streaming import jobs

    found = {}
    for module in (month_queries, history_queries, lake_queries, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list the queries or run one and print its rows."""
    parser = argparse.ArgumentParser(prog="python -m ridelake", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing TABLES_DIR; see --list")
    spark = SparkSession.builder.appName(f"ridelake {args.query}").config("spark.ui.enabled", "false").getOrCreate()
    queries[args.query](spark, args.tables_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
