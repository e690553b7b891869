"""Compare a query's rows with SQL stating its expected rows, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (datetime, date)):
        return value
    return value


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def expected_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TRIP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_matches(df, tables_dir: str, sql: str) -> None:
    got = canonical(df.collect())
    want = canonical(expected_rows(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
