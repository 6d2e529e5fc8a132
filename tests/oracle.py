"""Comparison of query results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

LIBRARY = Path(__file__).resolve().parent.parent / "clickstack"
TABLES = [
    "user_behaviors", "behavior_docs", "order_headers", "order_lines", "person", "text_lines",
    "access_hits", "messages", "behavior_statistics",
]


def reference_sql(name: str) -> str:
    matches = sorted(LIBRARY.rglob(f"{name}.sql"))
    if not matches:
        raise FileNotFoundError(name)
    return matches[0].read_text()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return ("num", round(value, 6))
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return ("num", Decimal(value))
    return ("v", value)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def as_multiset(rows) -> list[tuple]:
    return sorted(normalized(rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
