"""Helpers to check a Spark result against a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

RAW_TABLES = ("patients", "providers", "encounters", "diagnoses", "claims", "claim_updates")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with DuckDB over the raw tables of ``root`` (one view per table)."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_cols: list[str], spark_rows, sql_cols: list[str], sql_rows) -> str | None:
    """None when both sides hold the same multiset of rows (columns matched by
    name), else a short description of the difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        missing = set(spark_cols) ^ set(sql_cols)
        if missing:
            return f"columns differ: spark={spark_cols} sql={sql_cols}"
        order = [sql_cols.index(c) for c in spark_cols]
        sql_rows = [tuple(r[i] for i in order) for r in sql_rows]
    a, b = normalized(spark_rows), normalized(sql_rows)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (f"rows differ: spark={sum(a.values())} sql={sum(b.values())}; "
            f"only spark {sum(only_a.values())} e.g. {list(only_a)[:3]}; "
            f"only sql {sum(only_b.values())} e.g. {list(only_b)[:3]}")
