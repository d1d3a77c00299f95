"""Helpers to compare a query's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

TABLES = ("brewery_pages", "snapshot_lines", "silver_breweries", "customer", "nation", "region")


def duckdb_rows(base: str, sql: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run `sql` in an in-process DuckDB with each table of `base` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def multiset(rows: Iterable[Iterable], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows: Iterable[Iterable], ref_rows: Iterable[Iterable], digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the first and only in the second collection."""
    a, b = multiset(spark_rows, digits), multiset(ref_rows, digits)
    return a - b, b - a
