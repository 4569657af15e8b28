"""Row-multiset comparison of a Spark DataFrame with DuckDB SQL run over
the same Parquet tables (each registered as a view under its name)."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            path = os.path.join(tables_dir, f).replace("'", "''")
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return "0" if v == 0 else format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return v


def spark_rows(df, columns: list[str] | None = None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns: list[str] | None = None, digits: int = 6) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns] if columns else list(range(len(names)))
    return Counter(tuple(norm(row[i], digits) for i in idx) for row in res.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    if not only_s and not only_d:
        return ""
    return (f"spark-only {sum(only_s.values())}: {list(only_s.items())[:limit]}\n"
            f"duckdb-only {sum(only_d.values())}: {list(only_d.items())[:limit]}")
