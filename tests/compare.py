"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shop_actions", "log_lines", "topic_records", "visitor_bits")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (1, int(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, decimal.Decimal):
        return (1, int(v))
    if isinstance(v, (dict, tuple, list)):
        return (1, tuple(_norm(x) for x in (v.values() if isinstance(v, dict) else v)))
    return (1, v)


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols = df.columns
    a = spark_rows(df)
    b = duckdb_rows(con, sql, cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb)[:3]
    only_b = sorted(sb - sa)[:3]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"
