"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

TABLES = [
    "bank_customers", "bank_accounts", "fx_rates", "bank_transactions", "audit_log", "transfer_requests",
    "payroll_batches", "departments", "employees", "projects", "assignments", "access_log",
    "customer", "orders", "lineitem",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = f"{data_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("float", repr(v))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("s", str(v))


def rows_of(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def assert_same(df, data_dir: str, sql: str, json_cols=()):
    cols = df.columns
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert want and set(want[0]) >= set(cols) or not want, f"oracle columns {list(want[0]) if want else []}"
    for rows in (got, want):
        for r in rows:
            for c in json_cols:
                if r.get(c) is not None:
                    r[c] = json.dumps(json.loads(r[c]), sort_keys=True)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count spark={len(g)} duckdb={len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
    return len(g)
