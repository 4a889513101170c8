"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["customers", "accounts", "cust_acct", "transactions", "transactions_json",
          "customer_snapshots", "account_snapshots", "link_snapshots"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):  # Decimal
        return str(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows, columns, digits=4):
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i], digits)
                         for i, c in enumerate(columns)) for r in rows)


def assert_matches_sql(df, sql: str, data_dir: str, ignore=(), digits: int = 4):
    """Spark result equals the SQL result as a multiset, on the SQL's columns minus ``ignore``."""
    cols, sql_rows = duckdb_rows(sql, data_dir)
    keep = [c for c in cols if c not in ignore]
    idx = [cols.index(c) for c in keep]
    expected = Counter(tuple(_norm(r[i], digits) for i in idx) for r in sql_rows)
    got_rows = df.select(*keep).collect()
    got = Counter(tuple(_norm(v, digits) for v in r) for r in got_rows)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
