"""Order-free comparison of query results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from functools import cmp_to_key
from importlib import resources

import duckdb

TABLES = ["message_log", "offset_ledger", "consumer_positions", "kv_target", "typed_target",
          "stock_prices", "loan_messages"]


def reference_sql(name: str) -> str:
    return (resources.files("tidewater.plans") / "sql" / f"{name}.sql").read_text()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, round(v, 4)))
        else:
            out.append((3, v))
    return out


def _cmp(a, b):
    ka, kb = _sort_key(a), _sort_key(b)
    for x, y in zip(ka, kb):
        if x[0] != y[0]:
            return -1 if x[0] < y[0] else 1
        if x[1] != y[1]:
            try:
                return -1 if x[1] < y[1] else 1
            except TypeError:
                return -1 if repr(x[1]) < repr(y[1]) else 1
    return 0


def _close(x, y, rtol, atol):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(atol, rtol * max(abs(x), abs(y)))
    return x == y


def assert_rows_match(actual: list[tuple], expected: list[tuple], rtol: float = 1e-6, atol: float = 1e-9,
                      label: str = "") -> None:
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=cmp_to_key(_cmp))
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=cmp_to_key(_cmp))
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width differs"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rtol, atol), f"{label}: row {i} column {j}: {ra} != {re_}"


def assert_matches_sql(df, tables_dir: str, name: str, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    cols, expected = duck_rows(tables_dir, reference_sql(name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_rows_match([tuple(r) for r in df.collect()], expected, rtol, atol, label=name)
