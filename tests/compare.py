"""Comparing a Spark result with a DuckDB statement of the same report."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from closebook.sources.contracts import CONTRACTS
from closebook.sources.loader import table_path


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for name in CONTRACTS:
        path = table_path(folder, name)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, int) and not isinstance(value, bool):
        return ("d", Decimal(value).normalize() if value != 0 else Decimal(0))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("o", value)


def _split(row):
    """Exact part of a row (everything but doubles) and its doubles."""
    exact = tuple(v for v in row if v is None or v[0] != "f")
    floats = tuple(v for v in row if v is not None and v[0] == "f")
    return exact, floats


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    x, y = float(a[1]), float(b[1])
    if math.isnan(x) and math.isnan(y):
        return True
    return x == y


def assert_same_rows(spark_df, sql_columns, sql_rows, ordered=False):
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    assert spark_df.columns == sql_columns, (spark_df.columns, sql_columns)
    left = [tuple(None if v is None else _norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(None if v is None else _norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    if ordered:
        for i, (a, b) in enumerate(zip(left, right)):
            ea, fa = _split(a)
            eb, fb = _split(b)
            assert ea == eb and all(_close(x, y) for x, y in zip(fa, fb)), f"row {i}: {a} != {b}"
        return
    groups: dict = {}
    for row in left:
        exact, floats = _split(row)
        groups.setdefault(exact, [[], []])[0].append(floats)
    for row in right:
        exact, floats = _split(row)
        assert exact in groups, f"expected row not produced: {row}"
        groups[exact][1].append(floats)
    for exact, (mine, theirs) in groups.items():
        assert len(mine) == len(theirs), f"row count differs for {exact}: {len(mine)} != {len(theirs)}"
        key = lambda fs: tuple(float(v[1]) if v is not None else -1e300 for v in fs)
        for fa, fb in zip(sorted(mine, key=key), sorted(theirs, key=key)):
            assert all(_close(x, y) for x, y in zip(fa, fb)), f"{exact}: {fa} != {fb}"
