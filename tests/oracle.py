"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

INPUT_TABLES = ("sales_export", "sales_delta", "forecast_plan", "plan_monthly", "price_list")


def duckdb_rows(source_dir: str, sql: str, tables=INPUT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.12g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    return (type(v).__name__, v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def compare(spark_df, source_dir: str, sql: str, float_tol: float = 1e-9):
    """Return a list of differences (empty when equal as multisets)."""
    names, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {names}")
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs expected {len(expected)}")
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    for a, b in zip(g, e):
        if not _rows_equal(a, b, float_tol):
            problems.append(f"row differs: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems


def _rows_equal(a, b, tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True
