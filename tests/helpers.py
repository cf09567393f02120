"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb

import importlib

JOB_MODULES = ["warehouse", "reports", "marts", "quality", "history", "hierarchy", "partitions",
               "statements", "accounts", "analytics", "federation", "streams"]


def job(name: str):
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(f"starmart.jobs.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.10g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    return value


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, Decimal) and isinstance(b, (Decimal, int)):
        return a == b
    return a == b


def assert_same_rows(spark_rows, duck_rows) -> None:
    left, right = norm_rows(spark_rows), norm_rows(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), \
            f"row {i} differs:\n spark     {a}\n reference {b}"
