"""Comparison of Spark results with DuckDB statements of the same reports."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["sales_orders", "order_details", "products", "categories", "suppliers", "employees", "country_regions"]
TABLES += ["sales_customers", "order_customers", "order_returns"]


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per source table under ``root``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (date, datetime, str, bool, int)):
        return v
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v)) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def compare_rows(spark_rows, duck_rows, ordered: bool = False) -> list[str]:
    """Differences between two row lists (as tuples); empty when they match."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 5:
                break
    return problems
