"""Comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from salesmart.sources.schemas import RAW_TABLES, REPORT_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables of ``source_dir``."""
    con = duckdb.connect()
    for name in RAW_TABLES | REPORT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, Decimal)) else float(v))
                 for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str],
                     tol: float = 1e-9) -> None:
    """Equal as multisets; floats within ``tol`` (absolute) or 1e-9 relative."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, tol), f"column {c}: {x!r} != {y!r}\n  row {ra}\n  exp {re_}"


def assert_matches_sql(df, source_dir: str, sql: str, tol: float = 1e-9) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols, tol)
