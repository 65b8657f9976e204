"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("invoice_lines", "store_orders", "products", "stores", "scored_days", "workbook_files", "restated_lines")


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def _key(row, places: int):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            v = round(v, places)
        out.append((v is None, "" if v is None else str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_rows_match(got_rows, want_rows, rel: float = 1e-9, ordered: bool = False, places: int = 4):
    """Assert two row lists are equal as multisets (or sequences), with
    doubles equal within a relative tolerance ``rel``."""
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    if not ordered:
        got.sort(key=lambda r: _key(r, places))
        want.sort(key=lambda r: _key(r, places))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b, rel) for a, b in zip(g, w)), (
            f"row differs:\n spark  {g}\n duckdb {w}"
        )


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False):
    """Assert that ``df`` has the SQL result's columns and rows.

    Doubles compare within a relative tolerance, so values that differ only
    in the last bits of a floating-point sum are equal.
    """
    cols, expected = run_sql(tables_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    assert_rows_match(df.collect(), expected, rel=rel, ordered=ordered)
