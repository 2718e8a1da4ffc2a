"""Helpers for tests: DuckDB over the same tables, and result comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "transaction_changes", "product_costs", "key_values", "text_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_frames(**frames: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, frame in frames.items():
        con.register(name, frame)
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (3, str(bool(v)))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, "nan") if math.isnan(v) else (2, float(v))
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
        return (3, str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v))
    if isinstance(v, dt.date):
        return (3, str(pd.Timestamp(v)))
    return (3, str(v))


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    clean = frame.astype(object).where(frame.notna(), None)
    return [tuple(_norm(x) for x in r) for r in clean.itertuples(index=False)]


def assert_same(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    for i, (x, y) in enumerate(zip(a, b)):
        for cx, cy in zip(x, y):
            if cx[0] == 2 and cy[0] == 2:
                assert math.isclose(cx[1], cy[1], rel_tol=rel, abs_tol=1e-9), f"row {i}: {x} vs {y}"
            else:
                assert cx == cy, f"row {i}: {x} vs {y}"


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
