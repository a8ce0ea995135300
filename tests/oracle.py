"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("report_lines", "report_files", "report_cells", "item_aliases", "forecast_exclusions")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, tuple):
        return (2, repr(v))
    return (1, repr(type(v).__name__), v if not isinstance(v, float) else round(v, 6))


def _key(row):
    return tuple(_key_part(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the DuckDB statement give the same multiset of rows."""
    cols = spark_df.columns
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    assert list(right.columns) == cols, f"columns differ: {list(right.columns)} vs {cols}"
    lr = sorted(_rows(left, cols), key=_key)
    rr = sorted(_rows(right, cols), key=_key)
    assert len(lr) == len(rr), f"row counts differ: spark {len(lr)} vs duckdb {len(rr)}"
    bad = []
    for a, b in zip(lr, rr):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(lr)
