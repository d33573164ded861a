"""Comparison helpers: run SQL over the Parquet tables in DuckDB and compare
result multisets with a tolerance on floating-point columns."""

from __future__ import annotations

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "tspanel" / "plans" / "sql"


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, *, rel: float = 1e-6, key: list[str] | None = None) -> None:
    cols = list(want.columns)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if key:
        g = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        w = want.sort_values(key, kind="mergesort").reset_index(drop=True)
        grows = [tuple(_norm(v, 15) if not _isna(v) else None for v in r) for r in g[cols].itertuples(index=False, name=None)]
        wrows = [tuple(_norm(v, 15) if not _isna(v) else None for v in r) for r in w[cols].itertuples(index=False, name=None)]
    else:
        grows, wrows = _rows(got, cols, 9), _rows(want, cols, 9)
    for i, (a, b) in enumerate(zip(grows, wrows)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i} differs:\n got  {a}\n want {b}"


def _isna(v) -> bool:
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes, float, int)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
