"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "failcast" / "plans" / "sql"
TABLES = ("telemetry", "judge_telemetry", "required_ids", "split_ranges")


def reference(data_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql((SQL_DIR / f"{name}.sql").read_text()).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(
                lambda v: None
                if v is None or (isinstance(v, float) and np.isnan(v))
                else (str(list(v)) if isinstance(v, (list, np.ndarray)) else str(v))
            )
    return df


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7) -> None:
    """Same columns, same multiset of rows; floats equal to ``rtol`` (engines round differently)."""
    a, e = _norm(actual), _norm(expected)
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e)
    key = [c for c in a.columns if a[c].dtype.kind not in "fc" or c == "window_pct"]
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    e = e.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind in "fc" or y.dtype.kind in "fc":
            x = pd.to_numeric(x, errors="coerce").astype(float)
            y = pd.to_numeric(y, errors="coerce").astype(float)
            good = (x.isna() & y.isna()) | np.isclose(x, y, rtol=rtol, atol=1e-9)
        else:
            good = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        assert good.all(), f"column {c}: {(~good).sum()} rows differ"
