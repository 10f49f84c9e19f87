"""Comparison of Spark results with DuckDB statements over the same parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("uploads", "sheet_columns", "retail_rows", "staff_rows", "price_list", "region_targets")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def same_values(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_values(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] and a == b if type(a) is type(b) else str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, ordered=False, rel=1e-9) -> None:
    """Spark result equals the SQL result (column names, rows, values with tolerance)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert cols == list(expected.columns), f"columns {cols} != {list(expected.columns)}"
    got_rows = rows_of(got, cols)
    exp_rows = rows_of(expected, cols)
    assert len(got_rows) == len(exp_rows), f"{len(got_rows)} rows != {len(exp_rows)} expected"
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            got_rows.sort(key=lambda r: _key([r[i] for i in idx]))
            exp_rows.sort(key=lambda r: _key([r[i] for i in idx]))
        else:
            got_rows.sort(key=_key)
            exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        for name, x, y in zip(cols, g, e):
            assert same_values(x, y, rel), f"column {name}: {x!r} != {y!r} in row {g} vs {e}"
