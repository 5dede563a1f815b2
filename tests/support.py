"""Test helpers: data folders, DuckDB over the input tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["fleet_events", "source_files", "landed_files", "event_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        if v == dt.datetime.combine(v.date(), dt.time()):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns: list[str] | None = None) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows (floats within tolerance)."""
    columns = columns or list(spark_df.columns)
    left = spark_df.select(*columns).toPandas()
    left_rows = sorted(_rows(left, columns), key=_key)
    right_rows = sorted(_rows(duck_df, columns), key=_key)
    assert len(left_rows) == len(right_rows), f"row counts differ: spark {len(left_rows)} duckdb {len(right_rows)}"
    for i, (a, b) in enumerate(zip(left_rows, right_rows)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {b}")
