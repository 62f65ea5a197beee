"""Shared test helpers: comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["fire_spots", "fire_pixels", "landing_lines", "serving_requests"]


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, "", 0)
        if isinstance(v, (datetime.date, pd.Timestamp)):
            return (1, "t", pd.Timestamp(v).value)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, "n", float(v))
        return (1, type(v).__name__, v)
    return tuple(one(v) for v in row)


def _equal(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (datetime.date, pd.Timestamp)) or isinstance(b, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Order-insensitive comparison of two result frames with the same columns."""
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {cols} vs {list(expected.columns)}"
    assert len(spark_df) == len(expected), f"row counts differ: {len(spark_df)} vs {len(expected)}"
    float_cols = {i for i, c in enumerate(cols) if spark_df[c].dtype.kind == "f" or expected[c].dtype.kind == "f"}
    key_idx = [i for i in range(len(cols)) if i not in float_cols]

    def sort_key(row):
        return _key(tuple(row[i] for i in key_idx)) + _key(tuple(
            round(row[i], 6) if isinstance(row[i], float) else row[i] for i in sorted(float_cols)
        ))

    a = sorted(_rows(spark_df, cols), key=sort_key)
    b = sorted(_rows(expected, cols), key=sort_key)
    for ra, rb in zip(a, b):
        assert all(_equal(x, y, rel) for x, y in zip(ra, rb)), f"row differs:\n spark  {ra}\n expect {rb}"


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark result to pandas without Arrow timezone surprises."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
