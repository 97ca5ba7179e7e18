"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = frame[columns].copy()
    for c in columns:
        s = out[c]
        if s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            s = out[c] = s.map(lambda v: None if v is None else str(list(map(str, v))))
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            out[c] = s.map(lambda v: None if v is None else float(v)).astype("float64")
        elif s.dtype == object:
            out[c] = s.map(lambda v: v if not isinstance(v, (bytes, bytearray, memoryview))
                           else bytes(v))
    out = out.astype({c: "float64" for c in columns if pd.api.types.is_numeric_dtype(out[c])})
    return out.sort_values(columns, na_position="first", kind="stable").reset_index(drop=True)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, sql: str, folder: str, min_rows: int = 1) -> int:
    got = spark_frame(spark_df)
    want = duckdb_frame(sql, folder)
    columns = list(spark_df.columns)
    assert list(want.columns) == columns, (list(want.columns), columns)
    assert len(got) >= min_rows, "result is empty"
    g, w = _normal(got, columns), _normal(want, columns)
    assert len(g) == len(w), (len(g), len(w))
    pd.testing.assert_frame_equal(g, w, check_dtype=False, check_exact=False, rtol=1e-9)
    return len(g)
