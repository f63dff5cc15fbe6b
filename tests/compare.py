"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "kitchen_lines", "checks", "staff_meals", "calendar_days", "stations", "products",
    "store_profiles", "shifts", "time_punches", "labor_minutes", "category_hours", "daily_sales",
]


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _num(v) -> str:
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return "<NA>"
    if float(v).is_integer():
        return str(int(v))
    return repr(float(v))


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(digits).map(_num)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
            out[c] = s.astype("Int64").astype(str)
        else:
            out[c] = s.map(lambda v: "<NA>" if v is None or (isinstance(v, float) and np.isnan(v))
                           else str(v.date() if hasattr(v, "date") and not isinstance(v, str) and
                                    type(v).__name__ == "Timestamp" else v))
    out = out.replace({"nan": "<NA>", "None": "<NA>", "NaT": "<NA>"})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duck_query(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _normalise(got, digits), _normalise(want, digits)
    diff = pd.Series(False, index=g.index)
    for c in g.columns:
        a, b = (pd.to_numeric(x[c], errors="coerce") for x in (g, w))
        # Rounding may part two values that differ by a hair.
        near = (a - b).abs() <= 1.5 * 10.0**-digits if pd.api.types.is_float_dtype(got[c]) else pd.Series(False, index=g.index)
        diff |= (g[c] != w[c]) & ~near
    if diff.any():
        i = int(np.argmax(diff.values))
        raise AssertionError(f"first differing row {i}:\n{g.iloc[i].to_dict()}\n{w.iloc[i].to_dict()}")
