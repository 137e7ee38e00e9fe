"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _scalar(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        return str(int(v)) if v.is_integer() else repr(round(v, 6))
    if isinstance(v, dict):
        return str(sorted(v.items()))
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes)):
        return str(list(v))
    return str(v)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert(None)
            out[c] = col.astype("datetime64[us]").astype(str).replace("NaT", "None")
        else:
            out[c] = out[c].map(_scalar)
    return out.astype(str).sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    got = spark_df.toPandas()
    cols = list(columns or got.columns)
    a, b = normalise(got[cols]), normalise(expected[cols])
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; differing rows:\n{diff.head(10).to_string()}")
