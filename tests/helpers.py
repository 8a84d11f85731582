"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and hasattr(v, "__len__"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns)
    a, b = rows_of(got), rows_of(duck_pdf)
    assert len(a) == len(b)
    assert a == b
