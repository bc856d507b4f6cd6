"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ride_requests", "enrollments", "segment_labels", "cluster_profiles", "ride_feed")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        cells = []
        for v in rec:
            if v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                cells.append(None)
            else:
                cells.append(_cell(v))
        out.append(tuple(cells))
    return sorted(out, key=_key)


def assert_same(spark_df, duck_pdf: pd.DataFrame, float_tol: float = 1e-6):
    """Equal as multisets of rows, floats within ``float_tol``."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(duck_pdf.columns), (columns, list(duck_pdf.columns))
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    duck_pdf = duck_pdf.copy()
    for c in date_cols:
        duck_pdf[c] = [None if v is None or v is pd.NaT else pd.Timestamp(v).date() for v in duck_pdf[c]]
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck_pdf, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want, strict=True):
        for c, a, b in zip(columns, g, w, strict=True):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
