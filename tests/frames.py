"""Run reference SQL in DuckDB and compare result frames with Spark's."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "source_types",
    "grid_points",
    "export_rows",
    "feed_pages",
    "station_lines",
    "weather_blocks",
    "forecast_requests",
)


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')"
        )
    return con.execute(sql).df()


def _norm_col(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if s.dtype == object:
        non_null = s.dropna()
        if len(non_null) and isinstance(non_null.iloc[0], dt.datetime):
            return pd.to_datetime(s, utc=True).dt.tz_localize(None).astype(
                "datetime64[us]"
            )
        if len(non_null) and isinstance(non_null.iloc[0], dt.date):
            return pd.to_datetime(s).astype("datetime64[us]")
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object)
    if pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith("Int"):
        return s.astype("Float64").astype(object).where(s.notna(), None)
    return s


def normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_col(df[c]) for c in columns})
    return out


def _is_float(s: pd.Series) -> bool:
    return pd.api.types.is_float_dtype(s)


def assert_same_rows(
    spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9
) -> None:
    """Spark result equals ``expected`` as a multiset of rows, floats within tolerance."""
    columns = list(spark_df.columns)
    got = normalise(spark_df.toPandas(), columns)
    exp = normalise(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    if not len(got):
        return
    sort_keys = []
    for c in columns:
        key = f"__k_{c}"
        for frame in (got, exp):
            col = frame[c]
            if _is_float(col):
                frame[key] = col.astype(float).round(6).fillna(-1e300)
            else:
                frame[key] = col.astype(str)
        sort_keys.append(key)
    got = got.sort_values(sort_keys, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(sort_keys, kind="mergesort").reset_index(drop=True)
    for c in columns:
        a, b = got[c], exp[c]
        if _is_float(a) or _is_float(b):
            av = a.astype(float).to_numpy()
            bv = b.astype(float).to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert not len(bad), (
                f"column {c}: {len(bad)} mismatches, first rows\n"
                f"{got.loc[bad[:5], columns]}\nexpected\n{exp.loc[bad[:5], columns]}"
            )
        else:
            sa = a.astype(str).where(a.notna(), "<NA>")
            sb = b.astype(str).where(b.notna(), "<NA>")
            bad = np.where(sa.to_numpy() != sb.to_numpy())[0]
            assert not len(bad), (
                f"column {c}: {len(bad)} mismatches, first rows\n"
                f"{got.loc[bad[:5], columns]}\nexpected\n{exp.loc[bad[:5], columns]}"
            )
