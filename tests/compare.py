"""Row-set comparison of Spark results with reference results, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stations", "status_history", "status_feed", "station_info_feed", "trips", "weather",
          "weather_feed", "weather_archive", "predictions", "model_evals", "forecast_requests",
          "holidays", "features"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, name=""):
    assert sorted(spark_cols) == sorted(ref_cols), f"{name}: columns {spark_cols} vs {ref_cols}"
    idx = [ref_cols.index(c) for c in spark_cols]
    ref = [tuple(_norm(r[i]) for i in idx) for r in ref_rows]
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    assert len(got) == len(ref), f"{name}: {len(got)} rows vs {len(ref)} reference rows"
    got.sort(key=_key)
    ref.sort(key=_key)
    for g, r in zip(got, ref):
        ok = all(_close(a, b) for a, b in zip(g, r))
        assert ok, f"{name}: row differs\n spark {g}\n ref   {r}"
