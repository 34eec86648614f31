"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["purchase_lines", "brand_universe", "brand_features", "market_sales", "predictions", "fiscal_calendar"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, (int, str, dt.datetime, dt.date)):
        return (1, v)
    return (1, str(v))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_equal(got, want, ordered=False):
    """Row multisets equal, doubles compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_coarse(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_coarse(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want) if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))]
    if bad:
        g_c, w_c = Counter(got), Counter(want)
        missing = list((w_c - g_c).elements())[:3]
        extra = list((g_c - w_c).elements())[:3]
        raise AssertionError(f"{len(bad)} rows differ; first {bad[:2]}; missing {missing}; extra {extra}")


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    cols = con.execute(sql).description
    assert [c[0] for c in cols] == spark_df.columns, (spark_df.columns, [c[0] for c in cols])
    assert_rows_equal(got, want, ordered)
