"""Result comparison helpers: Spark rows against DuckDB rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("ndc_directory", "shortage_notices", "shortage_revisions")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, str)):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        return round(float(v), 6)  # Decimal and similar numerics
    except (TypeError, ValueError):
        return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, con) -> None:
    got = normalize_rows(spark_rows(spark_df))
    want = normalize_rows(con.execute(sql).fetchall())
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"result differs: {sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"missing (first 5): {missing}\nunexpected (first 5): {extra}"
        )
