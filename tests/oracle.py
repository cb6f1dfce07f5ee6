"""Compare a Spark result with the same question answered by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_frame(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within ``rel``); returns the row count."""
    cols = spark_df.columns
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    want_rows, want_cols = duckdb_frame(root, sql)
    assert [c.lower() for c in want_cols] == [c.lower() for c in cols], (want_cols, cols)
    want = [tuple(_norm(x) for x in r) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"spark {g} != duckdb {w}"
    return len(got)
