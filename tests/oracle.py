"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["line_items", "feature_uploads", "scoring_requests", "metric_sheets"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) or hasattr(a, "__len__") and not isinstance(a, str):
        a, b = list(a), list(b)
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        a = a.replace(tzinfo=None)
        b = b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None, rel=1e-9, abs_=1e-9,
                columns: list[str] | None = None):
    """Rows equal as multisets (by key when given), numbers within tolerance."""
    got = spark_df.toPandas()
    cols = columns or list(expected.columns)
    assert list(got.columns)[: len(cols)] == cols or set(cols) <= set(got.columns), (got.columns, cols)
    got = got[cols]
    exp = expected[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        gk = {}
        for r in got.itertuples(index=False):
            gk[tuple(_norm(r[i]) for i in idx)] = r
        bad = []
        for r in exp.itertuples(index=False):
            key = tuple(_norm(r[i]) for i in idx)
            g = gk.get(key)
            if g is None:
                bad.append(("missing", key))
                continue
            for i, c in enumerate(cols):
                if not _close(g[i], r[i], rel, abs_):
                    bad.append((key, c, g[i], r[i]))
        assert not bad, bad[:10]
    else:
        gs = sorted([tuple(_norm(x) for x in r) for r in got.itertuples(index=False)], key=repr)
        es = sorted([tuple(_norm(x) for x in r) for r in exp.itertuples(index=False)], key=repr)
        for g, e in zip(gs, es):
            assert all(_close(a, b, rel, abs_) for a, b in zip(g, e)), (g, e)
