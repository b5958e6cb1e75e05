"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

FLOAT_TOLERANCE = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _same(a, b):
    return _norm(a) == _norm(b) or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=FLOAT_TOLERANCE))


def normalise_rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def diff(spark_df, con, sql, columns=None):
    """Return (missing_in_spark, extra_in_spark) multisets; both empty when equal."""
    d_rows, d_cols = duck_rows(con, sql)
    cols = columns or spark_df.columns
    assert [c.lower() for c in d_cols] == [c.lower() for c in cols], (d_cols, cols)
    d_rows = [{c: r[dc] for c, dc in zip(cols, d_cols)} for r in d_rows]
    s_rows = spark_rows(spark_df)
    s, d = normalise_rows(s_rows, cols), normalise_rows(d_rows, cols)
    missing, extra = d - s, s - d
    if not missing or not extra:
        return missing, extra
    # Equal values on the edge between two roundings may have gone to either side.
    ours, theirs = ([[r[c] for c in cols] for r in rows if tuple(_norm(r[c]) for c in cols) in left]
                    for rows, left in ((s_rows, extra), (d_rows, missing)))
    for a in ours:
        for b in theirs:
            if all(map(_same, a, b)):
                extra -= Counter([tuple(map(_norm, a))])
                missing -= Counter([tuple(map(_norm, b))])
                theirs.remove(b)
                break
    return missing, extra
