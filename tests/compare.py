"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def _norm(v, json_col: bool):
    if v is None:
        return None
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, False) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows, json_cols=()):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, i in json_cols) for i, v in enumerate(r)))
    return Counter(out)


def assert_same_rows(df, ref_rows, json_columns=(), ref_columns=None):
    """Assert a Spark DataFrame holds exactly ``ref_rows`` (order ignored)."""
    cols = df.columns
    if ref_columns is not None:
        assert list(ref_columns) == cols, (ref_columns, cols)
    idx = {cols.index(c) for c in json_columns}
    got = normalise([tuple(r) for r in df.collect()], idx)
    want = normalise(ref_rows, idx)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(df, con, sql, json_columns=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert names == df.columns, (names, df.columns)
    assert_same_rows(df, rows, json_columns)
