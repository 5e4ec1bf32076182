"""Compare a job's rows with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    cols = df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    frame = con.execute(sql).df()
    frame = frame[cols].astype(object).where(frame[cols].notna(), None)
    date_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "date"}
    exp = []
    for rec in frame.to_dict("records"):
        exp.append(tuple(_norm(rec[c].date() if c in date_cols and hasattr(rec[c], "date") else rec[c]) for c in cols))
    a, b = sorted(got, key=repr), sorted(exp, key=repr)
    if a == b:
        return True, ""
    return False, f"{len(a)} vs {len(b)} rows; only job: {list(set(a) - set(b))[:2]}; only sql: {list(set(b) - set(a))[:2]}"
