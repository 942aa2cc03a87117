"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    rows = []
    for r in sdf.select(*columns).collect():
        vals = []
        for x in r:
            if isinstance(x, dt.datetime) and x.tzinfo is None:
                # Spark returns session-local (UTC) naive datetimes.
                x = x.replace(tzinfo=dt.timezone.utc)
            vals.append(_norm(x))
        rows.append(tuple(vals))
    return sorted(rows, key=repr)


def compare(sdf, tables_dir: str, sql: str) -> tuple[bool, str]:
    ref = duckdb_result(tables_dir, sql)
    cols = list(ref.columns)
    missing = [c for c in cols if c not in sdf.columns]
    if missing or set(sdf.columns) != set(cols):
        return False, f"columns differ: spark={sdf.columns} sql={cols}"
    a, b = spark_rows(sdf, cols), rows_of(ref, cols)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; "
                   f"only sql: {only_b}")
