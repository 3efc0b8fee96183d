"""Compare a job's DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("access_lines", "archive_lines", "carriers", "session_history", "report_lines", "profiles",
          "friendships", "interest_rules", "segment_members", "pseudonym_store", "campaigns")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(df: DataFrame, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when the job's rows equal the statement's rows as a multiset."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols = df.columns
    if list(got_cols) != list(cols):
        return False, f"columns differ: {got_cols} vs {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == exp:
        return True, f"{sum(got.values())} rows"
    extra = list((got - exp).elements())[:3]
    missing = list((exp - got).elements())[:3]
    return False, f"{sum(got.values())} vs {sum(exp.values())} rows; extra {extra}; missing {missing}"
