"""Run a report on Spark and its SQL statement on DuckDB over the same
tables, and compare the two results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SHOP_TABLES = ("behavior_log", "item_catalog", "user_allowlist")


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SHOP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        elif os.path.isdir(os.path.join(folder, name)):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, folder: str, sql: str, rel_tol: float = 1e-6):
    """Return a list of differences (empty when the results match)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} sql={d_cols}")
        return problems
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(f"rows differ: spark={len(s_rows)} sql={len(d_rows)}; "
                        f"only spark {only_spark}; only sql {only_sql}")
    return problems
