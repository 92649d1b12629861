"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = ("shop_users", "shop_products", "shop_orders", "order_lines", "event_messages",
                 "consumer_commits")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str, skip=("_processed_at", "_loaded_at")) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    rel = con.sql(sql)
    sql_cols = [c for c in rel.columns if c not in skip]
    spark_cols = [c for c in spark_df.columns if c not in skip]
    problems = []
    if sql_cols != spark_cols:
        problems.append(f"columns differ: spark={spark_cols} sql={sql_cols}")
        common = [c for c in spark_cols if c in sql_cols]
    else:
        common = sql_cols
    idx = [rel.columns.index(c) for c in common]
    s_rows = [tuple(_norm(r[c]) for c in common) for r in spark_df.select(*common).collect()]
    d_rows = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    bad = 0
    for a, b in zip(s_rows, d_rows):
        if not all(_same(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                diff = [(c, x, y) for c, x, y in zip(common, a, b) if not _same(x, y)]
                problems.append(f"row differs: {diff[:4]}")
    if bad > 3:
        problems.append(f"... {bad} rows differ")
    return problems
