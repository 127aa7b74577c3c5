"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LANDING_TABLES = ("raw_customers", "raw_order_lines", "raw_order_items")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else "nan")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", decimal.Decimal(v).normalize())
    if isinstance(v, float):
        return ("float", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(normalize(x) for x in v))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, ordered: bool = False, limit: int = 5):
    """Return a description of the differences, or None when the results agree."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} reference={d_cols}"
    s_norm = [tuple(normalize(v) for v in r) for r in s_rows]
    d_norm = [tuple(normalize(v) for v in r) for r in d_rows]
    if ordered:
        if s_norm != d_norm:
            bad = [(i, a, b) for i, (a, b) in enumerate(zip(s_norm, d_norm)) if a != b][:limit]
            return f"ordered rows differ (spark {len(s_norm)}, reference {len(d_norm)}): {bad}"
        return None
    sc, dc = Counter(s_norm), Counter(d_norm)
    if sc == dc:
        return None
    only_s = list((sc - dc).elements())[:limit]
    only_d = list((dc - sc).elements())[:limit]
    return (
        f"rows differ (spark {len(s_norm)}, reference {len(d_norm)}): "
        f"only in spark {only_s}; only in reference {only_d}"
    )
