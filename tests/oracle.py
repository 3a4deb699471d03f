"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("question_posts", "tag_requests", "stop_words", "verb_lemmas", "verb_exceptions", "pages")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isinf(f):
            return f
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(x) for x in r) for r in df.collect()]


def compare(spark_df, con, sql: str) -> list[str]:
    """Problems found (empty when equal as multisets, doubles to 6 places)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if s_cols != d_cols:
        return [f"columns differ: spark {s_cols} duckdb {d_cols}"]
    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return []
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return [f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"]
