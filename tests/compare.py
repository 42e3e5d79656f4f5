"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("pos_lines", "products", "interaction_log", "basket_lines", "rec_requests", "served_recs", "feed_text")


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    picked = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in picked) for r in rel.fetchall()]


def diff(spark_df, con, sql):
    """None when equal, else a short description of the first differences."""
    cols = spark_df.columns
    a = normalized(spark_rows(spark_df))
    b = normalized(duck_rows(con, sql, cols))
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"spark={len(a)} reference={len(b)} only_spark={only_a} only_reference={only_b}"
