"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v) + 1e-9, digits) + 0.0
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def spark_rows(df):
    return rows_of([r.asDict(recursive=True) for r in df.collect()], df.columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(data, columns)


def duck_connection(data_dir, tables=("weekly_stats", "schedules", "card_requests",
                                       "tree_nodes")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same_rows(got, want, limit=5):
    from collections import Counter
    a, b = Counter(got), Counter(want)
    only_got = list((a - b).elements())[:limit]
    only_want = list((b - a).elements())[:limit]
    assert not only_got and not only_want, (
        f"{len(got)} vs {len(want)} rows; only in Spark: {only_got}; "
        f"only in DuckDB: {only_want}")
